"""Tests for approximate nearest neighbours (multi-index hashing) and exact top-k (bit-sliced index)."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.compare import assert_same_table
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from trackmart.llm import jobs
from trackmart.llm.multi_index import (
    HammingBall,
    HashingSettings,
    Quantizer,
    SubstringTables,
    approximate_neighbours,
    measure_recall,
)
from trackmart.llm.sliced_index import BitSlicedIndex, exact_top_k
from trackmart.specifications import load_specification

INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan]),
    (-40, [-math.inf]),
    (None, [9.0]),
]


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(
    rows: list[tuple], every: int, k: int, transform=lambda x: x
) -> list[tuple]:
    dimensions = max(len(vector) for _, vector in rows)
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = transform(
        np.array([np.pad(vector, (0, dimensions - len(vector))) for _, vector in rows])
    )
    results = []
    for query_id, query in zip(ids, matrix):
        if query_id % every == 0:
            scores = (matrix * query).sum(axis=1)
            top_k = [
                row
                for row in np.lexsort((ids, -scores))[: k + 1]
                if ids[row] != query_id
            ][:k]
            results += [
                (query_id, rank, ids[row], scores[row])
                for rank, row in enumerate(top_k, 1)
            ]
    return sorted(results)


def recall(retrieved: list, ground_truth: list[tuple]) -> float:
    pairs = {(row[0], row[2]) for row in retrieved}
    return np.mean([(row[0], row[2]) in pairs for row in ground_truth])


def quantised(matrix: np.ndarray) -> np.ndarray:
    return np.floor(256 * matrix).astype(np.int64)


def test_probing_retrieves_every_code_within_each_radius():
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bits, axis=1).view(np.uint16)
    distances = (bits != bits[7]).sum(axis=1)
    retrieved = []
    ball = HammingBall(SubstringTables(codes), codes[7])
    for radius in [*range(40), 47, 63, 64]:
        retrieved += ball.widen(radius).tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
    assert len(retrieved) == len(codes)


def test_training_improves_alignment_with_binary_codes():
    sample = (
        np.random.default_rng(0).normal(size=(500, 40)) * np.linspace(0.1, 3, 40) + 5
    )

    def measure_alignment(iterations: int) -> float:
        quantizer = Quantizer.learn(
            sample, HashingSettings(substrings=2, iterations=iterations)
        )
        assert np.allclose(quantizer.rotation.T @ quantizer.rotation, np.eye(32))
        return np.abs((sample - quantizer.centre) @ quantizer.rotation).sum()

    assert measure_alignment(20) > 1.1 * measure_alignment(0)


def test_recall_and_exact_scores_on_sample_embeddings(spark, larger_sample_dir):
    rows = read_table_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(rows, every=20, k=20)
    actual = sorted(jobs.nearest_embeddings(spark, larger_sample_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) > 0.95
    vectors_by_id = dict(rows)
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), abs=1e-14
        )


@pytest.mark.parametrize(
    "dimensions, offset, spread", [(64, 0, 0), (24, 2, 0.7), (200, 0.3, 0)]
)
def test_sharded_search_recall_with_varying_norms_and_offsets(
    spark, dimensions, offset, spread
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(4000, dimensions)) + offset) * rng.lognormal(
        0, spread, (4000, 1)
    )
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    settings = HashingSettings(sample_rows=1000, shard_components=1500 * dimensions)
    neighbours_df = approximate_neighbours(vectors_df, queries_df, 10, settings)
    recall_at_k = recall(
        neighbours_df.collect(), brute_force_knn(rows, every=100, k=10)
    )
    assert recall_at_k > 0.95 and measure_recall(
        neighbours_df, vectors_df, queries_df, 10
    ) == pytest.approx(recall_at_k)


def test_approximate_search_handles_edge_cases_and_duplicates(spark):
    rows = [
        *((i, [0.1, 0.7, 0.3]) for i in range(40)),
        (50, [-1.0, -2.0]),
        (51, [4.0, 0.0, 0.0]),
    ]
    excluded_rows = [
        *INVALID_VECTORS,
        (60, [0.0, -0.0]),
        (70, []),
        rows[3],
        (51, [5.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows + excluded_rows), "score", "rank"
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    for k in (5, 100):
        neighbours_df = approximate_neighbours(
            vectors_df, queries_df, k, HashingSettings(shard_components=40)
        )
        expected = brute_force_knn(rows, every=10, k=k)
        assert sorted(row[:3] for row in neighbours_df.collect()) == [
            row[:3] for row in expected
        ]


@pytest.mark.parametrize("size", [0.0, 0.01, 1.0, 4e5])
def test_bit_sliced_index_returns_exact_scores_and_breaks_ties_by_row(size):
    matrix = np.random.default_rng(2).normal(size=(333, 9)) * size
    index = BitSlicedIndex(256, matrix)
    quantised_matrix = quantised(matrix)
    for row in range(0, 333, 37):
        scores = quantised_matrix @ quantised_matrix[row]
        for k in (1, 5, 400):
            top_k = [
                candidate
                for candidate in np.argsort(-scores, kind="stable")
                if candidate != row
            ][:k]
            actual = zip(*index.best(matrix[row], k, slice(row, row + 1)))
            assert sorted(actual) == sorted(
                (candidate, scores[candidate]) for candidate in top_k
            )


@pytest.mark.parametrize("size", [1e9, 1e30])
def test_raises_when_score_overflows_64_bits(size):
    matrix = np.full((3, 2), size)
    with pytest.raises(OverflowError):
        BitSlicedIndex(256, matrix).best(matrix[0], 1, slice(0, 1))


def test_sharded_exact_search_handles_edge_cases_and_duplicates(spark):
    rows = list(
        enumerate((np.random.default_rng(3).normal(size=(400, 6)) / 100).tolist())
    )
    rows += [(i, [0.02] * 6) for i in range(400, 600)]
    rows += [(-50, [0.0]), (610, []), (611, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, *INVALID_VECTORS, rows[-1]]), "score", "query_id"
    )
    neighbours_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, shard_components=6 * 50
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        rows, 10, 5, quantised
    )


def test_exact_search_on_sample_embeddings_matches_sql_spec(spark, larger_sample_dir):
    connection = duckdb.connect()
    connection.register(
        "embeddings", pq.read_table(f"{larger_sample_dir}/embeddings.parquet")
    )
    expected = pa.table(connection.sql(load_specification(jobs.top_scoring_embeddings)))
    assert_same_table(jobs.top_scoring_embeddings(spark, larger_sample_dir), expected)


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_returns_no_rows_without_queries_or_other_candidates(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0, 2.0])])
    for candidates_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(candidates_df, queries_df, 3).collect() == []
