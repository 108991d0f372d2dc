"""Tests for SimHash fingerprints, bit-sliced comparison and near-duplicate grouping."""

import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.traffic import get_physical_plan
from trackmart.llm import jobs
from trackmart.llm.hamming import (
    build_candidate_buckets,
    find_near_duplicate_edges,
    find_near_pairs,
)
from trackmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    results = []
    for component in reference_components(range(len(rows)), edges):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        results += [
            (rows[i][0], f"{fingerprints[i]:016x}", min_doc_id) for i in component
        ]
    return sorted_rows(results)


def generate_clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints[:2] + fingerprints[-3:]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_simhash(length):
    for text in [*EDGE_CASE_TEXTS, "a b c d", "a a a a a a b", generate_text(130_000)]:
        assert fingerprint(
            (text or "").encode(), length
        ) % 2**64 == reference_simhash(text, length)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    bucket_sizes = np.array([1, 2, 63, 64, 65, 1, 3200, 130])
    fingerprints = np.random.default_rng(radius).choice(
        generate_clustered_fingerprints(3000, radius), bucket_sizes.sum()
    )
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    expected = np.triu(
        (distances(fingerprints) <= radius) & (bucket_ids[:, None] == bucket_ids), 1
    )
    actual = np.zeros(expected.shape, int)
    for left, right in find_near_pairs(fingerprints, bucket_sizes, radius):
        np.add.at(actual, (left, right), 1)
    assert expected.any() and (actual == expected).all()


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, cluster_plans
):
    fingerprints = generate_clustered_fingerprints(500, seed=1)
    df = make_df(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    edges = find_near_duplicate_edges(df, radius=3, max_bucket_size=16).collect()
    all_pairs = fingerprints[np.argwhere(distances(fingerprints) <= 3)].tolist()
    assert reference_components(fingerprints.tolist(), edges) == reference_components(
        fingerprints.tolist(), all_pairs
    )


def test_bucket_size_is_bounded_for_dense_fingerprints(spark):
    dense_df = spark.range(1 << 10).toDF("fingerprint")
    buckets = build_candidate_buckets(dense_df, radius=1, max_size=2).collect()
    actual = {frozenset(row.members) for row in buckets}
    assert actual == {
        frozenset([n, n ^ 1 << bit]) for n in range(1 << 10) for bit in range(10)
    }


def test_sample_corpus_matches_brute_force(spark, larger_sample_dir):
    expected = brute_force_near_dedup(
        read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted_rows(jobs.near_duplicates(spark, larger_sample_dir).collect())
        == expected
    )


def test_deduplicates_edge_cases_and_large_near_duplicate_group(spark, cluster_plans):
    base_text = generate_text(600)
    unique_text = generate_text(50, seed=7)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        *(f"{base_text} {generate_text(n % 9, n)}" for n in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, generate_text(50, seed=8)),
        (None, base_text),
        (None, unique_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    expected = brute_force_near_dedup(rows)
    assert sorted_rows(find_near_duplicate_groups(docs).collect()) == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    canonical_ids = [(doc_id,) for doc_id in [4, *{row[2] for row in expected}]]
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        canonical_ids
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df).partition("Join")[0]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
