"""Approximate maximum inner product search using multi-index hashing.

Vectors are encoded as binary codes by taking their signs after a learned rotation (Gong and
Lazebnik, "Iterative Quantization", 2011). Codes are split into substrings, each indexed in its own
hash table (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing",
2012). A code that differs from the query's in fewer than `(f + 1) * tables` bits differs in at most
`f` bits in some substring, so probing those keys finds every such code. The matches are then
reranked exactly using their float vectors.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.llm.vector_search import (
    DEFAULT_SHARD_COMPONENTS,
    Vectors,
    as_matrix,
    search_shards,
)

# Gives about as many keys as a shard has rows, so each probe returns about one row.
SUBSTRING_BITS = 16

_KEYS = np.arange(1 << SUBSTRING_BITS, dtype=np.int32)
_FLIP_MASKS = [
    _KEYS[np.bitwise_count(_KEYS) == count] for count in range(SUBSTRING_BITS + 1)
]


@dataclass(frozen=True)
class HashingSettings:
    """Settings for training the quantizer and searching the index.

    The rotation is fitted on at most `sample_rows` vectors; all rows are indexed. The search radius
    is `margin` standard deviations above the expected Hamming distance of a vector at the query's
    top-k score threshold. A larger margin improves recall at a higher search cost.
    """

    substrings: int = 8
    margin: float = 1.5
    sample_rows: int = 8192
    iterations: int = 20
    seed: int = 0
    shard_components: int = DEFAULT_SHARD_COMPONENTS


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer: the candidates' centroid and a rotation with one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, settings: HashingSettings) -> "Quantizer":
        """Iteratively refine a random rotation to reduce the quantization error on the sample."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        shape = (sample.shape[1], settings.substrings * SUBSTRING_BITS)
        rotation = _nearest_orthogonal(
            np.random.default_rng(settings.seed).normal(size=shape)
        )
        for _ in range(settings.iterations if centred.any() else 0):
            rotation = _nearest_orthogonal(centred.T @ np.sign(centred @ rotation))
        return cls(centre, rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of substrings."""
        return np.packbits(vectors @ self.rotation > 0, axis=-1).view(np.uint16)


class SubstringTables:
    """One inverted index per code substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        self.rows, self.tables = codes.shape
        self._words = np.ascontiguousarray(_pack_uint64(codes).T)
        keys = (codes + (np.arange(self.tables) << SUBSTRING_BITS)).ravel()
        end_offsets = np.cumsum(
            np.bincount(keys, minlength=self.tables << SUBSTRING_BITS)
        )
        rows_by_key = (np.argsort(keys, kind="stable") // self.tables).astype(np.int32)
        self._postings = pa.ListArray.from_arrays(
            np.r_[0, end_offsets].astype(np.int32), rows_by_key
        )

    def probe(self, code: np.ndarray, radii: range) -> np.ndarray:
        """Return candidate rows from the buckets needed at these radii but not at smaller ones.

        Radius `flips * tables + table` adds a probe of that table with that many bits flipped.
        """
        query_keys = [
            table << SUBSTRING_BITS | substring
            for table, substring in enumerate(code.tolist())
        ]
        probes = (divmod(radius, self.tables) for radius in radii)
        keys = [_FLIP_MASKS[flips] ^ query_keys[table] for flips, table in probes]
        return self._postings.take(np.concatenate(keys)).values.to_numpy()

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance between `code` and the full code of each given row."""
        diff_bits = (
            words.take(rows) ^ query_word
            for words, query_word in zip(self._words, _pack_uint64(code))
        )
        return sum(np.bitwise_count(bits).astype(np.int16) for bits in diff_bits)


class HammingBall:
    """Incremental search for rows within an expanding Hamming `radius` of a query code."""

    def __init__(self, index: SubstringTables, code: np.ndarray):
        self.radius = -1
        self._index, self._code = index, code
        self._seen = np.zeros(index.rows, bool)
        self._distances = np.full(index.rows, -1, np.int16)

    def widen(self, radius: int) -> np.ndarray:
        """Expand to a larger radius and return exactly the newly included rows."""
        seen_before = self._seen.copy()
        self._seen[
            self._index.probe(self._code, range(self.radius + 1, radius + 1))
        ] = True
        newly_seen = np.flatnonzero(self._seen ^ seen_before)
        self._distances[newly_seen] = self._index.distances(self._code, newly_seen)
        added_rows = np.flatnonzero(
            (self._distances > self.radius) & (self._distances <= radius)
        )
        self.radius = radius
        return added_rows


class MultiIndex:
    """Search index for one shard, holding its substring tables and float vectors."""

    def __init__(self, quantizer: Quantizer, margin: float, vectors: np.ndarray):
        self._quantizer = quantizer
        self._margin = margin
        self._vectors = vectors
        self._bits = quantizer.rotation.shape[1]
        # Centring the candidates balances the bits and shifts all of a query's scores equally.
        centred = vectors - quantizer.centre
        norms = np.linalg.norm(centred, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._tables = SubstringTables(quantizer.codes(centred))

    def best(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return top-k rows and scores, expanding the radius until a better match is unlikely."""
        ball = HammingBall(self._tables, self._quantizer.codes(query))
        rows, scores = np.empty(0, np.int64), np.empty(0)
        target_radius = self._bits
        while ball.radius < target_radius:
            # Small radii need few probes, so start with a large step.
            radius = min(
                max(ball.radius + self._tables.tables, self._bits // 4), target_radius
            )
            added_rows = ball.widen(radius)
            added_rows = added_rows[
                (added_rows < excluded.start) | (added_rows >= excluded.stop)
            ]
            added_scores = _inner_products(
                self._vectors.take(added_rows, axis=0), query
            )
            rows, scores = _top(
                np.concatenate([rows, added_rows]),
                np.concatenate([scores, added_scores]),
                k,
            )
            if len(rows) == k:
                target_radius = self._radius_for(query, scores[-1])
        return rows, scores

    def _radius_for(self, query: np.ndarray, score: float) -> int:
        """Estimate the search radius for `score`; each bit differs with probability angle / pi."""
        centred_score = score - query @ self._quantizer.centre
        norm_product = np.linalg.norm(query) * (
            self._longest if centred_score > 0 else self._shortest
        )
        flip_prob = (
            math.acos(np.clip(centred_score / norm_product, -1, 1)) / math.pi
            if norm_product
            else 1.0
        )
        std_dev = math.sqrt(self._bits * flip_prob * (1 - flip_prob))
        return min(
            math.ceil(self._bits * flip_prob + self._margin * std_dev), self._bits
        )


class _BruteForceIndex:
    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors

    def best(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.delete(np.arange(len(self._vectors)), excluded)
        return _top(rows, _inner_products(self._vectors, query)[rows], k)


def approximate_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HashingSettings = HashingSettings(),
) -> DataFrame:
    """Return each query's approximate top-k neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact inner
    products as doubles, ties go to the smaller id, and a query never matches its own id. Each query
    returns `k` rows if there are enough candidates.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    vector that sorts first. If either input is empty, the result is empty.
    """
    candidate_vectors = _get_nonzero_vectors(candidates)
    query_vectors = _get_nonzero_vectors(queries)
    sample = _sample(candidate_vectors, settings)
    matrix = as_matrix(
        sample["embedding"], max(candidate_vectors.dimensions, query_vectors.dimensions)
    )
    build_index = functools.partial(
        MultiIndex, Quantizer.learn(matrix, settings), settings.margin
    )
    return search_shards(
        candidate_vectors,
        query_vectors,
        k,
        build_index,
        "double",
        settings.shard_components,
    )


def measure_recall(
    results: DataFrame, candidates: DataFrame, queries: DataFrame, k: int
) -> float:
    """Compute recall@k of `results` for the given queries against a brute-force ground truth."""
    ground_truth = search_shards(
        _get_nonzero_vectors(candidates),
        _get_nonzero_vectors(queries),
        k,
        _BruteForceIndex,
        "double",
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _get_nonzero_vectors(df: DataFrame) -> Vectors:
    return Vectors.usable(df, F.exists("embedding", lambda x: x != 0))


def _sample(vectors: Vectors, settings: HashingSettings) -> pa.Table:
    """Sample up to `sample_rows` vectors by id hash, filtering first to limit data transfer."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(settings.seed), "vec_id"), F.lit(vectors.count or 1)
    )
    sampled = vectors.rows.filter(hash_bucket < settings.sample_rows).orderBy(
        hash_bucket, "vec_id", "embedding"
    )
    return sampled.limit(settings.sample_rows).toArrow()


def _pack_uint64(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, zero-padding the last word."""
    padding = np.zeros((*codes.shape[:-1], -codes.shape[-1] % 4), np.uint16)
    return np.concatenate([codes, padding], axis=-1).view(np.uint64)


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, einsum rounds equal rows equally, preserving ties."""
    return np.einsum("rd,d->r", vectors, query)


def _top(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
