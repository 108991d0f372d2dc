"""Find near-duplicate 64-bit fingerprints by Hamming distance.

Spark buckets fingerprints that match exactly on subsets of bits, as in Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling" (2007). Within a bucket they are stored as bit planes,
so each fingerprint is compared with a block of 64 others at a time.
"""

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trackmart.llm.bit_planes import (
    ALL_LANES,
    LANES,
    bit_planes,
    carry_save_add,
    set_bit_positions,
)
from trackmart.llm.documents import materialize
from trackmart.llm.tasks import Batches, Columns, map_batches
from trackmart.operators.aggregates import union_all
from trackmart.operators.joins import salted_join
from trackmart.operators.skew import measure_skew
from trackmart.schemas import build_schema
from trackmart.sources.tables import create_local_dataframe

BITS = 64
DEFAULT_MAX_BUCKET_SIZE = 4096

_SIGNED_BITS = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
_REFINED_MASKS_SCHEMA = build_schema(mask=LongType(), finer=LongType())
_BLOCKS_PER_BATCH = 1 << 16
_PLANES_BETWEEN_CHECKS = 8


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    radius: int,
    max_bucket_size: int = DEFAULT_MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (`left`, `right`) edges spanning each connected component of near-duplicates.

    Each task emits at most one edge per fingerprint it processes instead of all matching pairs.
    """
    buckets_df = build_candidate_buckets(fingerprints_df, radius, max_bucket_size)

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            fingerprints = batch["members"].flatten().to_numpy()
            # Batch small buckets together; process large ones a few at a time.
            starts = np.cumsum(sizes) - sizes
            splits = np.flatnonzero(np.diff(starts // _BLOCKS_PER_BATCH)) + 1
            for chunk, chunk_sizes in zip(
                np.split(fingerprints, starts[splits]), np.split(sizes, splits)
            ):
                yield _spanning_edges(chunk, chunk_sizes, radius)

    return map_batches(
        buckets_df.select("members"), find_edges, "left long, right long"
    )


def build_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Build `members` arrays so any two distinct fingerprints within `radius` share a bucket.

    With the bits split into `radius + 2` parts, near-duplicates match on at least two, so each pair
    of parts defines a bucket key. They also match on one of `radius + 1` parts of the remaining
    bits, so buckets larger than `max_size` are repeatedly split on those parts. No pairs are lost,
    and splitting terminates at the latest when too few bits remain for that many distinct members.
    """
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"radius must be from 0 to {BITS - 2}")
    # A bucket with at most `radius` unmasked bits cannot be split further.
    max_size = max(max_size, 1 << radius)
    bucket = F.expr("fingerprint & mask")
    masks = [
        F.lit(a | b).cast("long")
        for a, b in itertools.combinations(_parts(0, radius + 2), 2)
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*masks)).alias("mask")
    )
    entries_df = entries_df.withColumn("bucket", bucket)
    keys = ["mask", "bucket"]
    finalized_dfs = []
    while True:
        sizes_df = entries_df.groupBy(*keys).count()
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > max_size).select(*keys), "crowded_buckets"
        )
        # Safe to collect: the possible masks depend only on the radius, which bounds their number.
        refined_masks = [
            {"mask": mask, "finer": mask | part}
            for (mask,) in oversized_df.select("mask").distinct().collect()
            for part in _parts(mask, radius + 1)
        ]
        if not refined_masks:
            break
        skew = measure_skew(entries_df, keys)
        finalized_dfs.append(
            salted_join(entries_df, oversized_df, keys, "left_anti", skew=skew)
        )
        split_df = salted_join(
            entries_df, oversized_df, keys, "left_semi", skew=skew
        ).join(
            create_local_dataframe(
                entries_df.sparkSession, refined_masks, _REFINED_MASKS_SCHEMA
            ),
            "mask",
        )
        refined_df = split_df.selectExpr("fingerprint", "finer AS mask").distinct()
        entries_df = materialize(refined_df, "finer_buckets").withColumn(
            "bucket", bucket
        )
    members = F.collect_set("fingerprint").alias("members")
    return (
        union_all(entries_df, *finalized_dfs)
        .groupBy(*keys)
        .agg(members)
        .filter("size(members) > 1")
    )


def find_near_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of near-duplicate index pairs within contiguous buckets of the given sizes."""
    fingerprints = fingerprints.view(np.uint64)
    planes = bit_planes(fingerprints, BITS)
    # Compare each fingerprint with the ones after it in the same bucket.
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    splits = np.flatnonzero(np.diff(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)) + 1
    for batch_indices in np.split(np.arange(len(fingerprints)), splits):
        probes = np.repeat(batch_indices, block_counts[batch_indices])
        blocks = _concatenated_ranges(
            starts[batch_indices] // LANES, block_counts[batch_indices]
        )
        lane_masks = _lane_masks_from(starts[probes], blocks) & ~_lane_masks_from(
            ends[probes], blocks
        )
        match_indices, match_masks = _filter_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        hit, lane = np.divmod(set_bit_positions(match_masks), LANES)
        yield probes[match_indices[hit]], blocks[match_indices[hit]] * LANES + lane


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare probes with the selected lanes of their blocks; return match indices and lane masks.

    Each lane accumulates its Hamming distance in a vertical counter, biased to overflow as soon as
    the distance exceeds `radius`. A block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES * (bias >> bit & 1)) for bit in range(width)
    ]
    indices = np.arange(len(probes))
    for low_bit in range(0, BITS, 2):
        diffs = (
            planes[bit][blocks] ^ (probes >> bit & 1) * ALL_LANES
            for bit in (low_bit, low_bit + 1)
        )
        counter[0], carry = carry_save_add(counter[0], *diffs)
        for bit in range(1, width):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lane_masks = lane_masks & ~carry
        if (low_bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (indices, probes, blocks, lane_masks, *counter)
            indices, probes, blocks, lane_masks, *counter = (
                array[active] for array in state
            )
            if not len(indices):
                break
    return indices, lane_masks


def _concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of `counts[i]` consecutive integers beginning at each `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _lane_masks_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask per block selecting the lanes at or after the corresponding position."""
    offsets = (positions - blocks * LANES).clip(0, LANES).astype(np.uint64)
    return np.where(offsets < LANES, ALL_LANES << offsets, 0)


def _spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Columns:
    """Link each fingerprint to the smallest one in its connected component, using union-find."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_near_pairs(fingerprints, bucket_sizes, radius):
        edge_roots = roots[node_indices[np.stack([left, right])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
            edge_roots = roots[edge_roots]
    is_non_root = roots != np.arange(len(nodes))
    return {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}


def _parts(mask: int, num_parts: int) -> list[int]:
    """Split the bits not set in `mask` round-robin into parts. All masks are signed integers."""
    free_bits = [bit for bit in _SIGNED_BITS if not bit & mask]
    return [sum(free_bits[part::num_parts]) for part in range(num_parts)]
