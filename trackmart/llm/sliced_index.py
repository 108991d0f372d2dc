"""Exact top-k search over quantised vectors with a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Each component is stored
as one bitmap per bit. A query computes bit-sliced scores for all rows by shifting and adding those
bitmaps, then selects the top k by scanning the slices from most to least significant.
"""

import functools

import numpy as np
from pyspark.sql import DataFrame

from trackmart.llm.bit_planes import (
    LANES,
    bit_planes,
    bitmap,
    carry_save_add,
    set_bit_positions,
)
from trackmart.llm.vector_search import DEFAULT_SHARD_COMPONENTS, Vectors, search_shards

_MAX_LEVEL = 2.0**62


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    shard_components: int = DEFAULT_SHARD_COMPONENTS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component `x` is
    quantised to `floor(scale * x)`, and the score is the inner product of the quantised vectors.
    A score that overflows 64 bits raises an error. Ties are broken by ascending id, and candidates
    with the query's own id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the minimum vector. Empty input
    produces an empty result.
    """
    build_index = functools.partial(BitSlicedIndex, scale)
    return search_shards(
        Vectors.usable(candidates),
        Vectors.usable(queries),
        k,
        build_index,
        "long",
        shard_components,
    )


class BitSlicedIndex:
    """Bit-sliced index for one shard. Components are stored as unsigned offsets from their minimum."""

    def __init__(self, scale: float, vectors: np.ndarray):
        self._scale, self._rows = scale, len(vectors)
        levels = self._quantised(vectors)
        self._lowest = levels.min(axis=0)
        levels -= self._lowest
        max_level = int(levels.max())
        self._width = max(max_level.bit_length(), 1)
        by_component = np.ascontiguousarray(levels.T, np.min_scalar_type(max_level))
        slices = bit_planes(by_component, self._width)
        # Subtracting a component is equivalent to adding its complement, up to a constant.
        self._slices = np.concatenate([slices, ~slices], axis=1)

    def best(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` rows outside `excluded`."""
        weights = self._quantised(query)
        score_slices = self._weighted_sum(weights)
        eligible = np.ones(self._rows, bool)
        eligible[excluded] = False
        row_indices = _select_top_k_rows(score_slices, bitmap(eligible), k)

        offsets = self._lowest.astype(object) + (weights < 0) * ((1 << self._width) - 1)
        scores = np.full(len(row_indices), weights.astype(object) @ offsets, object)
        words, lanes = np.divmod(row_indices.astype(np.uint64), LANES)
        for bit_position, bit_slice in enumerate(score_slices):
            scores += (bit_slice[words] >> lanes & 1).astype(object) << bit_position
        return row_indices, scores.astype(np.int64)

    def _quantised(self, values: np.ndarray) -> np.ndarray:
        levels = np.floor(self._scale * values)
        if max(levels.max(), -levels.min()) >= _MAX_LEVEL:
            raise OverflowError(
                f"a component times {self._scale} does not fit in 63 bits"
            )
        return levels.astype(np.int64)

    def _weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the score slices for all rows, least significant first, up to a constant offset.

        Each set bit of a weight adds its component's slices, shifted by the bit position.
        """
        magnitudes = np.abs(weights)
        weight_bits = int(magnitudes.max()).bit_length()
        components, shifts = np.nonzero(
            magnitudes[:, None] >> np.arange(weight_bits) & 1
        )
        components = components + len(weights) * (weights[components] < 0)
        score_slices, carries = [], self._slices[0, :0]
        while len(score_slices) < weight_bits + self._width - 1 or len(carries):
            planes = len(score_slices) - shifts
            in_range = (planes >= 0) & (planes < self._width)
            addends = np.concatenate(
                [self._slices[planes[in_range], components[in_range]], carries]
            )
            sum_slice, carries = _carry_save_add(addends)
            score_slices.append(sum_slice)
        return score_slices


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal significance, three at a time, and return the sum bitmap and carries."""
    zeros = np.zeros((1, bitmaps.shape[1]), np.uint64)
    carries = [zeros[:0]]
    if len(bitmaps) % 2 == 0:
        bitmaps = np.concatenate([bitmaps, zeros])
    while len(bitmaps) > 1:
        num_triples = len(bitmaps) // 3
        sums, carry = carry_save_add(
            *bitmaps[: 3 * num_triples].reshape(3, num_triples, -1)
        )
        bitmaps = bitmaps[2 * num_triples :]
        bitmaps[:num_triples] = sums
        carries.append(carry)
    return bitmaps[0].copy(), np.concatenate(carries)


def _select_top_k_rows(
    score_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` row indices, narrowing the rows tied at the cutoff one slice at a time."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in reversed(score_slices):
        tentative = selected | (tied & bit_slice)
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = tentative, tied & ~bit_slice
    # The remaining tied rows have identical scores, so break ties by lowest row index.
    selected_indices = set_bit_positions(selected)
    return np.concatenate(
        [selected_indices, set_bit_positions(tied)[: k - len(selected_indices)]]
    )
