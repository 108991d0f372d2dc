"""Exact k-nearest-neighbour search over low-dimensional points.

The space is partitioned into slabs along each axis in turn, until each cell holds tens of thousands
of points. A local search in a point's own cell gives an upper bound on the distance to its true
neighbours, so only the other cells within that radius need to be searched.
Cells are large so that few points lie near a boundary and need a second shuffle. Within a cell,
the same bound prunes the search to a few small k-d tree leaves.
Work per point and task size therefore stay bounded as the table grows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trackmart.operators.rows import first_rows_per_key
from trackmart.operators.skew import shuffle_tasks
from trackmart.sources.scratch import checkpoint_dataframe

DEFAULT_CELL_SIZE = 32_768

# Points sampled per cell to choose boundaries. Affects partition balance, never the result.
_SAMPLED_PER_CELL = 128
# Upper bound on the jitter added during partitioning so duplicate points can be split across cells.
_JITTER = 1e-7
_POINTS_PER_BOX = 256
_QUERIES_PER_STEP = 1024
_MAX_BROADCAST_CUTS = 1_000_000


@dataclass(frozen=True)
class _TilingLevel:
    """One tiling level, holding the split points (`cuts`) of each parent `cell` along `axis`."""

    axis: str
    slabs: int
    cuts: DataFrame
    is_first: bool

    def with_cuts(self, df: DataFrame) -> DataFrame:
        if self.is_first:
            joined_df = df.withColumn("cuts", self.cuts.select("cuts").scalar())
        else:
            joined_df = df.join(self.cuts, "cell", "left")
        return joined_df.withColumn(
            "cuts", F.coalesce("cuts", F.array().cast("array<double>"))
        )

    def descend(self, df: DataFrame, slab: Column) -> DataFrame:
        return df.withColumn("cell", F.col("cell") * self.slabs + slab).drop("cuts")


def nearest_neighbours(
    points_df: DataFrame,
    axes: Sequence[str],
    k: int,
    cell_size: int = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `rank`, `neighbor_id` and `distance`.

    Distances are Euclidean. `id` must be a unique string, and `axes` must be double columns of
    roughly unit scale. `points_df` is scanned several times.
    """
    tiled_df, levels = _tile(points_df.select("id", *axes), axes, cell_size)
    cell_points_df = tiled_df.select("cell", "id", *axes)
    local_results_df = checkpoint_dataframe(
        _group_by_cell(cell_points_df).applyInArrow(
            _make_local_search(axes, k),
            _build_result_schema(cell_points_df, "reach double"),
        )
    )

    queries_df = local_results_df.filter("reach > 0").selectExpr(
        "cell AS home", "0L AS cell", "id", *axes, "reach", "reach * reach AS budget"
    )
    for level in levels:
        queries_df = _replicate_to_slabs(queries_df, level)
    queries_df = queries_df.filter("cell <> home").select("cell", "id", *axes, "reach")
    # Re-alias the columns so Spark can disambiguate the two sides of the cogroup.
    candidates_df = local_results_df.select(*cell_points_df.columns).toDF(
        *cell_points_df.columns
    )
    cross_cell_df = (
        _group_by_cell(queries_df)
        .cogroup(_group_by_cell(candidates_df))
        .applyInArrow(
            _make_cross_cell_search(axes, k),
            _build_result_schema(cell_points_df.select("id")),
        )
    )

    neighbours_df = (
        local_results_df.select("id", "found")
        .union(cross_cell_df)
        .select("id", F.inline("found"))
    )
    return first_rows_per_key(
        neighbours_df, ["id"], ["distance", "neighbor_id"], k
    ).select("id", "rank", "neighbor_id", "distance")


def _group_by_cell(df: DataFrame) -> GroupedData:
    # The search is expensive for its input size, so fix the partition count to stop AQE coalescing.
    return df.repartition(shuffle_tasks(df.sparkSession), "cell").groupBy("cell")


def _build_result_schema(passthrough_df: DataFrame, *extra_fields: str) -> str:
    found_field = "found array<struct<neighbor_id: string, distance: double>>"
    return ", ".join(
        [
            *(f"`{name}` {dtype}" for name, dtype in passthrough_df.dtypes),
            *extra_fields,
            found_field,
        ]
    )


def _tile(
    points_df: DataFrame, axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[_TilingLevel]]:
    """Build the tiling levels and assign each point to a `cell`."""
    jitter = F.pmod(F.xxhash64("id"), F.lit(2**30)) * (_JITTER / 2**30)
    tiled_df = points_df.withColumn("cell", F.lit(0).cast("long"))
    sample_df = tiled_df.sample(min(1.0, _SAMPLED_PER_CELL / cell_size), seed=0)
    target_cells = points_df.count() / cell_size
    levels, num_cells = [], 1
    for axis_index, axis in enumerate(axes):
        num_slabs = int(target_cells ** (1 / (len(axes) - axis_index)) + 0.5)
        if num_slabs < 2:
            continue
        target_cells /= num_slabs
        position = F.col(axis) + jitter
        boundaries = F.percentile_approx(
            position, [i / num_slabs for i in range(1, num_slabs)], 100 * num_slabs
        )
        cuts_df = checkpoint_dataframe(
            sample_df.groupBy("cell").agg(boundaries.alias("cuts"))
        )
        num_cells *= num_slabs
        # Upper levels have too few cells to shuffle evenly; lower levels have too many to broadcast.
        if levels and num_cells <= _MAX_BROADCAST_CUTS:
            cuts_df = F.broadcast(cuts_df)
        level = _TilingLevel(axis, num_slabs, cuts_df, is_first=not levels)
        sample_df, tiled_df = (
            level.descend(level.with_cuts(df), _get_slab_index(position))
            for df in (sample_df, tiled_df)
        )
        levels.append(level)
    return tiled_df, levels


def _get_slab_index(position: Column) -> Column:
    return F.size(F.filter("cuts", lambda cut: cut < position))


def _replicate_to_slabs(queries_df: DataFrame, level: _TilingLevel) -> DataFrame:
    """Replicate each point to the slabs in range. `budget` is its remaining squared search radius."""
    position = F.col(level.axis)
    radius = F.sqrt("budget") + 2 * _JITTER
    slabs_in_range = F.sequence(
        _get_slab_index(position - radius), _get_slab_index(position + radius)
    )
    slab = F.col("slab")
    signed_distance = F.greatest(
        F.get("cuts", slab - 1) - position, position - F.get("cuts", slab)
    )
    gap = F.greatest(signed_distance - 2 * _JITTER, F.lit(0.0))
    replicated_df = (
        level.with_cuts(queries_df)
        .withColumn("slab", F.explode(slabs_in_range))
        .withColumn("budget", F.greatest(F.col("budget") - gap * gap, F.lit(0.0)))
    )
    return level.descend(replicated_df, slab).drop("slab")


def _make_cell_search(axes: Sequence[str], k: int):
    """Build the single-cell search as a closure, so it is serialized to executors by value."""

    def iter_leaves(
        points: np.ndarray, members: np.ndarray, query_idx: np.ndarray, select_queries
    ):
        """Recursively split `members`, yielding leaves with batches chosen by `select_queries`."""
        query_idx = select_queries(query_idx, members)
        if not len(query_idx):
            return
        if len(members) <= _POINTS_PER_BOX:
            for start in range(0, len(query_idx), _QUERIES_PER_STEP):
                yield members, query_idx[start : start + _QUERIES_PER_STEP]
            return
        split_axis = points[members].std(axis=0).argmax()
        for half in np.array_split(
            members[points[members, split_axis].argsort(kind="stable")], 2
        ):
            yield from iter_leaves(points, np.sort(half), query_idx, select_queries)

    def search(
        queries: pa.Table, candidates: pa.Table, radii: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each query's nearest candidates within its radius, and the k-th distance."""
        query_coords, candidate_coords = (
            np.column_stack([table[axis].to_numpy() for axis in axes])
            for table in (queries, candidates)
        )
        all_queries = np.arange(len(query_coords))
        all_candidates = np.arange(len(candidate_coords))
        sentinel = len(candidate_coords)
        # Neighbours are sorted by distance, with ties broken by the lower candidate index.
        nearest = np.full((len(query_coords), k), sentinel)
        distances = np.repeat(radii[:, None], k, axis=1)

        def improves_top_k(
            query_idx: np.ndarray, distance: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            kth_distance = distances[query_idx, -1]
            return (distance < kth_distance) | (
                (distance == kth_distance) & (candidate_idx < nearest[query_idx, -1])
            )

        def prune_queries(query_idx: np.ndarray, members: np.ndarray) -> np.ndarray:
            points = query_coords[query_idx]
            member_coords = candidate_coords[members]
            gaps = points - points.clip(
                member_coords.min(axis=0), member_coords.max(axis=0)
            )
            return query_idx[
                improves_top_k(query_idx, np.linalg.norm(gaps, axis=1), members[0])
            ]

        def update_neighbours(query_idx: np.ndarray, leaf: np.ndarray) -> None:
            centroid = candidate_coords[leaf].mean(axis=0)
            centred = candidate_coords[leaf] - centroid
            # Scores rank candidates by distance, omitting a term that is constant for each query.
            scores = (centroid - query_coords[query_idx]) @ centred.T
            scores += (centred**2).sum(axis=1) / 2
            if query_idx is leaf:
                np.fill_diagonal(scores, np.inf)
            while len(query_idx):
                row_idx = np.arange(len(query_idx))
                best_idx = scores.argmin(axis=1)
                candidate_idx = leaf[best_idx]
                distance = np.linalg.norm(
                    query_coords[query_idx] - candidate_coords[candidate_idx], axis=1
                )
                accepted = np.isfinite(scores[row_idx, best_idx]) & improves_top_k(
                    query_idx, distance, candidate_idx
                )
                scores[row_idx, best_idx] = np.inf
                query_idx = query_idx[accepted]
                scores = scores[accepted]
                nearest[query_idx, -1], distances[query_idx, -1] = (
                    candidate_idx[accepted],
                    distance[accepted],
                )
                sort_idx = query_idx[:, None], np.lexsort(
                    (nearest[query_idx], distances[query_idx])
                )
                nearest[query_idx], distances[query_idx] = (
                    nearest[sort_idx],
                    distances[sort_idx],
                )

        query_leaf_ids = np.full(len(query_coords), sentinel)
        if queries is candidates:
            for leaf, _ in iter_leaves(
                candidate_coords,
                all_candidates,
                all_queries,
                lambda _, members: members,
            ):
                query_leaf_ids[leaf] = leaf[0]
                update_neighbours(leaf, leaf)
        for leaf, query_idx in iter_leaves(
            candidate_coords, all_candidates, all_queries, prune_queries
        ):
            update_neighbours(query_idx[query_leaf_ids[query_idx] != leaf[0]], leaf)

        is_found = nearest != sentinel
        neighbours = pa.StructArray.from_arrays(
            [
                candidates["id"].combine_chunks().take(nearest[is_found]),
                pa.array(distances[is_found]),
            ],
            ["neighbor_id", "distance"],
        )
        offsets = np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, neighbours), distances.max(axis=1)

    return search


def _make_local_search(axes: Sequence[str], k: int):
    search = _make_cell_search(axes, k)

    def search_local_cell(points: pa.Table) -> pa.Table:
        points = points.sort_by("id")
        neighbours, radii = search(points, points, np.full(len(points), np.inf))
        return points.append_column("reach", pa.array(radii)).append_column(
            "found", neighbours
        )

    return search_local_cell


def _make_cross_cell_search(axes: Sequence[str], k: int):
    search = _make_cell_search(axes, k)

    def search_cross_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        neighbours, _ = search(
            queries, candidates.sort_by("id"), queries["reach"].to_numpy()
        )
        result = pa.table({"id": queries["id"], "found": neighbours})
        return result.filter(neighbours.value_lengths().to_numpy() > 0)

    return search_cross_cell
