"""Test the generic operators against native Spark or brute force on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, session_settings
from tests.compare import assert_same_rows, rows_of
from trackmart.operators.components import connected_components
from trackmart.operators.joins import salted_join, join_on
from trackmart.operators.neighbours import nearest_neighbours
from trackmart.operators.rows import (
    is_in_periods,
    first_row_per_key,
    first_rows_per_key,
    last_row_per_key,
    top_k,
)
from trackmart.operators.skew import KeySkew, measure_skew
from trackmart.operators.windows import (
    Lag,
    Rank,
    RowNumber,
    RunningMax,
    RunningSum,
    GroupTotal,
    with_window_measures,
)

NO_HOT_KEYS = KeySkew(("key",), 1, {})


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3000 rows with many tied values; a hot key and the null key each hold about a third."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([None, 5, 5, rng.randrange(99)]),
            n,
        )
        for n in range(3000)
    ]
    return make_df(spark, rows, "key string, value long, n long")


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_tables_have_no_hot_keys(skewed):
    assert not measure_skew(skewed, ["key"]).has_hot_keys


@pytest.mark.usefixtures("cluster_plans")
class TestHotKeys:
    def test_only_keys_above_skew_threshold_are_hot(self, skewed):
        assert len(measure_skew(skewed, ["key"]).tasks_per_hot_bucket) == 2
        assert not measure_skew(skewed, ["n"]).has_hot_keys

    def test_skew_aware_windows_match_native_windows(self, skewed):
        measures = {
            "number": RowNumber(),
            "so_far": RunningSum("value"),
            "highest": RunningMax("value"),
            "total": GroupTotal("value"),
            "before": Lag("value"),
        }
        order_by = [F.asc_nulls_first("value"), F.desc("n")]
        assert_same_rows(
            with_window_measures(skewed, ["key"], order_by, **measures),
            with_window_measures(skewed, ["key"], order_by, NO_HOT_KEYS, **measures),
        )

    @pytest.mark.parametrize("direction", [F.desc_nulls_first, F.asc_nulls_last])
    def test_ties_keep_their_rank_across_slices(self, skewed, direction):
        order_by = [direction("value")]
        assert_same_rows(
            with_window_measures(skewed, ["key"], order_by, rank=Rank("value")),
            with_window_measures(
                skewed, ["key"], order_by, NO_HOT_KEYS, rank=Rank("value")
            ),
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("null_safe", [False, True])
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how, null_safe):
        right_df = make_df(
            spark,
            [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("x", 5)],
            "key string, tag int",
        )
        assert_same_rows(
            salted_join(skewed, right_df, ["key"], how, null_safe=null_safe),
            join_on(skewed, right_df, ["key"], how, null_safe=null_safe),
        )

    def test_identical_rows_are_distributed_across_partitions(self, spark):
        duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
            "IF(id < 0, id, 1) AS key"
        )
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            numbered_df = with_window_measures(
                duplicates_df, ["key"], ["key"], number=RowNumber()
            )
            assert rows_of(numbered_df, "number") == [(n,) for n in range(1, 6401)]
            assert largest_task_share(numbered_df) < 0.4
            assert (
                largest_task_share(
                    salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
                )
                < 0.4
            )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="how must be"):
        salted_join(skewed, skewed, ["key"], "full")


def test_window_measures_reject_skew_measured_on_different_keys(skewed):
    with pytest.raises(ValueError, match="was measured on"):
        with_window_measures(skewed, ["value"], ["n"], NO_HOT_KEYS, number=RowNumber())


def test_row_selection_returns_whole_rows_and_sorts_nulls_last(spark):
    df = make_df(
        spark,
        [("a", None, "x"), ("a", 2, None), ("a", 3, "z")],
        "key string, n int, tag string",
    )
    assert rows_of(first_row_per_key(df, ["key"], ["n"])) == [("a", 2, None)]
    assert rows_of(last_row_per_key(df, ["key"], ["n"])) == [("a", None, "x")]
    assert [row.n for row in top_k(df, 2, ["n"]).collect()] == [None, 3]


@pytest.mark.usefixtures("cluster_plans")
def test_first_rows_per_key_is_unchanged_above_window_group_limit_threshold(
    spark, skewed
):
    expected_df = first_rows_per_key(skewed, ["key"], ["n"], 5)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_same_rows(first_rows_per_key(skewed, ["key"], ["n"], 5), expected_df)


@pytest.mark.parametrize("years", [[], [None], [2020], [2020, None]])
def test_is_in_periods_never_returns_null(spark, years):
    df = make_df(spark, [(2020,), (2021,), (None,)], "year int").select(
        "year", is_in_periods("year", years)
    )
    assert all(actual is (year in years) for year, actual in df.collect())


@pytest.mark.usefixtures("cluster_plans")
def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(100, 220), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(500, 700)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    expected = [
        (2, 1),
        (3, 1),
        *((n, 100) for n in range(101, 220)),
        *((n, 500) for n in range(501, 700)),
        (999, 500),
    ]
    assert (
        rows_of(connected_components(make_df(spark, edges, "a int, b int"))) == expected
    )


@pytest.mark.parametrize(("size", "cell_size"), [(1, 8), (4, 8), (60, 4), (1500, 32)])
def test_nearest_neighbours_match_brute_force(spark, size, cell_size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 3))
    # A third of the points are identical, another third share a coordinate, and one is an outlier.
    points[::3], points[1::3, 0], points[-1] = 0.25, 0.0, 80.0
    points_df = make_df(
        spark,
        [(str(n), *p) for n, p in enumerate(points)],
        "id string, x double, y double, z double",
    )
    result_pdf = nearest_neighbours(points_df, ["x", "y", "z"], 5, cell_size).toPandas()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    ids = result_pdf["id"].astype(int)
    neighbour_ids = result_pdf["neighbor_id"].astype(int)
    assert (
        len(result_pdf) == len(set(zip(ids, neighbour_ids))) == size * min(5, size - 1)
    )
    assert np.allclose(result_pdf["distance"], distances[ids, neighbour_ids])
    assert np.allclose(
        result_pdf["distance"], np.sort(distances, axis=1)[ids, result_pdf["rank"] - 1]
    )
