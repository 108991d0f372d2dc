"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of n nodes converges in about log n steps rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.operators.joins import salted_join
from trackmart.sources.scratch import IterationStore


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to `root`, its component's minimum node.

    Root nodes, including all isolated nodes, are omitted from the `node` column.
    """
    store = IterationStore(edges_df.sparkSession, "components")
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = store.advance(oriented_df.filter("node <> root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = store.advance(_small_star(edges_df))
        edges_df = store.advance(_large_star(edges_df))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = salted_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, links_down)"
    )
    has_extra_edges = (F.bool_or("links_down") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy("member").agg(has_extra_edges).filter("tangled").isEmpty()
    )
