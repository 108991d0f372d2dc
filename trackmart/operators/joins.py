"""Equi-joins that keep partitions balanced when join keys are skewed.

These joins never force a broadcast: dimensions grow with the catalogue, so Spark decides from
size statistics whether one is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.operators.skew import KeySkew, get_or_measure_skew

_SALT = "_salt"

# These join types never return unmatched right-side rows, so the right side is safe to replicate.
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Join `left_df`, whose keys may be skewed, to `right_df`, which has few rows per key.

    Hot keys are salted across several tasks and the matching right-side rows are replicated per
    salt; other keys join as usual. With `null_safe`, null keys match each other. Pass `skew` to
    reuse skew statistics, or to take them from a DataFrame that is cheaper to scan than `left_df`.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SUPPORTED_JOIN_TYPES}, not {how!r}")
    skew = get_or_measure_skew(skew, left_df, join_keys)
    if skew.has_hot_keys:
        num_salts = skew.tasks()
        # The salt is deterministic across task retries; the partition id spreads duplicate rows.
        salt = F.pmod(F.hash(F.spark_partition_id(), *left_df.columns), num_salts)
        left_df = left_df.withColumn(_SALT, salt)
        right_df = right_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [*join_keys, _SALT]
    return join_on(left_df, right_df, join_keys, how, null_safe=null_safe).drop(_SALT)


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named keys without salting, keeping `left_df`'s key columns in place."""
    aliases = {key: f"_other_{key}" for key in join_keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(condition), how
    )
    return joined_df.drop(*aliases.values())


def left_lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    skew: KeySkew | None = None,
) -> DataFrame:
    """Left join a dimension on one or more keys; null or unmatched keys get null attributes."""
    return salted_join(df, dimension_df, join_keys, "left", skew=skew)
