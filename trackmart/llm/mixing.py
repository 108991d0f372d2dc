"""Weighted source mixing by systematic sampling, using only built-in DataFrame functions.

A source's documents are assigned consecutive intervals, each as long as the document's expected
copy count. All intervals are shifted by one random offset, and a document is sampled once for each
integer in its interval. Its copy count is therefore the expected count rounded up or down. Because
documents are ordered by size, a source's sampled word count differs from its target by less than
the size of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmart.llm.documents import row_key, pack_row, word_count
from trackmart.operators.windows import RowNumber, RunningSum, with_window_measures
from trackmart.sources.scratch import checkpoint_dataframe

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

# Fixed-point scale for expected copy counts, so that prefix sums are exact.
_UNITS_PER_COPY = 10**12

# Sort order for sampling. Two salts spread documents of one source and size over 65,536 buckets.
_SAMPLING_ORDER = ("origin", "size", "salt", "finer_salt", "key")
_NUM_SALTS = 256


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. None matches the null source; unlisted sources get 0."""
    pairs = [pair for pair in weights.items() if pair[0] is not None]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for name, w in pairs for item in (name, float(w)))
        )
        weight = F.try_element_at(weight_map.cast("map<string,double>"), "source")
        default_weight = F.when(
            F.isnull("source"), float(weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn("weight", F.coalesce(weight, default_weight))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_window_measures(
            sources, [], [F.asc_nulls_last("source")], number=RowNumber()
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(w) for w in weights])[index]
        ).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample `share` times the total words, up to `max_repeats` epochs per source."""

    weights: Weighting
    share: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to a DataFrame of `source` and `source_size`.

    Any allocation above a source's cap is redistributed by weight among the other sources until
    none exceeds its cap. If every source is capped, the mix is smaller than requested. Sources
    with a zero or negative weight get a target of zero.
    """
    weight = F.greatest("weight", F.lit(0.0))
    sources = checkpoint_dataframe(config.weights(sources).withColumn("weight", weight))
    has_weight = F.col("weight") > 0
    totals = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, F.col("source_size")))
    )
    total_words, eligible_words = (words or 0 for words in totals.first())

    # After redistribution, only the sources with the highest size-to-weight ratios are uncapped.
    # The resulting split is the one that maximises the words allocated per unit of weight.
    candidate_splits = with_window_measures(
        sources.filter(has_weight),
        [],
        [(F.col("source_size") / F.col("weight")).desc(), "source"],
        open_words=RunningSum("source_size"),
        open_weight=RunningSum("weight"),
    )
    capped_words = config.max_repeats * (eligible_words - F.col("open_words"))
    max_ratio = F.max(
        (config.share * total_words - capped_words) / F.col("open_weight")
    )
    words_per_weight = candidate_splits.agg(max_ratio).first()[0] or 0.0
    target = F.least(
        words_per_weight * F.col("weight"), config.max_repeats * F.col("source_size")
    )
    return sources.withColumn("target", target.cast("double"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies`.

    Null is treated as a separate source. Null and blank texts have size 0 and are sampled at their
    source's rate; a source with no words gets no copies. Duplicate rows and rows with null ids
    count as documents. Ties in size are broken by a seeded hash of the id, so results are
    deterministic regardless of partitioning. Other columns are ignored, and no text is shuffled.
    Empty input returns an empty DataFrame.
    """
    plan = _assign_copy_counts(docs, config)
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to its `copies` in `plan_mix`."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        _assign_copy_counts(docs, config, pack_row(docs))
        .select("row", repeats)
        .select("row.*")
    )


def _assign_copy_counts(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    # A struct key makes joins on the source null-safe and lets them share shuffles with windows.
    source_key = F.struct("source").alias("origin")
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    salted_docs = docs.select(
        *passthrough_cols,
        source_key,
        word_count("text").alias("size"),
        F.pmod(id_hash, F.lit(_NUM_SALTS)).alias("salt"),
        F.pmod(F.shiftright(id_hash, 32), F.lit(_NUM_SALTS)).alias("finer_salt"),
        row_key(),
        F.lit(1).alias("docs"),
    )
    bucket_counts = checkpoint_dataframe(
        _sum_doc_counts(salted_docs, _SAMPLING_ORDER[:-1])
    )
    sources = bucket_counts.groupBy(F.col("origin.source").alias("source")).agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size")
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    random_offset = F.pmod(
        F.xxhash64(F.lit(config.seed), "source"), F.lit(_UNITS_PER_COPY)
    )
    offsets = compute_source_targets(sources, config).select(
        source_key,
        "source_size",
        "target",
        (sampling_rate * _UNITS_PER_COPY).cast("decimal(18,0)").alias("expected"),
        random_offset.alias("start"),
    )

    # Compute the prefix sum one sort column at a time, so a window partition never holds a whole
    # source: only its distinct sizes, the salts of one size, or the documents of one bucket.
    for depth in range(2, len(_SAMPLING_ORDER)):
        offsets = _assign_start_offsets(
            offsets,
            _sum_doc_counts(bucket_counts, _SAMPLING_ORDER[:depth]),
            _SAMPLING_ORDER[:depth],
        )
    copies = F.expr(
        f"(start + expected) DIV {_UNITS_PER_COPY} - start DIV {_UNITS_PER_COPY}"
    )
    return _assign_start_offsets(offsets, salted_docs, _SAMPLING_ORDER).withColumn(
        "copies", copies
    )


def _sum_doc_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("docs").alias("docs"))


def _assign_start_offsets(
    parent_offsets: DataFrame, subgroups: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Compute each subgroup's `start` from its parent's offset, ordered by the last sort column."""
    *parent_keys, order_col = sort_cols
    preceding_rows = (
        Window.partitionBy(*parent_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce(
        F.sum(F.expr("expected * docs")).over(preceding_rows), F.lit(0)
    )
    return (
        subgroups.join(parent_offsets, parent_keys)
        .withColumn("start", F.col("start") + prefix_sum)
        .drop("docs")
    )
