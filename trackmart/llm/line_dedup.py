"""Corpus-wide deduplication of consecutive lines, using only built-in DataFrame functions.

Every sliding window of lines is hashed. The first occurrence of a window in the corpus is kept;
the lines covered by later occurrences are merged into spans and removed. Only hashes are compared
across documents, and the texts are shuffled once, to join them with their spans. In that shuffle
hash join, a task holds only its partition of the spans in memory and streams the texts unsorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmart.functions.binding import let
from trackmart.llm.documents import unpack_row, row_key, pack_row
from trackmart.operators.skew import shuffle_tasks

_WHITESPACE = " \t\r\x0b\x0c"
_SPANS_TYPE = "array<struct<first_line:int,last_line:int>>"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate runs of lines from `text`, adding `removed_spans` and `removed_lines`.

    Lines are split on line feeds, numbered from 0, and trimmed before comparison. Windows skip
    blank lines, which are removed only if they fall inside a span. The first occurrence is kept,
    ordered by `doc_id` (nulls last) and then line number, so duplicates within a document are also
    removed. Texts that share an id are ordered by hash, and rows with the same id and text are
    treated as one document.

    Null texts and texts shorter than a window are unchanged; a fully duplicated text becomes
    empty. Other columns are preserved unless they share a name with an output column. Empty input
    returns an empty DataFrame.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = docs.select(row_key(), "text").select(
        "key", F.inline(_hash_line_windows(window_lines))
    )
    duplicate_spans = _spans_by_document(_find_duplicate_windows(windows)).hint(
        "shuffle_hash"
    )

    text = F.col("row.text")
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    columns = unpack_row(
        docs.columns,
        text=F.when(F.isnull("spans"), text).otherwise(
            _remove_spans(text, F.col("spans"))
        ),
        removed_spans=spans,
        removed_lines=F.aggregate(
            spans,
            F.lit(0),
            lambda acc, span: acc + span.last_line - span.first_line + 1,
        ),
    )
    return (
        docs.select(row_key(), pack_row(docs))
        .join(duplicate_spans, "key", "left")
        .select(columns)
    )


def _hash_line_windows(window_lines: int) -> Column:
    """Hash each window twice to get 128 bits, since 64 bits would collide at 10^12 windows."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content_hash = F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))
        return F.struct(line_number.alias("number"), content_hash.alias("content"))

    def hash_window(lines: Column, start: Column) -> Column:
        lines_in_window = [lines[start + offset] for offset in range(window_lines)]
        line_hashes = [line["content"] for line in lines_in_window]
        return F.struct(
            F.xxhash64(*line_hashes).alias("hash_a"),
            F.xxhash64(F.lit(1), *line_hashes).alias("hash_b"),
            lines_in_window[0]["number"].alias("first_line"),
            lines_in_window[-1]["number"].alias("last_line"),
        )

    def build_sliding_windows(lines: Column) -> Column:
        starts = F.slice(
            lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))
        )
        return F.transform(starts, lambda _, start: hash_window(lines, start))

    lines = F.transform(F.split("text", "\n"), hash_line)
    return let(
        F.filter(lines, lambda line: line["content"] != F.xxhash64(F.lit(""))),
        build_sliding_windows,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window.

    To limit skew, occurrences are ranked within salted buckets first, and only the top row of each
    bucket is ranked globally. Even for a hot window hash, no task processes more than an even
    share of its rows plus one row per task.
    """
    num_salts = shuffle_tasks(windows.sparkSession)
    rank_window = Window.partitionBy("hash_a", "hash_b", "heat").orderBy(
        "key", "first_line"
    )
    is_duplicate = F.rank().over(rank_window) > 1
    return (
        windows.withColumn(
            "heat", F.pmod(F.xxhash64("key", "first_line"), F.lit(num_salts))
        )
        .withColumn("heat", F.when(is_duplicate, F.col("heat")))
        .withColumn("later", F.isnotnull("heat") | is_duplicate)
        .filter("later")
    )


def _spans_by_document(windows: DataFrame) -> DataFrame:
    """Return one row per `key` with the merged `spans` covered by its windows.

    Grouping by the key's fields rather than the join key itself runs the merge in a separate
    stage, so its aggregation buffers take no memory from the tasks that process the texts.
    """
    key_fields = windows.select("key.*").columns
    covered = F.sort_array(F.collect_set(F.struct("first_line", "last_line")))
    return (
        windows.select("key.*", "first_line", "last_line")
        .groupBy(key_fields)
        .agg(let(covered, _merge_spans).alias("spans"))
        .select(F.struct(*key_fields).alias("key"), "spans")
    )


def _merge_spans(covered: Column) -> Column:
    """Merge overlapping or adjacent windows, which must be sorted by both first and last line."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first_line"] > left["last_line"] + 1, F.lit(True))

    start_windows = F.filter(
        covered, lambda window, i: has_gap(F.get(covered, i - 1), window)
    )
    end_windows = F.filter(
        covered, lambda window, i: has_gap(window, F.get(covered, i + 1))
    )
    return F.arrays_zip(start_windows["first_line"], end_windows["last_line"]).cast(
        _SPANS_TYPE
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(spans, lambda span: span["last_line"] + 1), 0
        )
        ends = F.array_append(spans["first_line"], F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
