"""Parallel parsing of large CSV files that may contain multiline records.

Spark reads a multiline CSV file in a single task, because it cannot tell whether an arbitrary line
starts a record. This module scans files once as text, using regular input splits. Each line is
speculatively parsed as a complete record and stored with its parser state for both possible cases:
its split starts outside a quoted field, or inside one. A one-row summary per split then resolves
which case applies. Only the lines of the few multiline records are shuffled, to be reassembled and
parsed again.
"""

import itertools
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from trackmart.schemas import build_schema
from trackmart.sources import files
from trackmart.sources.tables import (
    CSV_QUOTING,
    Table,
    full_refresh,
    create_local_dataframe,
)

OK = "ok"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"

# Split lines on LF only; the CR of a CRLF line ending is handled per record.
LINE_OPTIONS = {"lineSep": "\n"}

# Cap the size of reassembled records so an unclosed quote cannot exhaust a task's memory.
DEFAULT_MAX_RECORD_BYTES = 16 << 20

# A quote starts a quoted field only as the field's first character. Elsewhere it is a literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|)'
_ENDS_INSIDE_QUOTES = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

# A line's parser state within its split: records completed before it (`ended`), bytes of the
# current record before it (`held`), and whether the line ends inside a quoted field (`open`).
_PARSER_STATE_TYPE = "struct<ended:long,held:long,open:boolean>"
# Constant within a split and longer than most lines, so stored only on the split's first line.
_LINEAGE_COLUMNS = ("location", "path", "split")
_SPLITS_SCHEMA = build_schema(
    split_id=LongType(),
    location=StringType(),
    path=StringType(),
    split=LongType(),
    header_ok=BooleanType(),
    ended_before=LongType(),
    held_before=LongType(),
)


def with_split_metadata(lines: DataFrame) -> DataFrame:
    """Return lines from Spark's text source with their file `path` and `split` start offset."""
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
    )


@dataclass(frozen=True)
class ParsedCsv:
    """CSV files with headers, parsed once and materialized for all downstream consumers."""

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    max_record_bytes: int = DEFAULT_MAX_RECORD_BYTES

    def parse(
        self,
        lines: DataFrame,
        location: Column,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> dict[str, bool]:
        """Parse `lines`, overwrite the stored output and return each file's header validity.

        `lines` must come from `with_split_metadata` in scan order, without a shuffle. `location`
        maps each `path` to its logical file; a file with several paths is read in path order.
        `derived_columns` are stored with each record and are evaluated in order from its `path`,
        `location`, fields and `record_text`.
        """
        derived_columns = {"location": location, **(derived_columns or {})}
        text = F.col("value")
        matches_header = (F.col("line") == 0) & text.rlike(rf"{self._header}\r?\z")
        lines_with_state = _with_parser_states(lines, self._header).withColumn(
            "like_header", matches_header
        )
        # Most lines can be rebuilt by joining their fields with commas, so omit their raw text.
        is_plain = F.isnull("record_text") & ~text.contains('"')
        compact_columns = {
            "has_return": text.endswith("\r"),
            "value": F.when(~is_plain, text),
        }
        compact_columns |= {
            name: F.when(F.col("line") == 0, F.col(name)) for name in _LINEAGE_COLUMNS
        }
        parsed = self._with_fields(
            lines_with_state, F.lit(True), derived_columns
        ).withColumns(compact_columns)
        stored_lines = full_refresh(parsed, f"{self.folder}/lines")

        splits = _resolve_split_states(stored_lines)
        multiline_records = self._mended(
            self._placed(stored_lines, splits).filter("NOT is_record"), derived_columns
        )
        full_refresh(multiline_records, f"{self.folder}/mended")
        manifest = {
            "splits": splits,
            "lines": stored_lines.schema.json(),
            "mended": multiline_records.schema.json(),
        }
        # The manifest is in the directory that is overwritten first, so it is never left stale.
        files.write_text_file(self.spark, self._note_path, json.dumps(manifest))
        return {split["location"]: split["header_ok"] for split in splits}

    def exists(self) -> bool:
        """Return whether the output of a completed parse exists."""
        return files.exists(self.spark, self._note_path)

    def records(self) -> DataFrame:
        """Return each stored record with its `record_number` (0 for the header) and `status`.

        `OK` records have parsed fields; all others have null fields and retain `record_text`.
        Empty records after the header are skipped. A record whose quote never closes, or closes
        only beyond `max_record_bytes`, produces one malformed row per line.
        """
        manifest = json.loads(files.read_text_file(self.spark, self._note_path))
        lines_table, multiline_table = (
            Table(
                self.spark,
                f"{self.folder}/{name}",
                StructType.fromJson(json.loads(manifest[name])),
            )
            for name in ("lines", "mended")
        )
        single_line_records = self._placed(
            lines_table.read(), manifest["splits"]
        ).filter("is_record AND (record_text IS DISTINCT FROM '' OR record_number = 0)")
        records = single_line_records.select(*multiline_table.schema.names).union(
            multiline_table.read()
        )
        return records.withColumns(
            {
                **{
                    name: F.expr(f"IF(header_ok, `{name}`, NULL)")
                    for name in self.columns
                },
                "status": F.when(~F.col("header_ok"), BAD_HEADER)
                .when(F.isnull("record_text"), OK)
                .otherwise(MALFORMED),
                "record_text": F.when(
                    F.col("header_ok"), F.col("record_text")
                ).otherwise(_strip_carriage_return()),
            }
        ).drop("header_ok", "value")

    @property
    def _note_path(self) -> str:
        return f"{self.folder}/lines/_splits.json"

    @property
    def _header(self) -> str:
        return "^" + ",".join(
            f'(?:{name}|"{name}")' for name in map(re.escape, self.columns)
        )

    def _with_fields(
        self,
        raw_records: DataFrame,
        should_parse: Column,
        derived_columns: Mapping[str, Column],
    ) -> DataFrame:
        """Parse each `value` with the expected field count; keep the others in `record_text`."""
        text = F.col("record_text")
        num_columns = len(self.columns)
        has_quote = text.contains('"')
        is_complete = text.rlike(rf"^(?:{_FIELD},){{{num_columns - 1}}}{_FIELD}\z")
        schema_ddl = ", ".join(f"`{name}` string" for name in self.columns)
        tokenized = raw_records.withColumn(
            "record_text", _strip_carriage_return()
        ).withColumns(
            {
                "plain": F.when(
                    should_parse & ~has_quote, F.split(text, ",", num_columns + 1)
                ),
                "quoted": F.when(
                    should_parse & has_quote & is_complete,
                    F.from_csv(text, schema_ddl, CSV_QUOTING),
                ),
            }
        )
        is_plain = f"size(plain) = {num_columns}"
        fields = {
            name: F.expr(f"nullif(IF({is_plain}, plain[{index}], quoted.`{name}`), '')")
            for index, name in enumerate(self.columns)
        }
        unparsed_text = F.expr(
            f"IF({is_plain} OR quoted IS NOT NULL, NULL, record_text)"
        )
        parsed = tokenized.withColumns({**fields, "record_text": unparsed_text}).drop(
            "plain", "quoted"
        )
        for name, expression in derived_columns.items():
            parsed = parsed.withColumn(name, expression)
        return parsed

    def _placed(self, lines: DataFrame, splits: list[dict]) -> DataFrame:
        """Restore each stored line's `value` and resolve its record position within its file."""
        state = "IF(held_before > 0, from_inside, from_outside)"
        pending_bytes = f"{state}.held + IF({state}.ended = 0, held_before, 0)"
        fields = ", ".join(f"nvl(`{name}`, '')" for name in self.columns)
        columns = {
            "value": f"nvl(value, concat_ws(',', {fields}) || IF(has_return, '\\r', ''))",
            "record_number": f"ended_before + {state}.ended",
            "is_record": f"{pending_bytes} = 0 AND NOT {state}.open",
            "fits": f"{pending_bytes} + size <= {self.max_record_bytes}",
            "closes": f"NOT {state}.open",
        }
        joined = lines.drop(*_LINEAGE_COLUMNS).join(
            create_local_dataframe(self.spark, splits, _SPLITS_SCHEMA), "split_id"
        )
        return joined.withColumns({name: F.expr(sql) for name, sql in columns.items()})

    def _mended(
        self, fragments: DataFrame, derived_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Reassemble and parse multiline records. Each line past the size limit is its own group."""
        overflow_key = F.expr("IF(fits, NULL, struct(path, split, line))").alias(
            "alone"
        )
        grouped = fragments.groupBy(
            "location", "header_ok", "record_number", overflow_key
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(path, split, line, value))).value AS lines"
            ),
            F.expr("bool_or(closes AND fits) AS whole"),
            F.min("path").alias("path"),
            F.min("line_end").alias("line_end"),
        )
        raw_records = grouped.withColumn(
            "value",
            F.expr("explode(IF(whole, array(array_join(lines, line_end)), lines))"),
        )
        return self._with_fields(raw_records, F.col("whole"), derived_columns).select(
            *derived_columns,
            "header_ok",
            "record_number",
            *self.columns,
            "record_text",
            "value",
        )


def _strip_carriage_return() -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves in `value`."""
    return F.expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")


def _with_parser_states(lines: DataFrame, header_pattern: str) -> DataFrame:
    """Add `split_id`, the line number in the split and the `from_outside`/`from_inside` states."""
    text = F.col("value")
    # A file with CR-only line endings is read as a single line that starts with the header.
    line_end = F.when(text.rlike(rf"(?s){header_pattern}\r."), "\r").otherwise("\n")
    lines = lines.withColumn("line_end", line_end).withColumn(
        "value",
        F.expr(r"explode(IF(line_end = '\r', split(value, '\r'), array(value)))"),
    )
    has_quote = text.contains('"')
    sized_lines = lines.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 1,
            "split_id": F.xxhash64("path", "split"),
        }
    )
    line_metadata = F.struct(
        "split_id",
        (has_quote & text.rlike(_ENDS_INSIDE_QUOTES)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_INSIDE_QUOTES)).alias(
            "stays_open"
        ),
        "size",
    )
    return sized_lines.withColumn("trace", _track_quote_state(line_metadata)).select(
        *sized_lines.columns, "trace.*"
    )


def _track_quote_state(line_metadata: Column) -> Column:
    """Track quote state across a partition's lines in scan order, avoiding the sort SQL needs.

    Only line metadata is sent to Python, never the text. The nested functions are closures, so
    they are serialized by value and executors do not need this package installed.
    """

    def advance_state(
        lines: pa.RecordBatch, record_count: int, pending_bytes: int, was_open: bool
    ):
        """Return each line's parser state and the final state, given an initial state."""
        opens, stays_open, sizes = map(
            np.asarray, lines.select(["opens", "stays_open", "size"])
        )
        # Each line sets the quote state unconditionally, toggles it, or leaves it unchanged.
        toggles = np.cumsum(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        is_open = (
            np.where(last_reset < 0, was_open, (opens + toggles)[last_reset]) + toggles
        ) % 2 == 1
        record_counts = np.cumsum(np.r_[record_count, ~is_open])
        offsets = np.cumsum(np.r_[pending_bytes, sizes])
        offsets_in_record = offsets - np.maximum.accumulate(
            offsets * np.r_[False, ~is_open]
        )
        line_states = pa.record_batch(
            {
                "ended": record_counts[:-1],
                "held": offsets_in_record[:-1],
                "open": is_open,
            }
        )
        return line_states.to_struct_array(), (
            record_counts[-1],
            offsets_in_record[-1],
            is_open[-1],
        )

    @F.arrow_udf(
        f"line long, from_outside {_PARSER_STATE_TYPE}, from_inside {_PARSER_STATE_TYPE}"
    )
    def compute_parser_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split_id = None
        for batch in map(pa.RecordBatch.from_struct_array, filter(len, batches)):
            split_ids = batch["split_id"].to_numpy()
            boundaries = [
                0,
                *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                len(split_ids),
            ]
            for start, stop in itertools.pairwise(boundaries):
                if split_ids[start] != split_id:
                    split_id, line_count, states = (
                        split_ids[start],
                        0,
                        [(0, 0, False), (0, 0, True)],
                    )
                lines = batch.slice(start, stop - start)
                line_states, states = zip(
                    *(advance_state(lines, *state) for state in states)
                )
                line_numbers = pa.array(
                    np.arange(line_count, line_count := line_count + len(lines))
                )
                field_names = ["line", "from_outside", "from_inside"]
                yield pa.StructArray.from_arrays(
                    [line_numbers, *line_states], field_names
                )

    # Each result depends on earlier lines, so mark the UDF nondeterministic to block filter pushdown.
    return compute_parser_states.asNondeterministic()(line_metadata)


def _resolve_split_states(lines: DataFrame) -> list[dict]:
    """Resolve each split's initial state. Collects one row per split, comparable to scan planning."""
    split_starts = lines.filter("line = 0").select(
        "split_id", *_LINEAGE_COLUMNS, "like_header"
    )
    split_ends = lines.groupBy("split_id").agg(
        F.max_by("size", "line").alias("size"),
        *(
            F.max_by(f"{state_column}.{field}", "line").alias(f"{state_column}_{field}")
            for state_column in ("from_outside", "from_inside")
            for field in ("ended", "held", "open")
        ),
    )
    summaries = sorted(
        split_starts.join(split_ends, "split_id").collect(),
        key=itemgetter(*_LINEAGE_COLUMNS),
    )
    if len({split.split_id for split in summaries}) < len(summaries):
        raise ValueError("two splits of the CSV files have the same id")
    resolved = []
    for _, splits in itertools.groupby(summaries, lambda split: split.location):
        resolved += _resolve_file_split_states(list(splits))
    return resolved


def _resolve_file_split_states(splits: list[Row]) -> list[dict]:
    resolved, record_count, pending_bytes = [], 0, 0
    for split in splits:
        initial_state = {
            "header_ok": splits[0].like_header,
            "ended_before": record_count,
            "held_before": pending_bytes,
        }
        resolved.append(
            {name: split[name] for name in ("split_id", *_LINEAGE_COLUMNS)}
            | initial_state
        )
        state_column = "from_inside" if pending_bytes else "from_outside"
        split_record_count, split_pending_bytes, is_open = (
            split[f"{state_column}_{field}"] for field in ("ended", "held", "open")
        )
        record_count += split_record_count + (not is_open)
        pending_bytes = (
            (0 if split_record_count else pending_bytes)
            + split_pending_bytes
            + split.size
            if is_open
            else 0
        )
    return resolved
