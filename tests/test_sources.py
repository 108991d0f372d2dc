"""Tests for CSV parsing and table storage. The malformed files are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    RUN_DATE,
    format_csv_record,
    build_csv_text,
    write_landing_csv,
    make_df,
    make_landing_df,
    make_landing_row,
    session_settings,
)
from tests.compare import assert_same_rows, rows_of
from tests.traffic import traffic
from trackmart.schemas import TRACK_COLUMNS
from trackmart.sources import landing
from trackmart.sources.csv_records import ParsedCsv
from trackmart.sources.scratch import (
    IterationStore,
    new_scratch_path,
    get_checkpoint_dir,
)
from trackmart.sources.tables import MissingTableError, Table

CSV_FRAGMENTS = [
    "a",
    "é🎵",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "#",
    "NULL",
    "\x00",
    "'",
]

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def generate_adversarial_rows(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)

    def random_value():
        return (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 4]))) or None
        )

    return [
        make_landing_row(
            **{name: random_value() for name in rng.sample(TRACK_COLUMNS, 7)}
        )
        for _ in range(count)
    ]


def as_tuples(rows) -> list[tuple]:
    return sorted(
        (tuple(row.get(name) for name in TRACK_COLUMNS) for row in rows), key=repr
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, warehouse):
    df = make_landing_df(
        spark, [*generate_adversarial_rows(400, seed=1), {"drop_date": RUN_DATE}]
    )
    warehouse.cleansed.replace(df)
    assert_same_rows(warehouse.cleansed.read(), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("split_bytes", ["128m", "999"], ids=["whole", "split"])
def test_read_drop_is_independent_of_split_size(spark, tmp_path, line_end, split_bytes):
    header_like_row = dict(zip(TRACK_COLUMNS, TRACK_COLUMNS))
    rows = [
        *generate_adversarial_rows(200, seed=2),
        dict.fromkeys(TRACK_COLUMNS),
        header_like_row,
    ]
    malformed = ["too,short", " ", ",".join("x" * 20), 'one,"two\nlines"']
    write_landing_csv(tmp_path, RUN_DATE, [*rows, "", *malformed], line_end=line_end)
    with session_settings(
        spark, {**SMALL_ARROW_BATCH_CONF, MAX_PARTITION_BYTES_SETTING: split_bytes}
    ):
        actual = landing.read_drop(spark, f"{tmp_path}/drop_date={RUN_DATE}").collect()
    assert as_tuples(
        row.asDict() for row in actual if row.record_text is None
    ) == as_tuples(rows)
    assert sorted(
        row.record_text for row in actual if row.record_text is not None
    ) == sorted(malformed)


@pytest.mark.parametrize(
    "header", [TRACK_COLUMNS[::-1], TRACK_COLUMNS[:-1]], ids=["reordered", "short"]
)
def test_read_drop_rejects_mismatched_header(spark, tmp_path, header):
    write_landing_csv(tmp_path, RUN_DATE, [make_landing_row()], header=header)
    with pytest.raises(ValueError, match="CSV header"):
        landing.read_drop(spark, f"{tmp_path}/drop_date={RUN_DATE}")


def test_read_drop_handles_per_file_line_endings_and_wide_records(spark, tmp_path):
    write_landing_csv(
        tmp_path, RUN_DATE, [make_landing_row("LF"), "," * 30_000], name="large.csv"
    )
    write_landing_csv(
        tmp_path,
        RUN_DATE,
        [make_landing_row("CRLF", track_name="a\r\nb")],
        "b.csv",
        line_end="\r\n",
    )
    write_landing_csv(
        tmp_path,
        RUN_DATE,
        [make_landing_row("CR"), make_landing_row("CR", track_name="a\rb")],
        "c.csv",
        line_end="\r",
    )
    drop_df = landing.read_drop(spark, f"{tmp_path}/drop_date={RUN_DATE}")
    assert rows_of(drop_df, "track_id", "track_name", "record_text") == [
        ("CR", "Song", None),
        ("CR", "a\rb", None),
        ("CRLF", "a\r\nb", None),
        ("LF", "Song", None),
        (None, None, "," * 30_000),
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "700"], ids=["whole", "split"])
@pytest.mark.parametrize("max_record_bytes", [10**6, 1000])
def test_unclosed_quote_yields_one_malformed_row_per_line(
    spark, tmp_path, split_bytes, max_record_bytes
):
    unclosed_lines = [
        'X,"never closed',
        *build_csv_text(make_landing_row(f"T{n}") for n in range(40)).splitlines()[1:],
    ]
    preceding_row = make_landing_row("before", track_name="two\nlines")
    (tmp_path / "open.csv").write_text(build_csv_text([preceding_row, *unclosed_lines]))
    late_closed_lines = [*unclosed_lines, 'at last"' + "," * 17]
    (tmp_path / "late.csv").write_text(
        build_csv_text([*late_closed_lines, make_landing_row("after")])
    )

    parsed = ParsedCsv(
        spark, new_scratch_path(spark, "records"), TRACK_COLUMNS, max_record_bytes
    )
    with session_settings(
        spark, {**SMALL_ARROW_BATCH_CONF, MAX_PARTITION_BYTES_SETTING: split_bytes}
    ):
        parsed.parse(
            landing.read_supplier_lines(spark, str(tmp_path)), landing.file_location()
        )
    within_limit = len("\n".join(late_closed_lines)) < max_record_bytes
    valid_ids, malformed_lines = (
        (["X"], unclosed_lines)
        if within_limit
        else ([], unclosed_lines + late_closed_lines)
    )
    assert rows_of(landing.get_data_records(parsed), "track_id", "record_text") == [
        *((track_id, None) for track_id in [*valid_ids, "after", "before"]),
        *((None, line) for line in sorted(malformed_lines)),
    ]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    rows = [make_landing_row(f"T{n}", track_name="a,b") for n in range(3000)] + [
        make_landing_row(track_name="a\nb")
    ] * 5
    write_landing_csv(tmp_path, RUN_DATE, rows)
    with session_settings(spark, {MAX_PARTITION_BYTES_SETTING: "50k"}), traffic(
        spark
    ) as metrics:
        assert (
            len(landing.read_drop(spark, f"{tmp_path}/drop_date={RUN_DATE}").collect())
            == 3005
        )
    assert 0 < metrics["shuffled"] < 30


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_byte_order_mark_before_header_is_ignored(spark, tmp_path, line_end):
    (tmp_path / "tracks.csv").write_bytes(
        build_csv_text([make_landing_row()], line_end=line_end).encode("utf-8-sig")
    )
    assert [
        row.track_id for row in landing.read_drop(spark, str(tmp_path)).collect()
    ] == ["T1"]


def test_records_match_python_csv_reader_across_split_boundaries(spark, tmp_path):
    unescaped_quote_records = [
        format_csv_record(make_landing_row(track_name="_").values())[:-11].replace(
            "_", text
        )
        for text in ('12" mix', 'mix 12"')
    ]
    multi_split_row = make_landing_row(
        track_name="line\n" * 60, label='ends "quoted"\n'
    )
    text = build_csv_text(
        [
            *generate_adversarial_rows(15, 3),
            *unescaped_quote_records,
            multi_split_row,
            "",
            *generate_adversarial_rows(15, 4),
        ]
    )
    (tmp_path / "tracks.csv").write_bytes(text.encode())
    with session_settings(spark, {MAX_PARTITION_BYTES_SETTING: "97"}):
        records_df = landing.parse_supplier_records(
            landing.read_supplier_lines(spark, str(tmp_path))
        )
        actual = rows_of(records_df, "record_number", *TRACK_COLUMNS)
    expected = enumerate(csv.reader(io.StringIO(text, newline="")))
    assert actual == [
        (record_number, *(field or None for field in fields))
        for record_number, fields in expected
        if fields
    ]


def test_supplier_files_are_validated_independently(spark, tmp_path):
    write_landing_csv(
        tmp_path,
        RUN_DATE,
        [make_landing_row(), "a,b", format_csv_record(TRACK_COLUMNS)],
        name="good 100%+.csv",
    )
    write_landing_csv(
        tmp_path, RUN_DATE, ["x"], name="swapped.csv", header=TRACK_COLUMNS[::-1]
    )
    write_landing_csv(tmp_path, RUN_DATE, [], name="header_only.csv")
    (tmp_path / "late_header.csv").write_text("\n" + format_csv_record(TRACK_COLUMNS))
    parts_dir = tmp_path / "file_name=in%3Dparts.csv"
    parts_dir.mkdir()
    (parts_dir / "part-0").write_text(
        format_csv_record(TRACK_COLUMNS, quoting=csv.QUOTE_ALL) + '\nT2,"two\n'
    )
    (parts_dir / "part-1").write_text('parts"' + "," * 17 + "\n")

    records_df = landing.store_landing_records(
        spark, str(tmp_path), new_scratch_path(spark, "records")
    )
    assert rows_of(records_df, "file_name", "status", "track_name", "record_text") == [
        ("good 100%+.csv", "malformed", None, "a,b"),
        ("good 100%+.csv", "ok", "Song", None),
        ("good 100%+.csv", "ok", "track_name", None),
        ("in=parts.csv", "ok", "two\nparts", None),
        ("late_header.csv", "bad_header", None, format_csv_record(TRACK_COLUMNS)),
        ("swapped.csv", "bad_header", None, "x"),
    ]


def test_find_drop_path_supports_partitioned_and_flat_layouts(spark, tmp_path):
    landing_dir = write_landing_csv(tmp_path, RUN_DATE, [make_landing_row()])
    partition_dir = f"{landing_dir}/drop_date={RUN_DATE}"
    assert landing.find_drop_path(spark, landing_dir, RUN_DATE) == partition_dir
    assert landing.find_drop_path(spark, landing_dir, date(2020, 1, 1)) is None
    assert (
        landing.find_drop_path(spark, partition_dir, date(2020, 1, 1)) == partition_dir
    )
    assert landing.find_drop_path(spark, f"{landing_dir}/absent", RUN_DATE) is None


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    df = make_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "part int, value string"
    )
    table = Table(spark, str(tmp_path / "table"), df.schema, partition_by=("part",))
    with pytest.raises(MissingTableError):
        table.read()
    assert table.or_empty().read().collect() == []
    table.replace(df)
    untouched_files = sorted(Path(table.partition_path(3)).iterdir())

    table.replace_partitions(
        table.read().filter("part = 1").selectExpr("part", "upper(value) AS value"),
        [1, 2, None],
    )
    assert rows_of(table.read()) == [(1, "A"), (3, "c")]
    assert sorted(Path(table.partition_path(3)).iterdir()) == untouched_files


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    df = make_df(spark, [(1, "a"), (2, "b")], "part int, value string")
    table = Table(spark, str(tmp_path / "table"), df.schema, partition_by=("part",))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(df)
        table.replace(df.filter("part = 2"))
    assert rows_of(table.read()) == [(2, "b")]


def test_rewrite_recovers_table_after_interrupted_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), spark.range(0).schema)
    table.rewrite(lambda df: df.union(spark.range(2)))
    with pytest.raises(PySparkException, match="power cut"):
        table.replace(
            spark.range(1).selectExpr("IF(id = 0, raise_error('power cut'), id) AS id")
        )
    assert rows_of(table.read()) == []

    table.rewrite(lambda df: df.selectExpr("id + 10 AS id"))
    assert rows_of(table.read()) == [(10,), (11,)]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(get_checkpoint_dir(spark) + "/x_")
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_iteration_store_retains_only_latest_step(spark):
    store = IterationStore(spark, "doubling")
    state_df = spark.range(3)
    for _ in range(3):
        state_df = store.advance(state_df.selectExpr("id * 2 AS id"))
    assert rows_of(state_df) == [(0,), (8,), (16,)]
    step_dir = Path(state_df.inputFiles()[0].removeprefix("file://")).parent
    assert list(step_dir.parent.iterdir()) == [step_dir]
