"""Builders for small test inputs. All names, ids and corrupted values are synthetic."""

import csv
import io
import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmart.clock import run_time_for_date
from trackmart.operators.key_sets import MAX_BROADCAST_SETTING
from trackmart.operators.skew import MIN_HOT_ROWS_SETTING
from trackmart.schemas import (
    LANDING_TRACKS_SCHEMA,
    STAGING_SCHEMA,
    TRACK_CHANGES_SCHEMA,
    TRACK_COLUMNS,
)
from trackmart.sources.inputs import INPUT_SCHEMAS
from trackmart.sources.tables import create_local_dataframe

RUN_DATE = date(2026, 5, 15)
RUN_TIME = run_time_for_date(RUN_DATE)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# Force large-scale query plans on small inputs: hot keys are split and joins are shuffled.
CLUSTER_PLAN_CONF = {
    MIN_HOT_ROWS_SETTING: "0",
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Write a small table to as many files as a large one.
SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

VALID_TRACK = {
    "track_id": "T1",
    "track_name": "Song",
    "artist_name": "Artist",
    "album_name": "Album",
    "release_date": date(2023, 1, 15),
    "genre": "Pop",
    "duration_ms": 210300,
    "popularity": 75,
    "danceability": Decimal("0.750"),
    "energy": Decimal("0.800"),
    "key": 5,
    "loudness": Decimal("-5.20"),
    "mode": 1,
    "instrumentalness": Decimal("0.0010"),
    "tempo": Decimal("120.00"),
    "stream_count": 1000,
    "country": "TH",
    "explicit": False,
    "label": "Label",
}


def make_staging_row(track_id="T1", **overrides) -> dict:
    """Build a valid staging row with optional field overrides."""
    return {**VALID_TRACK, "_loaded_at": RUN_TIME, "track_id": track_id, **overrides}


def make_landing_row(track_id="T1", **overrides) -> dict:
    """Build a valid landing row with optional field overrides."""
    string_fields = {name: str(value) for name, value in VALID_TRACK.items()}
    return {**string_fields, "drop_date": RUN_DATE, "track_id": track_id, **overrides}


def make_change_row(
    change_id: int, offset_hours: float, track_id="T1", op="update", **overrides
) -> dict:
    """Build a change event that occurred and was published `offset_hours` after the load."""
    event_time = RUN_TIME + timedelta(hours=offset_hours)
    metadata = {
        "change_id": change_id,
        "op": op,
        "changed_at": event_time,
        "published_at": event_time,
    }
    return {**metadata, **VALID_TRACK, "track_id": track_id, **overrides}


def make_df(spark, rows, schema_ddl: str):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def make_staging_df(spark, rows):
    return create_local_dataframe(spark, rows, STAGING_SCHEMA)


def generate_tracks_df(spark, num_rows: int):
    """Generate staging rows `T0`, `T1`, ... with distinct artists and release dates across a year."""
    column_exprs = {
        "track_id": "'T' || id",
        "artist_name": "'Artist ' || id",
        "release_date": "DATE '2023-01-01' + int(id % 365)",
    }
    id_expr = f"explode(sequence(0, {num_rows - 1})) AS id"
    numbered_df = make_staging_df(spark, [make_staging_row()]).selectExpr("*", id_expr)
    return numbered_df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).drop("id")


def make_landing_df(spark, rows):
    return create_local_dataframe(spark, rows, LANDING_TRACKS_SCHEMA)


def make_changes_df(spark, rows):
    return create_local_dataframe(spark, rows, TRACK_CHANGES_SCHEMA)


def write_parquet(path: Path, rows, schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def format_csv_record(fields, **dialect) -> str:
    """Format one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def build_csv_text(rows, header=TRACK_COLUMNS, line_end="\n") -> str:
    """Serialize landing rows as CSV with a header. String rows are included verbatim."""
    records = (
        (
            row
            if isinstance(row, str)
            else format_csv_record(row[name] for name in TRACK_COLUMNS)
        )
        for row in rows
    )
    return "".join(
        record + line_end for record in (format_csv_record(header), *records)
    )


def write_landing_csv(
    landing_dir: Path, drop_date: date, rows, name="tracks.csv", **csv_options
) -> str:
    """Write a CSV file to the `drop_date` partition and return the landing directory."""
    path = landing_dir / f"drop_date={drop_date}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(build_csv_text(rows, **csv_options).encode())
    return str(landing_dir)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Each column lists its hot (most frequent) value first, followed by edge cases.
EDGE_CASE_VALUES = {
    "track_id": ["HOT", "", " ", "a-b", "a", *(f"T{number}" for number in range(60))],
    "track_name": [
        "Song",
        " song ",
        "SONG",
        'a,"b"\nc',
        "back\\slash",
        "x\r\ny",
        "\t",
        "🎵" * 300,
    ],
    "artist_name": [
        *(
            "Various",
            "various",
            f"Various{NO_BREAK_SPACE}",
            "Varios",
            "Variouss",
            "Vraious",
        ),
        *(
            "b-c",
            "c",
            "d",
            "",
            WIDE_SPACE,
            "Zoë  Ø",
            "zoë ø",
            "🎵a",
            "🎶a",
            "ｚ",
            "NULL",
        ),
    ],
    "album_name": ["Hits", "a", "a-b", "", "Hits ", "N/A"],
    "release_date": [
        *(date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 3), date(2022, 12, 31)),
        *(date(2023, 2, 28), date(2024, 1, 1), date(2024, 2, 29), date(1969, 12, 31)),
    ],
    "genre": ["Pop", "pop", "Rock, Hard", "", "A/B"],
    "duration_ms": [210300, 212300, 214301, 216000, 0, -300, -299, 299, 2**63 - 1],
    "popularity": [50, 0, 100, 51, -1, 101, 32767, -32768],
    "danceability": [
        *map(Decimal, ("0.500", "0", "1", "0.001", "1.001", "-0.001", "99.999"))
    ],
    "energy": [*map(Decimal, ("0.100", "0.101", "0.999", "-99.999"))],
    "key": [0, 11],
    "loudness": [*map(Decimal, ("-5.20", "-60", "0"))],
    "mode": [1, 0],
    "instrumentalness": [*map(Decimal, ("0", "0.0001", "0.9999"))],
    "tempo": [*map(Decimal, ("120.10", "0.01", "99999.99"))],
    "stream_count": [100, 0, 1, 3, 200, 10001, -100, -7, 5 * 10**9, 10**15],
    "country": ["US", "NA", "us", "b-c", "c", ""],
    "explicit": [False, True],
    "label": ["Big", "Small", "", "big"],
}

EDGE_CASE_STRINGS = {
    "release_date": [
        *(
            "03/04/2020",
            "12/25/2020",
            "12-25-2020",
            "25-12-2020",
            "2020/1/5",
            " 2023-1-5\t",
        ),
        *(
            "2023-02-30",
            "0000-01-01",
            "0001-01-01",
            "31/12/1899",
            "2026-05-14",
            "2099-12-31",
            "tba",
        ),
    ],
    "explicit": ["1", " true", "False\x1f", "TRUE", "1.0", "no; never"],
    **dict.fromkeys(
        [
            "duration_ms",
            "popularity",
            "danceability",
            "key",
            "loudness",
            "tempo",
            "stream_count",
        ],
        [
            *(
                "0",
                "1",
                "+1",
                "01",
                "1.",
                ".5",
                "-0.5",
                "1e0",
                "6.125e-1",
                f"{NO_BREAK_SPACE}1 ",
            ),
            *(
                "-7.125",
                "11.9",
                "150",
                "99999.995",
                "1e999",
                "nan",
                "1d",
                "1_0",
                "0x1",
                "๕",
            ),
        ],
    ),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate skewed rows for every input table, with each hot value in over a third of them."""
    rng = random.Random(seed)

    def generate_track() -> dict:
        def sample_value(values):
            draw = rng.random()
            return (
                values[0] if draw < 0.4 else None if draw < 0.47 else rng.choice(values)
            )

        row = {name: sample_value(values) for name, values in EDGE_CASE_VALUES.items()}
        return {**row, "country": "US"} if row["track_id"] == "HOT" else row

    def generate_landing_row(drop_date: date, **overrides) -> dict:
        track = generate_track()
        varied_columns = (
            "track_id",
            "track_name",
            "artist_name",
            "album_name",
            "release_date",
        )
        varied_columns += ("genre", "stream_count", "country", "label")
        row = make_landing_row(
            **{
                name: None if track[name] is None else str(track[name])
                for name in varied_columns
            }
        )
        for name in rng.sample(sorted(EDGE_CASE_STRINGS), rng.choice([0, 0, 1, 1, 3])):
            row[name] = rng.choice([*EDGE_CASE_STRINGS[name], "", None])
        return {**row, "drop_date": drop_date, **overrides}

    def generate_change_row(change_id: int) -> dict:
        fields = generate_track()
        op = rng.choice(["insert", "update", "update", "DELETE", "delete"])
        row = make_change_row(
            change_id,
            rng.randrange(200) / 2,
            fields.pop("track_id") or "T0",
            op,
            **fields,
        )
        delay = timedelta(seconds=rng.choice([-5, 0.25, 600, 600.000001, 90_000]))
        return {**row, "published_at": row["changed_at"] + delay}

    staged = [make_staging_row(**generate_track()) for _ in range(500)]
    changes = [generate_change_row(number) for number in range(300)]
    # The first batch passes the quality gate, the third has no valid rows, and the dates have a gap.
    drop_dates = [date(2026, 5, day) for day in (9, 10, 11, 13, 15)]
    landing = [
        generate_landing_row(drop_dates[0], track_id=f"T{number}")
        for number in range(150)
    ]
    landing += [
        generate_landing_row(day)
        for day in (drop_dates[1], drop_dates[4])
        for _ in range(200)
    ]
    landing += [
        generate_landing_row(drop_dates[3], track_id=f"T{number}")
        for number in range(150)
    ]
    landing += [{"drop_date": drop_dates[2]}, *landing[200:220]]
    rejection_times = [
        datetime(2026, 5, 13, 23, 59, tzinfo=timezone.utc),
        run_time_for_date(date(2026, 6, 1)),
    ]
    corrected = [
        generate_landing_row(
            RUN_DATE,
            error_reason="fixed",
            ingestion_timestamp=rng.choice(rejection_times),
        )
        for _ in range(60)
    ]
    return {
        "staged_tracks": staged + staged[:40] + [{"_loaded_at": RUN_TIME}] * 2,
        "track_changes": changes + changes[::10],
        "landing_tracks": landing,
        "corrected_tracks": corrected,
    }
