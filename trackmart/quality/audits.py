"""Warehouse audits: key integrity, reconciliation, and conflicts masked by the modelling rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.functions.keys import KEY_SEPARATOR, NULL_KEY_PART, surrogate_key
from trackmart.operators.aggregates import sum_or_zero, union_all
from trackmart.operators.rows import filter_not_null, sort_key
from trackmart.schemas import ALBUM_KEY, STREAM_KEY
from trackmart.warehouse.star import ALBUM_TRACK_ORDER, Star
from trackmart.warehouse.store import Warehouse

REQUIRED_FACT_COLUMNS = ("track_id", "artist_id", "album_id", "release_date")


def run_integrity_tests(star: Star) -> DataFrame:
    """Run uniqueness, not-null and relationship tests on the star schema, one row per test."""
    tables = {
        "dim_artist": star.artists,
        "dim_album": star.albums,
        "fact_streams": star.fact,
    }
    not_null_tests = {
        ("fact_streams", column, "not_null"): F.count_if(F.isnull(column))
        for column in REQUIRED_FACT_COLUMNS
    }
    return union_all(
        _run_key_tests(
            tables, "artist_id", "dim_artist", users=("fact_streams", "dim_album")
        ),
        _run_key_tests(tables, "album_id", "dim_album", users=("fact_streams",)),
        _run_key_tests(tables, "stream_id", "fact_streams", users=()),
        _aggregate_test_results(star.fact, not_null_tests),
    ).withColumn("passed", F.col("failures") == 0)


def _run_key_tests(
    tables: dict[str, DataFrame], key: str, parent_table: str, users: tuple[str, ...]
) -> DataFrame:
    """Test a key's uniqueness in `parent_table` and referential integrity in the `users` tables.

    Counting rows per key value and table covers both tests, and avoids a join skewed by hot keys.
    """
    table_names = (parent_table, *users)
    occurrences = union_all(
        *(
            tables[name].select(key, F.lit(name).alias("found_in"))
            for name in table_names
        )
    )
    key_counts = (
        filter_not_null(occurrences, key)
        .groupBy(key)
        .agg(
            *(F.count_if(F.col("found_in") == name).alias(name) for name in table_names)
        )
    )
    tests = {(parent_table, key, "unique"): F.count_if(F.col(parent_table) > 1)}
    for child_table in users:
        tests[child_table, key, "relationship"] = sum_or_zero(
            F.when(F.col(parent_table) == 0, F.col(child_table))
        )
    return _aggregate_test_results(key_counts, tests)


def _aggregate_test_results(
    df: DataFrame, tests: dict[tuple[str, str, str], Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(test).alias("test_name"),
            failures.alias("failures"),
        )
        for (table, column, test), failures in tests.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def reconcile_layers(
    staging_df: DataFrame,
    fact_df: DataFrame,
    daily_df: DataFrame,
    monthly_df: DataFrame,
) -> DataFrame:
    """Return each layer's streams per release year, and the streams each mart excludes by design."""
    release_year = F.year("release_date").alias("release_year")
    stream_count = F.col("stream_count")
    layer_streams_df = union_all(
        staging_df.select(
            release_year,
            stream_count.alias("staging_total"),
            F.when(F.isnull("artist_name"), stream_count).alias("no_artist_total"),
            F.when(F.isnull("genre"), stream_count).alias("no_genre_total"),
        ),
        fact_df.select("release_year", stream_count.alias("fact_total")),
        daily_df.select(release_year, F.col("total_streams").alias("daily_total")),
        monthly_df.select(
            "release_year", F.col("total_streams").alias("monthly_total")
        ),
    )
    layers = ("staging", "fact", "daily", "monthly", "no_artist", "no_genre")
    return layer_streams_df.groupBy("release_year").agg(
        *(sum_or_zero(f"{layer}_total").alias(f"{layer}_total") for layer in layers)
    )


def reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `reconcile_layers` on the stored tables to detect stale marts."""
    layers = (
        warehouse.staging,
        warehouse.fact_streams,
        *warehouse.mart_tables.values(),
    )
    return reconcile_layers(*(table.read() for table in layers))


def surrogate_key_collisions(tracks: DataFrame) -> DataFrame:
    """Find distinct albums, or distinct track-market pairs, that share a surrogate key."""
    key_parts = ("first_part", "second_part")
    album_keys = filter_not_null(tracks, "album_name").select(
        F.lit("album_id"), *ALBUM_KEY
    )
    stream_keys = tracks.select(F.lit("stream_id"), *STREAM_KEY)
    natural_keys = album_keys.union(stream_keys).toDF("key_name", *key_parts)
    # A concatenated key is ambiguous only if a part is null or contains the separator or the
    # null placeholder.
    concatenated = F.concat(*key_parts)
    is_ambiguous = (
        concatenated.isNull()
        | concatenated.contains(KEY_SEPARATOR)
        | concatenated.contains(NULL_KEY_PART)
    )
    candidates_df = natural_keys.filter(is_ambiguous).withColumn(
        "key_value", surrogate_key(*key_parts)
    )
    # The collected set is bounded: a key has at most a few pairs per separator in its input string.
    pairs_by_key = candidates_df.groupBy("key_name", "key_value").agg(
        F.collect_set(F.struct(*key_parts)).alias("pairs")
    )
    return pairs_by_key.filter(F.size("pairs") > 1).select(
        "key_name",
        "key_value",
        F.inline("pairs"),
        F.size("pairs").cast("long").alias("pair_count"),
    )


def album_attribute_conflicts(tracks: DataFrame) -> DataFrame:
    """Find albums with conflicting labels or genres and count the rows the dimension overrides."""
    variants = (
        filter_not_null(tracks, "album_name")
        .groupBy(*ALBUM_KEY, "label", "genre")
        .agg(
            F.count("*").alias("rows"),
            F.min(sort_key(ALBUM_TRACK_ORDER)).alias("place"),
        )
    )
    # Wrap each column in a struct so that null counts as a distinct value.
    albums = variants.groupBy(*ALBUM_KEY).agg(
        F.min_by(F.struct("label", "genre", "rows"), "place").alias("chosen"),
        F.count_distinct(F.struct("label")).alias("label_values"),
        F.count_distinct(F.struct("genre")).alias("genre_values"),
        F.sum("rows").alias("row_count"),
    )
    return albums.filter("row_count > chosen.rows").selectExpr(
        *ALBUM_KEY,
        "chosen.label",
        "chosen.genre",
        "label_values",
        "genre_values",
        "row_count",
        "row_count - chosen.rows AS overruled_rows",
    )
