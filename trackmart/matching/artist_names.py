"""Match artist names that are distinct in the dimension but likely refer to the same artist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmart.functions.text import normalize_name
from trackmart.operators.components import connected_components
from trackmart.operators.joins import salted_join
from trackmart.operators.rows import distinct_values, filter_not_null
from trackmart.operators.skew import KeySkew, measure_skew
from trackmart.sources.scratch import checkpoint_dataframe

_NAMES_PER_SALT = 32


def _count_spellings(tracks_df: DataFrame) -> DataFrame:
    """Count rows per artist name, then add the normalized form so it is computed once per name."""
    by_name = filter_not_null(tracks_df, "artist_name").groupBy("artist_name")
    return by_name.agg(F.count("*").alias("row_count")).withColumn(
        "folded_name", normalize_name("artist_name")
    )


def find_name_variants(tracks_df: DataFrame) -> DataFrame:
    """Map names that differ only in case or whitespace to their most frequent spelling."""
    spellings_df = checkpoint_dataframe(_count_spellings(tracks_df)).filter(
        "folded_name <> ''"
    )
    most_frequent = F.min_by(
        "artist_name", F.struct(-F.col("row_count"), "artist_name")
    )
    canonical_df = (
        spellings_df.groupBy("folded_name")
        .agg(most_frequent.alias("canonical_name"), F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return salted_join(spellings_df, canonical_df, ["folded_name"]).select(
        "artist_name", "folded_name", "canonical_name", "row_count", "spellings"
    )


def find_similar_names(tracks_df: DataFrame) -> DataFrame:
    """Return all pairs of normalized names with a Levenshtein distance of 1."""
    names_df = checkpoint_dataframe(
        _count_spellings(tracks_df)
        .groupBy(F.col("folded_name").alias("name"))
        .agg(F.sum("row_count").alias("rows"))
        .withColumn("id", F.xxhash64("name"))
    ).filter("name <> ''")
    candidates_df = find_one_edit_candidates(names_df).distinct()
    entries_df = names_df.select("id", F.struct("name", "rows").alias("entry"))
    pairs_df = candidates_df.join(entries_df, "id").join(
        entries_df.toDF("other_id", "other"), "other_id"
    )
    # Compare the actual names to drop false positives caused by hash collisions.
    return (
        pairs_df.filter(F.levenshtein("entry.name", "other.name", 1) == 1)
        .selectExpr("least(entry, other) AS a", "greatest(entry, other) AS b")
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "a.rows AS rows_a",
            "b.rows AS rows_b",
        )
        .distinct()
    )


def find_one_edit_candidates(names_df: DataFrame) -> DataFrame:
    """Return candidate (`id`, `other_id`) pairs at edit distance 1, where `id` is a name's hash.

    Each name is expanded into its single-character deletion variants. Two names are one edit apart
    if and only if they share a variant at the same position, or one is a variant of the other. The
    join therefore produces only matching pairs, and shuffles fixed-size hashes instead of names.
    """
    # Position 0 deletes nothing and represents the original name.
    positions_df = names_df.selectExpr(
        "id", "name", "explode(sequence(0, length(name))) AS position"
    )
    deletions_df = positions_df.selectExpr(
        "id",
        "position",
        "substring(name, position, 1) AS taken",
        "IF(position = 0, id, xxhash64(overlay(name, '', position, 1))) AS rest",
    )
    # The alphabet size bounds the names per variant, but the number of pairs is quadratic in that.
    # Salt one side of the join and replicate the other across all salts.
    group_size = F.count("*").over(Window.partitionBy("rest"))
    shared_df = deletions_df.withColumn("crowd", group_size).filter("crowd > 1")
    num_salts = F.ceil(F.col("crowd") / _NAMES_PER_SALT)
    salted_df = shared_df.withColumn("salt", F.pmod("id", num_salts)).alias("a")
    replicated_df = shared_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).alias("b")
    is_substitution = "a.position = b.position AND a.taken < b.taken"
    is_insertion = "a.position = 0 AND b.position > 0"
    matches_df = salted_df.join(replicated_df.hint("merge"), ["rest", "salt"])
    return matches_df.filter(f"{is_substitution} OR {is_insertion}").selectExpr(
        "a.id", "b.id AS other_id"
    )


def build_identity_groups(tracks_df: DataFrame) -> DataFrame:
    """Group all names into connected components linked by shared track ids or normalized names."""
    spellings_df = checkpoint_dataframe(_count_spellings(tracks_df))
    credits_df = distinct_values(tracks_df, "track_id", "artist_name")
    edges_df = _link_by_shared_value(
        credits_df, "track_id", measure_skew(tracks_df, ["track_id"])
    ).union(
        _link_by_shared_value(spellings_df.filter("folded_name <> ''"), "folded_name")
    )
    components_df = connected_components(edges_df).toDF("artist_name", "group_name")
    members_df = spellings_df.join(components_df, "artist_name", "left").select(
        "artist_name", F.coalesce("group_name", "artist_name").alias("group_name")
    )
    non_root_counts_df = components_df.groupBy("group_name").count()
    with_counts_df = salted_join(
        members_df,
        non_root_counts_df,
        ["group_name"],
        "left",
        skew=measure_skew(components_df, ["group_name"]),
    )
    return with_counts_df.selectExpr(
        "artist_name", "group_name", "1 + nvl(count, 0) AS group_size"
    )


def _link_by_shared_value(
    names_df: DataFrame, join_key: str, skew: KeySkew | None = None
) -> DataFrame:
    """Link names that share a `join_key` value to their minimum name, avoiding all-pairs edges."""
    hubs_df = (
        names_df.groupBy(join_key)
        .agg(F.min("artist_name").alias("hub"), F.count("*").alias("names"))
        .filter("names > 1")
    )
    return salted_join(names_df, hubs_df, [join_key], skew=skew).select(
        "artist_name", "hub"
    )
