"""Near-duplicate detection using SimHash fingerprints and connected components.

Exact duplicates share a fingerprint and are reduced to one row before comparison, so a large group
of duplicates costs no more to compare than a single document.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.llm.documents import row_key, pack_row, materialize
from trackmart.llm.hamming import BITS, find_near_duplicate_edges
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_passthrough_ddl,
    to_utf8_bytes,
)
from trackmart.operators.components import connected_components
from trackmart.operators.joins import salted_join
from trackmart.sources.scratch import checkpoint_dataframe

SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased,
    words are split on ASCII whitespace, and repeated shingles count each time. A text shorter than
    a shingle is treated as one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's lowest id).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and blank texts have fingerprint zero, which is matched like any other. Rows with null or
    duplicate ids are grouped by their own text; `component_id` is null only if every id in the
    group is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the lowest id in each group from `find_near_duplicate_groups`.

    Null ids sort last, ties go to the lowest text hash, and duplicate rows are reduced to one.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys_to_keep = representatives.select(F.col("leader").alias("key")).distinct()
    # Stored keys have nullable fields. Cast now, as an implicit cast in the join adds a shuffle.
    join_key = row_key().cast(keys_to_keep.schema["key"].dataType).alias("key")
    keyed_docs = docs.select(join_key, pack_row(docs))
    return (
        keyed_docs.join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield {"key": batch["key"], "fingerprint": fingerprints}

    texts = docs.select(row_key(), "text")
    schema = f"{get_passthrough_ddl(texts, 'key')}, fingerprint long"
    return materialize(map_batches(texts, fingerprint_batches, schema), "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the lowest row key in its group."""
    unique_fingerprints = checkpoint_dataframe(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(
            unique_fingerprints.select("fingerprint"), max_distance
        )
    )
    group_members = checkpoint_dataframe(
        unique_fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = group_members.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(group_members.drop("first"), representatives, ["root"]).select(
        "fingerprint", "leader"
    )
