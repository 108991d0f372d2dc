"""Change data capture (CDC) logic: select the latest change per key and build attribute history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.operators.rows import last_row_per_key
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import Lag, with_window_measures
from trackmart.schemas import STREAM_KEY

# Changes are applied in event-time order, not arrival order.
CHANGE_ORDER = ("changed_at", "change_id")

TRACKED_ATTRIBUTES = ("artist_name", "album_name", "genre", "label")


def is_delete() -> Column:
    """Return whether a change deletes its key. All other changes contain the full new row."""
    return F.col("op") == "delete"


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each track and country, including deletes."""
    return last_row_per_key(changes, STREAM_KEY, CHANGE_ORDER)


def attribute_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key's artist, album, genre and label.

    A version ends when one of these attributes changes or the key is deleted. Current versions
    have a null `valid_to`.
    """
    state = F.when(~is_delete(), F.struct(*TRACKED_ATTRIBUTES))
    states = last_row_per_key(
        changes.select(*STREAM_KEY, *CHANGE_ORDER, state.alias("state")),
        [*STREAM_KEY, "changed_at"],
        ["change_id"],
    ).withColumnRenamed("changed_at", "valid_from")
    skew = measure_skew(changes, STREAM_KEY)
    transitions = (
        with_window_measures(
            states, STREAM_KEY, ["valid_from"], skew, state_before=Lag("state")
        )
        .filter("state IS DISTINCT FROM state_before")
        .select(*STREAM_KEY, "state", "valid_from")
    )
    versions = with_window_measures(
        transitions,
        STREAM_KEY,
        [F.desc("valid_from")],
        skew,
        valid_to=Lag("valid_from"),
    )
    return versions.filter("state IS NOT NULL").select(
        *STREAM_KEY, "state.*", "valid_from", "valid_to"
    )
