"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
import itertools
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.llm.chat_template import ChatTemplate, Turn
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_passthrough_ddl,
    split_batches,
)
from trackmart.operators.skew import measure_skew
from trackmart.operators.windows import RunningSum, GroupTotal, with_window_measures

DEFAULT_PART_BYTES = 4 << 20

_BATCH_BYTES = 4 << 20
_BATCH_CONVERSATIONS = 1000

# Audit fields that are summed or hashed across the parts of a conversation.
_COUNT_FIELDS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_FIELDS = ("turns", "loss")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = DEFAULT_PART_BYTES,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into one text per conversation.

    Returns `conv_id`, `part`, `whole`, `formatted`, `escaped_turns` and `loss_spans`, which holds
    the `start` and `end` code point offsets of each text whose role is in `loss_roles`.
    Conversations larger than `part_bytes` are split at turn boundaries into multiple rows so they
    can be distributed across tasks; concatenating the rows in `part` order gives the full text.
    Unsplit conversations have a single part 0 with `whole` set to true.

    Turns are ordered by `turn` (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept as repeated turns, and null ids form one conversation.
    Other columns are ignored. Empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in Turn._fields)
    overhead_bytes = len(template.render([Turn("", "")]).text.encode())
    size = (F.octet_length("role") + F.octet_length("text") + overhead_bytes).cast(
        "long"
    )
    sized_df = turns_df.select("conv_id", "turn", role, text).withColumn("size", size)
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    skew = measure_skew(turns_df, ["conv_id"])
    offsets_df = with_window_measures(
        sized_df,
        ["conv_id"],
        order_by,
        skew,
        stop=RunningSum("size"),
        end=GroupTotal("size"),
    )
    part = F.expr(f"(stop - size) DIV {part_bytes:d}").alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("stop", "role", "text"))).alias(
        "turns"
    )
    is_whole = (F.sum("size") == F.max("end")).alias("whole")
    parts_df = offsets_df.groupBy("conv_id", part).agg(
        sorted_turns, is_whole, F.sum("size").alias("size")
    )

    def render_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "size", _BATCH_BYTES):
            chats = [
                template.render([Turn(row["role"], row["text"]) for row in part_turns])
                for part_turns in batch["turns"].to_pylist()
            ]
            yield {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "whole": batch["whole"],
                "formatted": [chat.text for chat in chats],
                "escaped_turns": [chat.escaped_turns for chat in chats],
                "loss_spans": [
                    [
                        (start, end)
                        for turn, start, end in chat.turns
                        if turn.role in loss_roles
                    ]
                    for chat in chats
                ],
            }

    output_ddl = "formatted string, escaped_turns long, loss_spans array<struct<start:long,end:long>>"
    return map_batches(
        parts_df,
        render_batches,
        f"{get_passthrough_ddl(parts_df, 'conv_id', 'part', 'whole')}, {output_ddl}",
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` into per-conversation audit counts and digests.

    Returns `conv_id`; `n_turns` and `turns_sha256`, computed over each turn's role and text, both
    newline-terminated; `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and
    `formatted_chars`. Parts are parsed before the shuffle, so `whole` parts shuffle digests instead
    of text. SHA-256 cannot be parallelized, so each multi-part conversation is streamed through a
    single task that holds only a few parts in memory at a time.
    """

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "formatted", _BATCH_BYTES):
            yield _rows_to_columns(
                [_parse_part(part, template) for part in batch.to_pylist()]
            )

    def aggregate_conversations(batches: Batches) -> Iterator[Columns]:
        sub_batches = split_batches(batches, "turns", _BATCH_BYTES)
        parts = itertools.chain.from_iterable(
            batch.to_pylist() for batch in sub_batches
        )
        rows = (
            _aggregate_parts(group)
            for _, group in itertools.groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(itertools.islice(rows, _BATCH_CONVERSATIONS)):
            yield _rows_to_columns(batch_rows)

    keys = ("conv_id", "part", "whole")
    fields = [
        *(f"{name} long" for name in _COUNT_FIELDS),
        *(f"{name} binary" for name in _HASH_FIELDS),
    ]
    parsed_df = map_batches(
        formatted_df.select(*keys, "formatted", "loss_spans"),
        parse_batches,
        ", ".join([get_passthrough_ddl(formatted_df, *keys), *fields]),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = (
        f"{get_passthrough_ddl(formatted_df, 'conv_id')}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return map_batches(sorted_df, aggregate_conversations, schema)


def _parse_part(part: dict, template: ChatTemplate) -> dict:
    """Parse a part into its counts and the bytes to hash, or their digests if it is `whole`."""
    chat = part.pop("formatted")
    spans = part.pop("loss_spans")
    turns = [f"{role}\n{text}\n" for (role, text), _, _ in template.parse(chat)]
    loss_text = "".join(
        template.unescape(chat[span["start"] : span["end"]]) for span in spans
    )
    payloads = {"turns": "".join(turns).encode(), "loss": loss_text.encode()}
    if part["whole"]:
        payloads = {
            name: hashlib.sha256(content).digest() for name, content in payloads.items()
        }
    counts = {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(chat),
    }
    return part | counts | payloads


def _aggregate_parts(parts: Iterable[dict]) -> dict:
    """Aggregate the ordered parts of one conversation into a single audit row."""
    counts = Counter()
    hashers = {name: hashlib.sha256() for name in _HASH_FIELDS}
    for part in parts:
        counts.update({name: part[name] for name in _COUNT_FIELDS})
        for name, hasher in hashers.items():
            hasher.update(part[name])
    digests = {
        f"{name}_sha256": part[name].hex() if part["whole"] else hasher.hexdigest()
        for name, hasher in hashers.items()
    }
    return {"conv_id": part["conv_id"], **counts, **digests}


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
