"""BPE encoding with chunk-level deduplication, and BPE decoding.

1. Split texts into content-defined chunks and count the chunk digests in Spark.
2. Encode each repeated chunk once, reading it from one of the documents that contain it.
3. Join its token ids to every occurrence and encode each document's remaining text. Repair chunk
   boundaries by re-encoding a growing window around each until the tokens match on both sides.
"""

import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.llm.chunking import ChunkingConfig
from trackmart.llm.documents import row_key, materialize
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_passthrough_ddl,
    split_batches,
    to_utf8_bytes,
)
from trackmart.llm.tokenizer import ID_TYPE, Codec, load_codec, broadcast_tokenizer
from trackmart.operators.joins import salted_join

_BATCH_BYTES = 2 << 20
_INITIAL_WINDOW_BYTES = 4


class EncodedSpan(NamedTuple):
    """A byte range of a text and its token ids when encoded in isolation."""

    start: int
    end: int
    ids: bytes


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode documents, returning `doc_id`, `n_tokens`, `ids` and `reused_bytes`.

    `ids` are little-endian 32-bit integers, identical to the tokenizer's output for the whole text
    without special tokens added. `reused_bytes` counts the text bytes in shared chunks.
    `with_decoded` also decodes the ids into a `decoded` column in the same pass.

    Null and empty texts produce no ids. Each input row produces one output row, even with a null
    or duplicate `doc_id`. Other columns are ignored. Empty input produces an empty result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(row_key(), "text")
    occurrences = materialize(
        _locate_chunks(texts, tokenizer, chunking), "chunk_places"
    )
    # Both joins on the texts reuse the same exchange, so the texts are shuffled only once.
    compressed_df = _compress_texts(texts)
    reused_df = salted_join(
        occurrences,
        _encode_shared_chunks(compressed_df, occurrences, tokenizer),
        ["digest"],
    )
    spans_df = reused_df.groupBy("key").agg(
        F.collect_set(F.struct(*EncodedSpan._fields)).alias("pieces")
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        codec = load_codec(tokenizer.value)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in split_batches(batches, "text_bytes", _BATCH_BYTES):
            shared_spans = [
                sorted(
                    {
                        EncodedSpan(s["start"], s["end"], decompress(s["ids"]))
                        for s in raw_spans or ()
                    }
                )
                for raw_spans in batch["pieces"].to_pylist()
            ]
            ids = encode_with_shared_spans(
                codec, list(map(decompress, batch["packed"].to_pylist())), shared_spans
            )
            columns = {
                "doc_id": batch["key"].field("doc_id"),
                "n_tokens": [len(token_ids) // ID_TYPE.itemsize for token_ids in ids],
                "ids": ids,
                "reused_bytes": [
                    sum(end - start for start, end, _ in spans)
                    for spans in shared_spans
                ],
            }
            yield columns | ({"decoded": codec.decode(ids)} if with_decoded else {})

    schema = f"{get_passthrough_ddl(docs, 'doc_id')}, n_tokens long, ids binary, reused_bytes long"
    decoded_ddl = ", decoded string" if with_decoded else ""
    return map_batches(
        compressed_df.join(spans_df, "key", "left"),
        encode_batches,
        schema + decoded_ddl,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `decoded`.

    Null ids decode to an empty string. Other columns are ignored, and no shuffle is needed.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        codec = load_codec(tokenizer.value)
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            ids = batch["ids"].fill_null(b"").to_pylist()
            yield {"doc_id": batch["doc_id"], "decoded": codec.decode(ids)}

    schema = f"{get_passthrough_ddl(encoded_df, 'doc_id')}, decoded string"
    return map_batches(encoded_df.select("doc_id", "ids"), decode_batches, schema)


def encode_with_shared_spans(
    codec: Codec, texts: Sequence[bytes], shared_spans: Sequence[Sequence[EncodedSpan]]
) -> list[bytes]:
    """Encode each text, reusing its already encoded spans, which must be sorted by offset."""
    gaps = [_find_gaps(spans, len(text)) for text, spans in zip(texts, shared_spans)]
    gap_ids = iter(
        codec.encode(
            [text[a:b] for text, text_gaps in zip(texts, gaps) for a, b in text_gaps]
        )
    )
    return [
        _merge_encoded_spans(
            codec,
            text,
            sorted([*spans, *(EncodedSpan(*gap, next(gap_ids)) for gap in text_gaps)]),
        )
        for text, spans, text_gaps in zip(texts, shared_spans, gaps)
    ]


def _find_gaps(spans: Sequence[EncodedSpan], length: int) -> list[tuple[int, int]]:
    starts = [0, *(span.end for span in spans)]
    ends = [*(span.start for span in spans), length]
    return [(start, end) for start, end in zip(starts, ends) if start < end]


def _merge_encoded_spans(
    codec: Codec, text: bytes, spans: Sequence[EncodedSpan]
) -> bytes:
    """Merge the token ids of consecutive spans into the encoding of the whole text.

    A window around each span boundary is re-encoded and doubled until its first and last tokens
    match those on either side. Windows end at word boundaries, so tokens outside cannot change.
    """
    if len(spans) < 2:
        return spans[0].ids if spans else b""
    word_boundaries = [0, *codec.borders(text).tolist(), len(text)]
    id_size = ID_TYPE.itemsize
    ids = bytearray(spans[0].ids)
    for start, end, span_ids in spans[1:]:
        radius, converged = _INITIAL_WINDOW_BYTES, False
        while not converged:
            low = word_boundaries[
                bisect.bisect_right(word_boundaries, max(start - radius, 0)) - 1
            ]
            high = min(
                word_boundaries[
                    bisect.bisect_left(word_boundaries, min(start + radius, end))
                ],
                end,
            )
            tail = codec.encode_one(text[low:start])
            head = codec.encode_one(text[start:high])
            window_ids = codec.encode_one(text[low:high])
            left_matches = low == 0 or (
                ids.endswith(tail) and window_ids[:id_size] == tail[:id_size]
            )
            right_matches = high == end or (
                span_ids.startswith(head) and window_ids[-id_size:] == head[-id_size:]
            )
            radius = 2 * max(start - low, high - start)
            converged = left_matches and right_matches
        ids[len(ids) - len(tail) :] = window_ids + span_ids[len(head) :]
    return bytes(ids)


def _locate_chunks(
    texts: DataFrame, tokenizer: Broadcast, chunking: ChunkingConfig
) -> DataFrame:
    """Return each chunk's document key, 128-bit `digest` and byte offsets.

    Chunks without a word boundary are skipped and encoded with their document instead, because
    boundary repair would replace all their ids anyway.
    """

    def chunk_texts(batches: Batches) -> Iterator[Columns]:
        codec = load_codec(tokenizer.value)
        for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
            chunks = [
                (row_idx, xxhash.xxh3_128_digest(text[start:end]), start, end)
                for row_idx, text in enumerate(to_utf8_bytes(batch["text"]))
                for start, end in _spans_with_word_boundaries(
                    chunking.spans(text), codec.borders(text)
                )
            ]
            if chunks:
                row_indices, digests, starts, ends = zip(*chunks)
                keys = batch["key"].take(list(row_indices))
                yield {"key": keys, "digest": digests, "start": starts, "end": ends}

    schema = f"{get_passthrough_ddl(texts, 'key')}, digest binary, start int, end int"
    return map_batches(texts, chunk_texts, schema)


def _spans_with_word_boundaries(
    spans: Iterator[tuple[int, int]], word_boundaries: Sequence[int]
) -> Iterator[tuple[int, int]]:
    for start, end in spans:
        if bisect.bisect_right(word_boundaries, start) < bisect.bisect_left(
            word_boundaries, end
        ):
            yield start, end


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with Zstandard, which shuffles a third less data than Spark's default codec."""

    def compress_batches(batches: Batches) -> Iterator[Columns]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in split_batches(batches, "text", 4 * _BATCH_BYTES):
            raw_texts = to_utf8_bytes(batch["text"])
            sizes = list(map(len, raw_texts))
            compressed = list(map(compress, raw_texts))
            yield {"key": batch["key"], "text_bytes": sizes, "packed": compressed}

    schema = f"{get_passthrough_ddl(texts, 'key')}, text_bytes long, packed binary"
    # Keys are never null, but without an explicit filter Spark would infer one for the inner join
    # only. The plans would then differ, preventing exchange reuse between the two joins.
    return map_batches(texts, compress_batches, schema).filter(F.isnotnull("key"))


def _encode_shared_chunks(
    compressed_df: DataFrame, occurrences: DataFrame, tokenizer: Broadcast
) -> DataFrame:
    """Return the `digest` and compressed token `ids` of each chunk that occurs more than once."""
    first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
    chunk_counts = occurrences.groupBy("digest").agg(
        first_occurrence, F.count("*").alias("places")
    )
    chunk_list = F.collect_list(F.struct("digest", "first.start", "first.end")).alias(
        "wanted"
    )
    chunks_by_doc = (
        chunk_counts.filter("places > 1")
        .groupBy(F.col("first.key").alias("key"))
        .agg(chunk_list)
    )

    def encode_chunks(batches: Batches) -> Iterator[Columns]:
        codec = load_codec(tokenizer.value)
        decompress = zstandard.ZstdDecompressor().decompress
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in split_batches(batches, "text_bytes", _BATCH_BYTES):
            texts = map(decompress, batch["packed"].to_pylist())
            chunks = {
                chunk["digest"]: text[chunk["start"] : chunk["end"]]
                for text, doc_chunks in zip(texts, batch["wanted"].to_pylist())
                for chunk in doc_chunks
            }
            ids = codec.encode(list(chunks.values()))
            yield {"digest": list(chunks), "ids": list(map(compress, ids))}

    source_docs = compressed_df.join(chunks_by_doc, "key").dropDuplicates(["key"])
    return map_batches(source_docs, encode_chunks, "digest binary, ids binary")
