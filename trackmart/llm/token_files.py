"""Distributed reads and writes of a corpus stored as one stream of bit-packed token ids.

Directory layout:

- `shards/*.bin`: byte-aligned blocks of whole documents. Ids use the minimum bit width for the
  vocabulary, so id `i` is located `i * bits` bits from the block's offset.
- `blocks/`: a Parquet index with one row per block: its `file` and `byte_offset`, its `start` in
  the stream and `n_ids`, and the `doc_ids` and `lengths` of its documents.
- `format.json`: `bits` and `end_id`. It is written last and serves as the completion marker.

Each task attempt writes a separate file, and only the attempt that Spark commits is indexed.
Executor loss can therefore leave orphaned files, but cannot corrupt the dataset.
"""

import json
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.llm.bit_packing import GROUP_SIZE, bits_needed, pack, packed_size, unpack
from trackmart.llm.documents import materialize
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    to_utf8_bytes,
)
from trackmart.llm.tokenizer import ID_TYPE, load_codec, broadcast_tokenizer
from trackmart.operators.skew import shuffle_tasks
from trackmart.operators.windows import RunningSum, with_window_measures
from trackmart.sources import files

DEFAULT_BLOCK_TEXT_BYTES = 4 << 20

_BLOCK_SCHEMA = "file string, byte_offset long, n_ids long, doc_ids array<long>, lengths array<long>"


class TokenFiles:
    """Reader for a fully written directory of token files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        if not files.exists(spark, f"{self.folder}/format.json"):
            raise FileNotFoundError(f"no complete token files in {folder}")
        self.bits = json.loads(
            files.read_text_file(spark, f"{self.folder}/format.json")
        )["bits"]
        self.blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, start long").parquet(
            f"{self.folder}/blocks"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

        The ids are little-endian 32-bit integers and include the end-of-document id.
        """
        folder, bit_width = self.folder, self.bits

        def read_blocks(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for row_index in range(len(batch)):
                    (block,) = batch.slice(row_index, 1).to_pylist()
                    ids = _read_ids(folder, bit_width, block, 0, block["n_ids"])
                    doc_offsets = np.cumsum([0, *block["lengths"][:-1]])
                    yield {
                        "doc_id": block["doc_ids"],
                        "start": block["start"] + doc_offsets,
                        "n_tokens": block["lengths"],
                        "ids": [
                            token_ids.tobytes()
                            for token_ids in np.split(ids, doc_offsets[1:])
                        ],
                    }

        # The index is far smaller than the data it references, so Spark would use too few partitions.
        num_partitions = shuffle_tasks(self.blocks.sparkSession)
        blocks_df = self.blocks.repartition(num_partitions, "file", "byte_offset")
        return map_batches(
            blocks_df, read_blocks, "doc_id long, start long, n_tokens long, ids binary"
        )

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`, reading only its byte range."""
        block = (
            self.blocks.filter(F.array_contains("doc_ids", doc_id))
            .orderBy("start")
            .first()
        )
        if block is None:
            raise KeyError(doc_id)
        *preceding, length = block.lengths[: block.doc_ids.index(doc_id) + 1]
        return _read_ids(
            self.folder,
            self.bits,
            block.asDict(),
            sum(preceding),
            sum(preceding) + length,
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, clipped to the stream, reading only that range."""
        overlapping_df = self.blocks.filter(
            f"start < {stop:d} AND start + n_ids > {start:d}"
        )
        chunks = [np.empty(0, ID_TYPE)]
        for block in sorted(
            overlapping_df.select("start", "n_ids", "file", "byte_offset").collect()
        ):
            begin = max(start - block.start, 0)
            end = min(stop - block.start, block.n_ids)
            chunks.append(
                _read_ids(
                    self.folder, self.bits, block.asDict(), begin, max(begin, end)
                )
            )
        return np.concatenate(chunks)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = DEFAULT_BLOCK_TEXT_BYTES,
) -> TokenFiles:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    `folder` must not already exist. Null and empty texts produce only `end_id`, and a text larger
    than `block_text_bytes` gets its own block. Every row is written: null `doc_id`s sort last, and
    duplicates are ordered by text hash. Other columns are ignored. Empty input writes no shards.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    bit_width = bits_needed(max(load_codec(tokenizer.value).id_count, end_id + 1))
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def write_shard(batches: Batches) -> Iterator[Columns]:
        task_context = TaskContext.get()
        codec = load_codec(tokenizer.value)
        file_name = (
            f"{task_context.partitionId():08d}-{task_context.taskAttemptId()}.bin"
        )
        blocks = split_batches(batches, "text", block_text_bytes)
        if (block := next(blocks, None)) is None:
            return
        filesystem, shards_dir = _resolve_filesystem(f"{folder}/shards")
        filesystem.create_dir(shards_dir)
        with filesystem.open_output_stream(f"{shards_dir}/{file_name}") as shard:
            while block is not None:
                encoded = [
                    ids + end_bytes
                    for ids in codec.encode(to_utf8_bytes(block["text"]))
                ]
                lengths = [len(ids) // ID_TYPE.itemsize for ids in encoded]
                yield {
                    "file": [file_name],
                    "byte_offset": [shard.tell()],
                    "n_ids": [sum(lengths)],
                    "doc_ids": [block["doc_id"].to_pylist()],
                    "lengths": [lengths],
                }
                shard.write(pack(np.frombuffer(b"".join(encoded), ID_TYPE), bit_width))
                block = next(blocks, None)

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks_df = materialize(
        map_batches(sorted_df, write_shard, _BLOCK_SCHEMA), "token_blocks"
    )
    index_df = with_window_measures(
        blocks_df, [], ["file", "byte_offset"], stop=RunningSum("n_ids")
    )
    index_df.selectExpr(*blocks_df.columns, "stop - n_ids AS start").write.parquet(
        f"{folder}/blocks"
    )
    files.write_text_file(
        spark,
        f"{folder}/format.json",
        json.dumps({"bits": bit_width, "end_id": end_id}),
    )
    return TokenFiles(spark, folder)


def _read_ids(
    folder: str, bit_width: int, block: dict, start: int, stop: int
) -> np.ndarray:
    """Return a block's ids in `[start, stop)`, reading from a byte-aligned group boundary."""
    aligned_start = start - start % GROUP_SIZE
    filesystem, path = _resolve_filesystem(f"{folder}/shards/{block['file']}")
    with filesystem.open_input_file(path) as shard:
        offset = block["byte_offset"] + packed_size(aligned_start, bit_width)
        data = shard.read_at(packed_size(stop - aligned_start, bit_width), offset)
    return unpack(data, bit_width, stop - aligned_start)[start - aligned_start :]


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not percent-encoded."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
