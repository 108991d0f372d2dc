"""Tests for bit packing and token file storage."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from trackmart.llm import jobs
from trackmart.llm.bit_packing import bits_needed, pack, unpack
from trackmart.llm.token_files import TokenFiles, write_token_files
from trackmart.llm.tokenizer import ID_TYPE, resolve_tokenizer_path


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        values = (
            np.random.default_rng(count).integers(0, 1 << bits, count).astype(ID_TYPE)
        )
        values[-1:] = (1 << bits) - 1
        packed_int = sum(int(value) << i * bits for i, value in enumerate(values))
        assert pack(values, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack(pack(values, bits), bits, count).tolist() == values.tolist()


def test_bit_width_is_minimal_and_invalid_input_is_rejected():
    assert [
        bits_needed(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="too few"):
        unpack(b"\0\0", 9, 2)


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, ID_TYPE))))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.packed_tokens(spark, sample_dir).collect())) == expected
    )


def test_edge_cases_form_contiguous_stream_with_random_access(
    spark, tmp_path, many_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(150)),
        generate_text(50_000),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (500, "twice"),
        (500, "twice"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1])).repartition(3)
    output_dir = tmp_path / "token files"
    eos_id = 70_000
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    write_token_files(
        docs, str(output_dir), tokenizer_path, eos_id, block_text_bytes=2000
    )
    shards = list((output_dir / "shards").iterdir())
    # Simulate an orphaned shard from a task attempt whose executor was lost.
    (output_dir / "shards" / "00000000-999999.bin").write_bytes(b"\xff" * 10)

    tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), eos_id])
        for doc_id, text in rows
    ]
    stream = [token for _, ids in expected for token in ids]
    token_files = TokenFiles(spark, str(output_dir))
    actual = token_files.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in actual
    ] == expected
    end_offsets = [row.start + row.n_tokens for row in actual]
    assert [0, *end_offsets] == [*(row.start for row in actual), len(stream)]

    assert token_files.bits == 17 and len(shards) > 1
    padding_bytes = sum(shard.stat().st_size for shard in shards) - len(stream) * 17 / 8
    assert 0 <= padding_bytes < token_files.blocks.count()
    for start, stop in [
        (0, 1),
        (13, 9001),
        (777, 777),
        (len(stream) - 3, len(stream) + 9),
    ]:
        assert token_files.ids_between(start, stop).tolist() == stream[start:stop]
    for doc_id, ids in expected[::60]:
        assert token_files.ids_of(doc_id).tolist() == ids
    with pytest.raises(KeyError):
        token_files.ids_of(499)


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, output_dir)
    assert (
        write_token_files(documents(spark, []), output_dir, tokenizer_path, 2)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, tokenizer_path, 2)
