"""Tests for per-word BPE encoding, content-defined chunking and chunk reuse across documents."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.traffic import get_physical_plan
from trackmart.llm import jobs
from trackmart.llm.bpe import (
    EncodedSpan,
    decode_documents,
    encode_with_shared_spans,
    encode_documents,
)
from trackmart.llm.chunking import ChunkingConfig
from trackmart.llm.tokenizer import ID_TYPE, Codec, resolve_tokenizer_path

FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x85",
        "\x1c",
        "'",
        "s",
        "'ll",
        ".",
        "12",
    ),
    *(
        "the",
        "Th",
        "ing",
        "e",
        "\u0301",
        "é",
        "Σ",
        "İ",
        "\u1112",
        "\u1161",
        "日本",
        "🙂",
    ),
    *("<|endoftext|>", "<|end", "oftext|>"),
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def library(name):
    return load_reference_tokenizer(name)


@pytest.fixture(scope="module")
def codec(library) -> Codec:
    return Codec(library)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(codec, library, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    encoded = codec.encode([text.encode() for text in texts])
    assert encoded == list(map(as_bytes, expected))
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(encoded).to_pylist() == decoded


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=EDGE_CASE_TEXT, seed=st.integers())
def test_encoding_matches_reference_for_arbitrary_span_boundaries(
    codec, library, text, seed
):
    rng, data = random.Random(seed), text.encode()
    offsets = sorted(
        {len(text[: rng.randint(0, len(text))].encode()) for _ in range(8)}
    )
    spans = [
        EncodedSpan(start, end, codec.encode_one(data[start:end]))
        for start, end in zip(offsets, offsets[1:])
        if rng.random() < 0.7
    ]
    assert encode_with_shared_spans(codec, [data], [spans]) == [
        as_bytes(reference_token_ids(library, text))
    ]


def test_cache_eviction_bounds_memory_and_preserves_token_ids(library, monkeypatch):
    monkeypatch.setattr("trackmart.llm.tokenizer._MAX_REMEMBERED_BYTES", 20_000)
    codec = Codec(library)
    for seed in range(40):
        text = generate_text(5 ** (seed % 6), seed)
        assert codec.encode([text.encode()]) == [
            as_bytes(reference_token_ids(library, text))
        ]
        assert sum(batch.nbytes for batch in codec._remembered) <= 20_000


def test_splits_text_only_at_pre_tokenizer_boundaries(codec):
    assert codec.borders("é b  c\nd\xa0 e".encode()).tolist() == [2, 4, 7]
    no_split_tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    text = generate_text(30)
    assert not Codec(no_split_tokenizer).borders(text.encode()).size
    assert Codec(no_split_tokenizer).encode([text.encode()]) == [
        as_bytes(reference_token_ids(no_split_tokenizer, text))
    ]


def test_chunks_are_stable_when_passage_is_shifted():
    def chunk_text(text: str) -> list[str]:
        data = text.encode()
        return [
            data[start:end].decode()
            for start, end in ChunkingConfig(256, 32).spans(data)
        ]

    passage = generate_text(3000, syllables="é eau 日 oi ch an ou le")
    shifted_chunks = chunk_text(f"{generate_text(77, seed=1)} {passage} the end")
    assert "".join(chunk_text(passage)) == passage and len(chunk_text(passage)) > 40
    assert len(set(chunk_text(passage)) - set(shifted_chunks)) <= 3


def test_reuses_shared_passages_and_preserves_token_ids(
    spark, cluster_plans, name, library
):
    passage = generate_text(400)
    texts = [
        f"{generate_text(n * 7, n)}\n{passage} {generate_text(n % 5, -n)}"
        for n in range(1, 40)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(texts) * 12])
    ]
    rows += [rows[0], (0, texts[1]), (None, texts[2]), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "ids").repartition(3)
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(name), ChunkingConfig(128, 24)
    )
    actual = encoded_df.collect()

    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        (doc_id, len(ids), as_bytes(ids)) for doc_id, ids in expected
    )
    rows_with_passage = [row for row in actual if row.doc_id in range(len(texts))]
    assert min(row.reused_bytes for row in rows_with_passage) > 0.7 * len(passage)
    assert re.search(
        r"ReusedExchange \[key#\d+, text_bytes", get_physical_plan(encoded_df)
    )

    rows_with_null = [*((row.doc_id, row.ids) for row in actual), (-1, None)]
    token_ids_df = make_df(spark, rows_with_null, "doc_id long, ids binary")
    decoded = [
        (i, library.decode(ids, skip_special_tokens=False)) for i, ids in expected
    ]
    assert sorted_rows(
        decode_documents(token_ids_df, resolve_tokenizer_path(name)).collect()
    ) == sorted_rows([*decoded, (-1, "")])


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    tokenizer = load_reference_tokenizer(jobs.WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (as_bytes(ids), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    rows = jobs.bpe_round_trip(spark, sample_dir).collect()
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)
    assert any(row.reused_bytes for row in rows)


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    assert (
        encode_documents(documents(spark, []), path, with_decoded=True).collect() == []
    )
