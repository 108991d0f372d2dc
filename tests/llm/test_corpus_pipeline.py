"""Tests for the pipeline stages that convert raw documents to token ids."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from trackmart.llm import jobs
from trackmart.llm.documents import materialize
from trackmart.llm.tokenizer import ID_TYPE

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus_df(spark, texts: dict[int, str | None], unlabelled=()):
    rows = [
        (
            i,
            text,
            None if i in unlabelled else "aa",
            f"s{i % 2}",
            text and len(text) or 0,
        )
        for i, text in texts.items()
    ]
    return make_df(spark, rows, COLUMNS)


def lines(num_lines: int, seed: int) -> str:
    return "\n".join(generate_text(20, 1000 * seed + i) for i in range(num_lines))


def test_each_stage_changes_only_targeted_documents(spark):
    clean = {i: lines(5, i) for i in range(1, 21)} | {21: generate_text(3000, seed=21)}
    rejected = {
        30: None,
        31: "12 34 !!",
        32: generate_text(80, syllables="по ст ни ка ов ть"),
    }
    duplicates = {
        40: clean[1],
        41: f"{lines(2, 41)}\n{clean[2]}",
        42: clean[21].upper() + " more",
    }
    docs = with_conflicting_columns(
        make_corpus_df(spark, clean | rejected | duplicates, [5, 32]), "score"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, "unused"), "stage")
        assert output_df.dtypes == docs.dtypes
        stage_outputs.append((docs := output_df).collect())
    lang_filtered, line_deduped, near_deduped, mixed = stage_outputs

    assert {row.doc_id: row.text for row in lang_filtered} == clean | duplicates
    assert {(row.lang, row.score) for row in lang_filtered} == {("aa", "mine")}
    assert {row.doc_id: row.text for row in line_deduped} == clean | {
        41: lines(2, 41),
        42: duplicates[42],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert {row.doc_id for row in near_deduped} == {*clean, 41}
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    tokenizer = load_reference_tokenizer(jobs.WORD_TOKENIZER)
    encoded = corpus_pipeline.encode(spark, docs, "unused").collect()
    assert sorted(
        (r.doc_id, np.frombuffer(r.ids, ID_TYPE).tolist()) for r in encoded
    ) == sorted((row.doc_id, reference_token_ids(tokenizer, row.text)) for row in mixed)


def test_language_filter_keeps_short_texts_with_lang_unchanged(spark):
    short_texts = {
        50: "Q.",
        51: "Xyz?",
        52: "1234567890 " * 50_000 + "km",
        53: "жщ" * 7 + "ж",
    }
    rejected = {60: "жщ" * 8, 61: "1234567890", 62: "", 63: None}
    texts = {i: lines(5, i) for i in range(10)} | short_texts | rejected
    docs = make_corpus_df(spark, texts, unlabelled=[51, 52, 53, *rejected])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    languages = dict(filtered_df.select("doc_id", "lang").collect())
    assert languages == dict.fromkeys([*range(10), 50], "aa") | dict.fromkeys(
        [51, 52, 53]
    )


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("language_id", 18),
        ("line_dedup", 24),
        ("simhash_near_dedup", 10),
        ("mix_sources", 36),
        ("bpe_encoding", 24),
    ],
)
def test_each_stage_handles_duplicate_rows_with_null_metadata(spark, name, rows_out):
    docs = make_df(
        spark, [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2], COLUMNS
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").collect())
        == rows_out
    )


@pytest.mark.parametrize("count", [0, 10])
def test_pipeline_runs_end_to_end(spark, tmp_path, count):
    docs = make_corpus_df(spark, {2 * i: lines(4, i) for i in range(count)})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == count * 1.5 and all(row.n_tokens for row in rows)
