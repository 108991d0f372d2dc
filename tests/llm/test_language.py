"""Tests for language identification."""

import zlib

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.traffic import get_physical_plan
from trackmart.llm import jobs, language
from trackmart.llm.language import (
    HypervectorSpace,
    identify_languages,
    train_language_profiles,
)

COLUMNS = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "th an er in st ble",
    "bb": "eau oi é ch ier aux",
    "cc": "по ст ни ка ов ть",
}


def make_labelled_rows(docs_per_language: int = 30) -> list[tuple]:
    labels = list(SYLLABLES) * docs_per_language
    return [
        (i, generate_text(40, i, SYLLABLES[label]), label)
        for i, label in enumerate(labels)
    ]


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    labels = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_text_vector_is_sum_of_trigram_vectors():
    space = HypervectorSpace(dimensions=64)

    def encode_letter(character: str, shift: int) -> np.ndarray:
        packed = language._generate_letter_bits(
            space, 0 if character == " " else ord(character)
        )
        signs = 1 - 2 * np.unpackbits(np.frombuffer(packed, np.uint8)).astype(int)
        return np.roll(signs, 8 * shift)

    trigrams = [" ab", "abé", "bé ", " b ", " ab", "ab "]
    expected = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in trigrams
    )
    text_vectors = space.bundle(["x", "", "AbÉ, b 12 ab", "y"])
    assert (text_vectors[2] == expected).all() and not text_vectors[1].any()


def test_long_text_is_not_truncated():
    space = HypervectorSpace(dimensions=64)
    prefix = "abc de "
    suffix = "xyz"
    text_vector = space.bundle([prefix * 100_000 + suffix])[0]
    assert (
        text_vector == np.array([100_000, 1]) @ space.bundle([prefix, suffix])
    ).all()


def test_edge_case_predictions_depend_only_on_text(spark):
    edge_cases = [
        (None, None, "zz"),
        (900, "", "aa"),
        (901, "12 \u0301 !?", "zz"),
        (902, "ble", None),
    ]
    profiles = train_language_profiles(
        make_df(spark, make_labelled_rows() + edge_cases, COLUMNS)
    )
    assert profiles.languages == ("aa", "bb", "cc")
    retrained = train_language_profiles(
        make_df(spark, edge_cases + make_labelled_rows()[::-1], COLUMNS).repartition(7)
    )
    assert (retrained.prototypes == profiles.prototypes).all()

    mislabelled = (None, generate_text(30, 999, SYLLABLES["cc"]).upper(), "aa")
    input_df = make_df(spark, [*edge_cases, mislabelled, mislabelled], COLUMNS)
    rows = identify_languages(
        with_conflicting_columns(input_df, "score"), profiles
    ).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "aa", "cc", "cc"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[-1].score == rows[
        -2
    ].score > 0.5
    assert {row.best for row in rows} == {"mine"}


def test_filtering_predictions_does_not_reevaluate_udf(spark):
    docs = make_df(spark, make_labelled_rows(1), COLUMNS)
    filtered_df = identify_languages(docs, train_language_profiles(docs)).filter(
        "score > 0.5"
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_df(spark, [], COLUMNS)
    profiles = train_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    rows = identify_languages(
        make_df(spark, make_labelled_rows(1), COLUMNS), profiles
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="3 languages"):
        train_language_profiles(
            make_df(spark, make_labelled_rows(1), COLUMNS),
            HypervectorSpace(dimensions=1 << 23),
        )
