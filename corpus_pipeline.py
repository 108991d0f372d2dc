"""Corpus pipeline: language filtering, line and document deduplication, source mixing and BPE.

Each stage takes `(spark, docs, sf_dir)` and reads only `docs`. All stages except the last preserve
the input columns, regardless of their names, and all return an empty result for empty input. See
the operators' docstrings for how null ids, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.llm import jobs
from trackmart.llm.bpe import encode_documents
from trackmart.llm.documents import WORD_PATTERN, unpack_row, pack_row
from trackmart.llm.language import (
    UNDETERMINED,
    has_min_letters,
    identify_languages,
    train_language_profiles,
)
from trackmart.llm.line_dedup import remove_repeated_lines
from trackmart.llm.mixing import mix_sources
from trackmart.llm.simhash import drop_near_duplicates
from trackmart.llm.tokenizer import resolve_tokenizer_path
from trackmart.sources.scratch import IterationStore

# A text that shares no trigrams with a language profile has a cosine similarity of 0 +/- 0.022.
MIN_LANGUAGE_SCORE = 0.08
# Very short texts in a known language may contain only rare trigrams, so a low score is unreliable.
MIN_LANGUAGE_ID_LETTERS = 16


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages labelled in the corpus and fill in missing `lang` values.

    Drops texts that are null, contain no letters or match no language. Unmatched texts too short
    to classify are kept with `lang` unchanged. If there are no labels to train on, only texts
    without letters are dropped.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(has_min_letters("text"))
    scored_df = identify_languages(
        docs.select(pack_row(docs.drop("text")), "text"), profiles
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    is_too_short = has_min_letters("text") & ~has_min_letters(
        "text", MIN_LANGUAGE_ID_LETTERS
    )
    language = F.coalesce("row.lang", F.when(is_known, F.col("lang_pred")))
    filtered_df = scored_df.filter(is_known | is_too_short)
    return filtered_df.select(
        unpack_row(docs.columns, text=F.col("text"), lang=language)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, keeping the first occurrence, and recompute `n_chars`.

    Drops documents left without any words. Documents that were already null or blank are kept.
    """
    packed_df = docs.select(pack_row(docs.drop("text")), "doc_id", "text")
    deduped_df = remove_repeated_lines(packed_df, jobs.WINDOW_LINES)
    filtered_df = deduped_df.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    length = F.length("text").cast("long")
    return filtered_df.select(
        unpack_row(docs.columns, text=F.col("text"), n_chars=length)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. A document appears at most twice, with the same id."""
    return mix_sources(docs, jobs.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and their decoded text for each input row."""
    return encode_documents(
        docs, resolve_tokenizer_path(jobs.WORD_TOKENIZER), with_decoded=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared storage and read back by the next, so losing an
    executor recomputes only part of one stage.
    """
    store = IterationStore(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store.advance(stage(spark, docs, sf_dir))
    return docs
