"""Predefined jobs over the `documents`, `embeddings`, `pages` and `conversations` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmart.llm.bpe import encode_documents
from trackmart.llm.chat import format_conversations
from trackmart.llm.extraction import extract_main_text, fit_classifier
from trackmart.llm.language import identify_languages, train_language_profiles
from trackmart.llm.line_dedup import remove_repeated_lines
from trackmart.llm.mixing import MixConfig, cyclic_weights, plan_mix
from trackmart.llm.multi_index import approximate_neighbours
from trackmart.llm.simhash import find_near_duplicate_groups
from trackmart.llm.sliced_index import exact_top_k
from trackmart.llm.token_files import write_token_files
from trackmart.llm.tokenizer import resolve_tokenizer_path
from trackmart.sources.scratch import new_scratch_path

MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), share=1.5, max_repeats=2)
WINDOW_LINES = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% language ID holdout set (false for null ids)."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a 150% mix with source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back and summarise each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token_files")
    stored_docs = write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already appeared earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), WINDOW_LINES
    )
    span_count = F.size("removed_spans").alias("n_spans")
    return deduplicated.select("doc_id", "text", "removed_lines", span_count)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 matches by quantised inner product for each `vec_id` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )
