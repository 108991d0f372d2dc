"""Language identification with hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
Each letter is assigned a random +1/-1 vector. A trigram vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text vector is the sum (bundle) of
its trigram vectors, and a language prototype is the sum of its text vectors. Each text is assigned
to the prototype with the highest cosine similarity.
"""

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmart.llm.documents import unpack_row, pack_row
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    ship_library,
    split_batches,
)

UNDETERMINED = "und"

# Prototypes are collected and broadcast, so training fails if there are too many labels to fit.
MAX_MODEL_BYTES = 128 << 20

_SEPARATOR = 0
_SYMBOL_BITS = 21

# Batch size limits for counting and matrix multiplication within a task.
_SYMBOLS_PER_BATCH = 1 << 18
_TEXTS_PER_BATCH = 64
_TRIGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors, derived from the seed so that each task can generate them locally."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 24 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 24")

    def bundle(self, texts: Sequence[str]) -> np.ndarray:
        """Encode each text as the sum of the trigram vectors centred on each of its letters."""
        code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts]
        )
        sums = np.zeros((len(texts), self.dimensions), np.int64)
        for start in range(0, len(code_points) - 2, _SYMBOLS_PER_BATCH):
            symbols = _build_symbol_table().take(
                code_points[start : start + _SYMBOLS_PER_BATCH + 2]
            )
            left = symbols[:-2]
            middle = symbols[1:-1]
            right = symbols[2:]
            letter_indices = np.flatnonzero(middle != _SEPARATOR)
            trigrams = ((left << _SYMBOL_BITS | middle) << _SYMBOL_BITS | right).take(
                letter_indices
            )
            sums += self._sums(
                trigrams, text_indices.take(start + letter_indices), len(texts)
            )
        return sums

    def _sums(
        self, trigrams: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Bind each distinct trigram once, then sum the vectors per text, weighted by count."""
        encoded = pa.array(trigrams).dictionary_encode()
        unique_trigrams = encoded.dictionary.to_numpy()
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * num_texts + text_indices
        )
        counts = np.bincount(
            flat_indices, minlength=len(unique_trigrams) * num_texts
        ).reshape(-1, num_texts)
        negative_counts = np.zeros((num_texts, self.dimensions), np.float32)
        for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
            batch = slice(start, start + _TRIGRAMS_PER_BATCH)
            negative_counts += counts[batch].T.astype(np.float32) @ self._bound(
                unique_trigrams[batch]
            )
        return counts.sum(axis=0)[:, None] - 2 * negative_counts.astype(np.int64)

    def _bound(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram vector's sign bits (1 for negative), using XOR to multiply signs."""
        sign_bits = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for position in range(3):
            symbols = (trigrams >> position * _SYMBOL_BITS) % (1 << _SYMBOL_BITS)
            letters, inverse_indices = np.unique(symbols, return_inverse=True)
            vectors = b"".join(
                _generate_letter_bits(self, letter) for letter in letters.tolist()
            )
            packed = np.frombuffer(vectors, np.uint8).reshape(len(letters), -1)
            sign_bits ^= np.roll(packed, position, axis=1)[inverse_indices]
        return np.unpackbits(sign_bits, axis=1).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model: sorted language labels, each with a unit-length prototype vector."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Unlike matmul, einsum rounds the same way regardless of a text's position in the batch.
        similarities = np.einsum(
            "td,ld->tl", _normalize_rows(self.space.bundle(texts)), self.prototypes
        )
        return [
            self.languages[i] for i in similarities.argmax(axis=1)
        ], similarities.max(axis=1).clip(0, 1)


def has_min_letters(column: str, min_letters: int = 1) -> Column:
    """Return whether a text has at least `min_letters` letters in any script (null if null)."""
    return F.col(column).rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{min_letters:d}}}")


def train_language_profiles(
    docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageProfiles:
    """Train one prototype per `lang` on the full `text` of every labelled row containing a letter.

    Each task pre-aggregates its rows with integer sums, so only one vector per language and task
    is shuffled and the result is independent of partitioning. Duplicate rows count each time.
    """
    labelled = docs.filter(F.isnotnull("lang")).select("lang", "text")
    num_languages = labelled.select("lang").distinct().count()
    if num_languages * space.dimensions * 8 > MAX_MODEL_BYTES:
        raise ValueError(
            f"prototypes for {num_languages} languages would exceed {MAX_MODEL_BYTES} bytes"
        )

    def sum_by_language(batches: Batches) -> Iterator[Columns]:
        sums = defaultdict(int)
        for batch in split_batches(batches, "text", 16 * _SYMBOLS_PER_BATCH):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                sums[language] += space.bundle([" ".join(texts)])[0]
        yield {"lang": list(sums), "vector": list(sums.values())}

    partial_sums = map_batches(
        labelled.filter(has_min_letters("text")),
        sum_by_language,
        "lang string, vector array<long>",
    )
    components = partial_sums.select("lang", F.posexplode("vector")).groupBy(
        "lang", "pos"
    )
    ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    totals = components.agg(F.sum("col").alias("total")).groupBy("lang")
    profile_table = totals.agg(ordered_totals.alias("vector")).toArrow().sort_by("lang")
    vectors = (
        profile_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.dimensions)
    )
    return LanguageProfiles(
        space, tuple(profile_table["lang"].to_pylist()), _normalize_rows(vectors)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1], predicted from the full `text` only.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in sorted order. Rows are classified independently,
    without a shuffle. Other columns are preserved unless they share a name with an output column.
    Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        input_batch = pa.record_batch({"text": texts.fill_null("")})
        for batch in split_batches(
            [input_batch],
            "text",
            _SYMBOLS_PER_BATCH - _TEXTS_PER_BATCH,
            _TEXTS_PER_BATCH,
        ):
            batch_languages, batch_scores = broadcast_profiles.value.nearest(
                batch["text"].to_pylist()
            )
            languages.extend(batch_languages)
            scores.extend(batch_scores)
        fields = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    # Mark the UDF nondeterministic so Spark does not inline it into filters and evaluate it twice.
    predictions = docs.select(
        pack_row(docs), predict_language.asNondeterministic()("text").alias("best")
    )
    has_letter = has_min_letters("row.text")
    language = F.when(has_letter, F.col("best.language")).otherwise(UNDETERMINED)
    score = F.when(has_letter, F.col("best.score")).otherwise(0.0)
    return predictions.select(unpack_row(docs.columns, lang_pred=language, score=score))


@functools.cache
def _build_symbol_table() -> np.ndarray:
    """Map letters and combining marks to lower case, and all other code points to `_SEPARATOR`."""
    all_chars = map(chr, range(sys.maxunicode + 1))
    symbols = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SEPARATOR
        for c in all_chars
    )
    return np.fromiter(symbols, np.int64)


@functools.lru_cache(maxsize=1 << 15)
def _generate_letter_bits(space: HypervectorSpace, letter: int) -> bytes:
    return np.random.default_rng([space.seed, letter]).bytes(space.dimensions // 8)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale integer vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
