"""Fast batch encoding and decoding on top of the `tokenizers` library.

Token ids are serialized as little-endian 32-bit integers. Read them with
`np.frombuffer(ids, ID_TYPE)`.
"""

import functools
import itertools
import os
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackmart.sources import files

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})
_MAX_REMEMBERED_BYTES = 64 << 20

# Non-ASCII characters that a tokenizer may treat as whitespace.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]

# One sample for each category of text that pre-tokenization rules distinguish.
_PROBE_TEXTS = ("a", "The", "é", "日本", "12", ".", "'s", "'", "\u0301", "🙂")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that only the driver needs access to its path.

    A path without a scheme is treated as local. The broadcast size depends only on the file, not
    on the corpus.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(files.read_text_file(spark, uri))


@functools.lru_cache(maxsize=1)
def load_codec(definition: str) -> "Codec":
    """Build a codec from a tokenizer's JSON definition, cached across tasks per Python worker."""
    return Codec(Tokenizer.from_str(definition))


class Codec:
    """Encoder and decoder matching the library, without truncating, padding or adding tokens.

    Most tokenizers always split at whitespace that follows a word. Texts are split at those
    boundaries and each distinct word is encoded once, which is several times faster than encoding
    each text. If the tokenizer does not split there, texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: list[pa.RecordBatch] = []
        self._is_separator = np.zeros(256, bool)
        self._is_separator[
            [ord(space) for space in " \n" if self._splits_before(space)]
        ] = True

    @functools.cached_property
    def id_count(self) -> int:
        """The maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def borders(self, text: bytes) -> np.ndarray:
        """Return the byte offsets where `text` can be split without changing its tokenization."""
        padded = np.frombuffer(b"  " + text, np.uint8)
        offsets = np.flatnonzero(self._is_separator[padded[2:]])
        prev_byte = padded[offsets + 1]
        prev_two_bytes = padded[offsets].astype(np.uint16) << 8 | prev_byte
        return offsets[
            (prev_byte > ord(" ")) & ~np.isin(prev_two_bytes, _UNICODE_SPACE_SUFFIXES)
        ]

    def encode_one(self, text: bytes) -> bytes:
        """Encode one UTF-8 text to token ids, bypassing the word cache."""
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text to token ids."""
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self.borders(joined)] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(joined),
        ]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary)
        by_text = pa.LargeListArray.from_arrays(
            word_offsets.searchsorted(text_offsets), ids.take(words.indices)
        )
        return pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()

    def decode(self, encoded: Sequence[bytes]) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping unknown ids."""
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
        # Without a decoder the library joins tokens with spaces, which Arrow does much faster.
        if self._tokenizer.decoder is None and ids.max(initial=0) < self.id_count:
            tokens = self._tokens.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, tokens), " "
                )
        sequences = (
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        )
        texts = [
            self._tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]
        return pa.array(texts, pa.string())

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.id_count)), pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, looking up previously seen ones in a compact Arrow cache."""
        cache = pa.Table.from_batches(self._remembered, _WORD_CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = list(map(self.encode_one, new_words.to_numpy(zero_copy_only=False)))
        new_entries = pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA)
        ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_entries["ids"]]
        )
        self._remember(new_entries)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        batches = self._remembered
        if batches and batches[-1].nbytes < _MAX_REMEMBERED_BYTES // 64:
            new_entries = pa.concat_batches([batches.pop(), new_entries])
        batches.append(new_entries)
        # Frequent words tend to be cached early, so evict the newest entries first.
        if sum(batch.nbytes for batch in batches) > _MAX_REMEMBERED_BYTES:
            while (
                sum(batch.nbytes for batch in batches) > _MAX_REMEMBERED_BYTES * 3 // 4
            ):
                batches.pop()

    def _splits_before(self, separator: str) -> bool:
        """Check that `separator` starts an independently encoded segment after every probe text."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or separator in token.content for token in added_tokens
        ):
            return False
        for left, suffix in itertools.product(
            _PROBE_TEXTS, (*_PROBE_TEXTS, "", " a", "\na")
        ):
            right = separator + suffix
            pre_tokens = pre_tokenizer.pre_tokenize_str(left + right)
            split_ids = self.encode_one(left.encode()) + self.encode_one(right.encode())
            if any(begin < len(left) < end for _, (begin, end) in pre_tokens):
                return False
            if split_ids != self.encode_one((left + right).encode()):
                return False
        return True
