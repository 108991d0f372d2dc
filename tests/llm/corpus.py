"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from trackmart.llm.tokenizer import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ straße",
    "no\xa0break\u3000 wide\u2028  line\x85 \x1c nul\x00 end ",
    "日本語のテキスト。" * 40,
    "it's 'twas I'LL 12345 🙂🙂 \u0301x",
    "a <|endoftext|> b<|startoftext|>\n<|endoftext|>  <|ENDOFTEXT|>",
    "tabs\t\tand  runs   of \n\n \n spaces\r\n",
    "x" * 3000,
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row key spans heat origin salt docs start expected best first leader root shard block size "
    "packed pieces stop part text_hash _slice _salt"
).split()


def generate_text(
    num_words: int, seed: int = 0, syllables: str = "th an er in on re st ble tion ou"
) -> str:
    """Generate punctuated text from random combinations of syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` tuples."""
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *extra_names: str):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, "a.b", *extra_names)
        ),
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
