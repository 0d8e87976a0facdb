"""Test helpers and small corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from barsift.llm.frames import WORD_PATTERN
from barsift.sources.tables import create_local_table, table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Covers empty and whitespace-only text, non-ASCII whitespace, combining marks, wide characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two  WORDS\n",
    "a\u00a0b c\u2003 d \u3000e \u0085 f\x1c g \x1f h \x00 i",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301x ǅ ﬁ ▁ a▁ b",
    "日本語のテキスト 😀👍🏽 한국어 \U0010ffff",
    "it's 12,345.6 don't  \n\n we'll 'S <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|endof",
    "aaaaaaa !!!!!!!!! ababababab " + "z" * 3000,
]

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ka lo mi ren to sha vel nor qui bas dun el or ith pra zo".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix synthetic words with common English words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.35:
            word = rng.choices(
                _COMMON_WORDS, [1 / rank for rank in range(2, len(_COMMON_WORDS) + 2)]
            )[0]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [12, 1, 1])[0])
    return " ".join(words)


def make_corrupted_text(seed: int, n_words: int) -> str:
    """Generate low-quality text by uppercasing words and adding "!!" (odd seeds) or appending symbols (even seeds)."""
    words = make_prose(seed, n_words).split()
    return " ".join(
        f"{word.upper()}!!" if seed % 2 else word + "#$%&"[len(word) % 4] * 3
        for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples. The language defaults to English."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang[0] if lang else "en",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, *lang in rows
    ]
    return create_local_table(spark, records, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus a special-character name and a map."""
    conflicting_cols = [
        lit("extra").alias(name)
        for name in ("id", "row", "count", "bucket", "salt", "a.b `c`", *names)
    ]
    return df.select(
        "*", *conflicting_cols, create_map(lit(1), lit(2)).alias("mapping")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str, statement: str) -> pa.Table:
    conn = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
    return conn.sql(statement).to_arrow_table()


def load_sample_texts(folder: str) -> list[tuple[int, str]]:
    return list(
        zip(
            *run_sql(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")
            .to_pydict()
            .values()
        )
    )


def turns(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (conv_id, turn, role, text) tuples."""
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return create_local_table(spark, records, TURNS_SCHEMA).repartition(n_partitions)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
