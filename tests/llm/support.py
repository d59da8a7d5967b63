"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it"]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "predicted",
        "kept",
        "secrets",
        "n_words",
        "fields",
        "found",
        "shard",
        "others",
        "size",
        "copies",
    ),
    *(
        "lot",
        "label",
        "text_hash",
        "count",
        "word",
        "row",
        "item_id",
        "first",
        "tie",
        "start",
        "odd.`name",
    ),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_ASCII_LOWER))


def generate_text(
    seed: int, n_words: int, stopwords: Sequence[str] = _COMMON_WORDS
) -> str:
    """Generate random text from pseudo-words and stopwords, with occasional full stops."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    words = text.split()
    for pos in positions:
        words[pos] = f"{prefix}{pos}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, blank, non-ASCII and long texts, a long word, null and duplicate IDs, and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two  WORDS\n",
        "İß nbsp  😀 中文\x00\x1c Ä ä",
    ]
    texts += [generate_text(90_001, 30_000), "x" * 70_000]
    return [
        *enumerate(texts, first_id),
        (None, generate_text(90_002, 70)),
        (None, None),
        (first_id + 100, generate_text(90_003, 70)),
        (first_id + 100, generate_text(90_004, 70)),
        *[(first_id + 101, generate_text(90_005, 70))] * 2,
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_df(
        spark, rows, "doc_id long, text string" + extra_schema
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
