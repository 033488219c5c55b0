"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.sources.scratch import literal_frame

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ka",
    "lé",
    "mi",
    "no",
    "pü",
    "ra",
    "si",
    "to",
    "vu",
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É é\u00a0ß 😀 漢字\u2028\x00\x1c end",
    "same " * 300,
    "w" * 5000,
]


def words(seed: int, count: int) -> list[str]:
    """Generate a mix of synthetic words and stop words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        (
            rng.choices(_STOP_WORDS, range(len(_STOP_WORDS), 0, -1))[0]
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    """Return the output of `words` as a space-separated string."""
    return " ".join(words(seed, count))


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs count from 0 unless provided."""
    rows = [
        (doc_id, text, "xx", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return literal_frame(
        spark, rows, "doc_id bigint, text string, lang string, n_chars bigint"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries sorted by `key`, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
