"""Small synthetic test corpora, including deliberately unusual texts for edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import create_literal_df

COMMON_WORDS = "the of and to in is that it was for on with as at by be".split()
SYLLABLES = "an el is or um ta ne ri".split()

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "kept",
    "row",
    "name",
    "text_key",
    "text_sha256",
    "n_words",
    "ids",
    "start",
    "length",
    "count",
    "node",
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, with about a third drawn from `COMMON_WORDS`."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 1 / 3 else synthetic_word
        words.append(
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "It's <|endoftext|> 1,234.5!\n\n\tnai\u0308ve \u00a0 \u2003x ×. İΣ \U0001f94e\x00\ufeff end ",
    "野球" * 700,
    "x" * 5_000,
    generate_text(0, 30_000),
]

# Edge-case texts, a duplicate row, two texts sharing an ID, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(1)),
    (50, generate_text(1)),
    (51, generate_text(2)),
    (51, generate_text(3)),
    (None, generate_text(4)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    lang: str | None = "en",
) -> DataFrame:
    """Build a single-language DataFrame from (doc_id, text) rows, plus columns with conflicting names."""
    df = create_literal_df(spark, rows, {"doc_id": "bigint", "text": "string"})
    return df.withColumns(
        {
            "lang": F.lit(lang).cast("string"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")),
        }
    )


def pages(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) rows, plus columns with conflicting names."""
    df = create_literal_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    return df.withColumns(
        dict.fromkeys(("text", "host", "payload", "digest", "wrapper"), F.lit("theirs"))
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
