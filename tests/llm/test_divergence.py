"""Test text statistics against a Python reference, and quality filtering on synthetic and labelled documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise.llm import divergence, queries
from tests.builders import values
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 160)]


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return divergence.fit_references(documents(spark, CLEAN_ROWS)).cache()


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "#|",
        "\U0001f94e",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(100, 400)
    ]
    expected = sort_nulls_first(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert (
        values(
            divergence.evaluate_quality(documents(spark, rows)),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, references):
    distinct_words = " ".join(map(str, range(300_000)))
    quality_df = divergence.evaluate_quality(
        documents(spark, [(1, distinct_words)]), references
    )
    assert values(quality_df, "n_words", "n_repeat_words") == [(300_000, 0)]


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance(spark, first, second, distance):
    (actual,) = (
        spark.range(1)
        .select(divergence.jensen_shannon_distance(F.lit(first), F.lit(second)))
        .first()
    )
    assert actual == pytest.approx(distance)


def test_reference_contains_common_words_of_language(references):
    (reference,) = references.collect()
    assert set(reference.common_words.split(",")) == set(COMMON_WORDS)
    assert (
        sum(reference.word_reference),
        sum(reference.class_reference),
    ) == pytest.approx((1, 1))


def test_common_words_may_be_of_any_length(spark):
    # A synthetic language whose common words are 5 to 34 letters long.
    long_words = {word: word + "ka" * (i + 1) for i, word in enumerate(COMMON_WORDS)}
    rows = [
        (doc_id, " ".join(long_words.get(word, word) for word in text.split()))
        for doc_id, text in CLEAN_ROWS
    ]
    (reference,) = divergence.fit_references(documents(spark, rows)).collect()
    assert set(reference.common_words.split(",")) == set(long_words.values())


def test_each_rule_rejects_with_expected_reason(spark, references):
    keywords = " ".join(
        word for word in generate_text(1, 600).split() if word not in COMMON_WORDS
    )
    texts_by_reason = {
        None: generate_text(1),
        "short": generate_text(1, 49),
        "repetitive": generate_text(1, 30) * 4,
        "characters": generate_text(1).replace(" ", "## "),
        "words": keywords,
    }
    quality_df = divergence.evaluate_quality(
        documents(spark, enumerate(texts_by_reason.values())), references
    )
    assert values(quality_df, "doc_id", "reason", "kept") == [
        (i, reason, reason is None) for i, reason in enumerate(texts_by_reason)
    ]


@pytest.mark.parametrize(("copies", "words"), [(30, 400), (1, 50_000)])
def test_high_volume_spam_does_not_dominate_reference(spark, copies, words):
    spam = " ".join(
        random.Random(1).choices(
            "buy now cheap pills win free cash best deal click".split(), k=words
        )
    )
    docs_df = documents(
        spark, CLEAN_ROWS + [(doc_id, spam) for doc_id in range(copies)]
    )
    clean_ids = [(doc_id,) for doc_id, _ in CLEAN_ROWS]
    assert (
        values(divergence.evaluate_quality(docs_df).filter("kept"), "doc_id")
        == clean_ids
    )
    assert values(divergence.drop_rejected(docs_df), "doc_id") == clean_ids


@pytest.mark.parametrize("lang", [None, "rare"])
def test_only_base_rules_apply_without_reference(spark, lang):
    quality_df = divergence.evaluate_quality(
        documents(spark, [(1, generate_text(1).upper())], lang)
    )
    assert values(quality_df, "kept", "char_distance", "word_distance") == [
        (True, None, None)
    ]


def test_quality_rules_agree_with_labels(spark, medium_snapshot):
    labels_df = queries.table(spark, medium_snapshot, "labels")
    quality_df = queries.quality_rules(spark, medium_snapshot).join(labels_df, "doc_id")
    keep_rates_df = (
        quality_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, low_quality_keep_rate), (_, high_quality_keep_rate) = values(keep_rates_df)
    assert high_quality_keep_rate >= 0.99 and low_quality_keep_rate <= 0.02


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_drop_rejected_preserves_columns_without_python_udfs_or_shuffle(
    spark, references, rows, capsys
):
    docs_df = documents(spark, rows)
    filtered_df = divergence.drop_rejected(docs_df, references)
    assert values(filtered_df) == values(
        docs_df.filter("doc_id IS NULL OR doc_id >= 8")
    )
    filtered_df.explain()
    assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert divergence.evaluate_quality(documents(spark, [])).isEmpty()
