"""Test importance resampling against a Python reference and on held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import importance, queries
from platewise.llm.importance import ResamplingConfig
from platewise.session import create_literal_df
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def labels(spark, rows):
    return create_literal_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


def ngrams(text):
    words = re.findall(r"[A-Za-z]+|[.!#]+", text)
    return [*words, *pairwise(words)]


def test_weights_match_log_ratios_of_target_and_raw_models(spark):
    texts = ["a cat sat. a cat", "the cat ran", "buy now!!! buy now!!! buy# now", ""]
    config = ResamplingConfig(buckets=2**20, passage_ngrams=12)
    docs_df = documents(spark, enumerate(texts))
    log_ratios = importance.fit_log_ratios(
        docs_df.withColumn("in_target", F.col("doc_id") < 2), config
    )

    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts[:2], texts)
    )
    ratios = {
        ngram: (target_counts[ngram] + 2)
        / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 2)
        for ngram in raw_counts
    }
    expected = [
        sum(math.log(ratios[ngram]) for ngram in doc_ngrams)
        / max(len(doc_ngrams) / 12, 1)
        for doc_ngrams in map(ngrams, texts)
    ]
    actual = values(
        importance.compute_importance_weights(docs_df, log_ratios, config),
        "doc_id",
        "log_weight",
    )
    assert [weight for _, weight in actual] == pytest.approx(expected)


def test_gumbel_top_k_samples_exactly_k_rows_proportional_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'word', '') AS text"
    )
    weights_df = importance.compute_importance_weights(docs_df, np.array([math.log(3)]))
    ((sample_size, high_weight_count),) = values(
        importance.gumbel_top_k(weights_df, 1_000).filter("kept"),
        "count(*)",
        "sum(n_ngrams)",
    )
    assert sample_size == 1_000 and high_weight_count == pytest.approx(750, abs=50)


def test_resampling_separates_held_out_documents_by_quality(spark, medium_snapshot):
    docs_df, labels_df = (
        queries.table(spark, medium_snapshot, name) for name in ("documents", "labels")
    )
    result_df = importance.resample(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    (_, low_quality_keep_rate), (_, high_quality_keep_rate) = values(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    )
    assert high_quality_keep_rate >= 0.97 and low_quality_keep_rate <= 0.3


def test_edge_case_rows_get_one_result_each_regardless_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = labels(spark, [(8, 1), (50, 1), (51, 1), (51, 0), (3, None), (None, 1)])
    baseline, repartitioned = (
        values(importance.resample(df, labels_df, k=5))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert baseline == repartitioned and len(baseline) == len(EDGE_CASE_ROWS)
    assert sum(is_kept for *_, is_kept in baseline) == 5
    assert [
        (n_ngrams, weight)
        for doc_id, _, n_ngrams, weight, *_ in baseline
        if doc_id in (0, 1, 2)
    ] == [(0, 0)] * 3


def test_drop_unsampled_removes_low_quality_rows_and_preserves_columns(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id)
                if doc_id % 5
                else generate_text(doc_id).upper().replace(" ", "!! ")
            ),
        )
        for doc_id in range(200)
    ]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)])
    assert values(importance.drop_unsampled(docs_df, labels_df)) == values(
        docs_df.filter("doc_id % 5 > 0")
    )


def test_heavily_duplicated_high_quality_text_is_not_rejected(spark, medium_snapshot):
    docs_df, labels_df = (
        queries.table(spark, medium_snapshot, name) for name in ("documents", "labels")
    )
    high_quality_doc = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
    )
    duplicates_df = spark.range(-docs_df.count() // 2, 0).select(
        "id", F.lit(high_quality_doc.text)
    )
    result_df = importance.resample(
        docs_df.select("doc_id", "text").union(duplicates_df), labels_df
    )
    assert values(result_df.filter("doc_id < 0"), "bool_and(kept)") == [(True,)]
    assert values(
        result_df.join(labels_df, "doc_id").filter("quality = 0"),
        "avg(int(kept)) <= 0.3",
    ) == [(True,)]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_keeps_all_rows_without_labels(spark, rows):
    assert importance.drop_unsampled(
        documents(spark, rows), labels(spark, [])
    ).count() == len(rows)
