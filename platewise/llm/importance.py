"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Target text and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.batches import map_batches
from platewise.llm.documents import text_key, select_texts, anti_join_documents
from platewise.llm.ngrams import ngram_hashes, word_hashes
from platewise.llm.shuffles import with_global_position
from platewise.session import materialize


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for the target and raw n-gram models and for sampling."""

    buckets: int = 2**16
    # Additive smoothing for each bucket of the target model, scaled proportionally for the raw model.
    pseudo_count: float = 2.0
    # Log weights of longer documents are normalized to this many n-grams. Otherwise length alone would
    # push documents to either end of the ranking.
    passage_ngrams: int = 512
    # Maximum number of labelled documents to use, which bounds the broadcast size. The raw model covers all text.
    max_labelled: int = 200_000
    # Texts in more than 1/N of the rows are deduplicated before fitting, so fewer than N texts can qualify.
    # Duplicates would otherwise inflate the raw counts of a text's n-grams and get it rejected regardless of quality.
    frequent_texts: int = 10_000
    # Hold out one in N good documents from the target model to measure how unseen good text scores.
    held_out_every: int = 4
    # Cost of dropping a good document, relative to keeping a low-quality one.
    loss_cost: float = 4.0
    seed: int = 42


def _ngram_buckets(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket indices and per-text offsets, first for unigrams and then for bigrams."""
    words = word_hashes(texts, split_punctuation=True)
    for hashes, offsets in (words, ngram_hashes(*words, 2)):
        yield (hashes % np.uint64(num_buckets)).astype(np.int64), offsets


def _deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a uniform value in (0, 1), so that task retries produce the same value."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def _sample_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Sample at most `max_labelled` rows of `doc_id`, `is_good` and `in_target`, with a broadcast hint."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    uniform = _deterministic_uniform(config.seed, "doc_id")
    oversample_fraction = 2 * config.max_labelled / max(doc_labels.count(), 1)
    sample = (
        doc_labels.filter(uniform < oversample_fraction)
        .orderBy(uniform)
        .limit(config.max_labelled)
    )
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(config.held_out_every)) == 0
    return F.broadcast(
        materialize(sample.withColumn("in_target", F.col("is_good") & ~held_out))
    )


def _deduplicate_frequent_texts(
    texts: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Deduplicate each frequent text to one document, marked `in_target` if any of its duplicates is."""
    keyed = texts.select("*", text_key())
    text_stats = keyed.groupBy("text_key").agg(
        F.count("*").alias("copies"),
        F.max("doc_id").alias("chosen"),
        F.bool_or("in_target").alias("any_in_target"),
    )
    frequent = materialize(
        text_stats.filter(
            F.col("copies") > max(texts.count() / config.frequent_texts, 1)
        )
    )
    deduplicated = keyed.join(F.broadcast(frequent), "text_key", "left").filter(
        "copies IS NULL OR doc_id <=> chosen"
    )
    return deduplicated.withColumn(
        "in_target", F.coalesce("any_in_target", "in_target")
    )


def fit_log_ratios(
    texts: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model (`in_target` rows) to the raw model (all rows).

    Both models are counted in one pass, and each task emits one row per bucket. Returns zeros without target text.
    """

    def count_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        target_counts, raw_counts = np.zeros((2, config.buckets), np.int64)
        for batch in batches:
            in_target = (
                batch["in_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for buckets, offsets in _ngram_buckets(batch["text"], config.buckets):
                raw_counts += np.bincount(buckets, minlength=config.buckets)
                target_counts += np.bincount(
                    buckets[np.repeat(in_target, np.diff(offsets))],
                    minlength=config.buckets,
                )
        seen_buckets = np.flatnonzero(raw_counts)
        yield seen_buckets, target_counts[seen_buckets], raw_counts[seen_buckets]

    partial_counts = map_batches(
        texts.select("text", "in_target"),
        count_buckets,
        "bucket bigint, target bigint, raw bigint",
    )
    totals = partial_counts.groupBy("bucket").sum("target", "raw").toArrow()
    seen_buckets, target_totals, raw_totals = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(config.buckets)
    if target_totals.any():
        expected = raw_totals * (target_totals.sum() / raw_totals.sum())
        log_ratios[seen_buckets] = np.log(
            (target_totals + config.pseudo_count) / (expected + config.pseudo_count)
        )
    return log_ratios


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `text_key`, `n_ngrams`, `log_weight` and Gumbel-perturbed `sampling_key`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            log_ratio_sums = np.zeros(batch.num_rows)
            ngram_counts = np.zeros(batch.num_rows, np.int64)
            for buckets, offsets in _ngram_buckets(batch["text"], len(log_ratios)):
                row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
                log_ratio_sums += np.bincount(
                    row_indices, log_ratios[buckets], batch.num_rows
                )
                ngram_counts += np.diff(offsets)
            length_norm = np.maximum(ngram_counts / config.passage_ngrams, 1)
            yield batch["doc_id"], batch[
                "text_key"
            ], ngram_counts, log_ratio_sums / length_norm

    schema = "doc_id bigint, text_key bigint, n_ngrams bigint, log_weight double"
    weights = map_batches(
        select_texts(docs).select("*", text_key()), score_batches, schema
    )
    gumbel_noise = -F.log(
        -F.log(_deterministic_uniform(config.seed, "doc_id", "text_key"))
    )
    return weights.withColumn("sampling_key", F.col("log_weight") + gumbel_noise)


def gumbel_top_k(weights: DataFrame, k: int) -> DataFrame:
    """Add a 1-based `rank` to the output of `compute_importance_weights` and flag the top `k` rows as `kept`."""
    ranked = with_global_position(
        weights, [F.desc("sampling_key"), "doc_id", "text_key"]
    )
    return ranked.withColumns(
        {"rank": F.col("position") + 1, "kept": F.col("position") < k}
    ).drop("position")


def _select_sample_size(
    weights: DataFrame, sampled_labels: DataFrame, config: ResamplingConfig
) -> int:
    """Return the k that minimizes misclassification cost on labelled documents excluded from the target model."""
    validation = weights.join(sampled_labels, "doc_id").filter(~F.col("in_target"))
    histogram = validation.groupBy(F.ceil("sampling_key").alias("top")).agg(
        F.count_if("is_good"), F.count("*")
    )
    cutoffs, good_counts, total_counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("top").columns
    )
    cost_savings = np.cumsum(
        total_counts
        - good_counts
        - good_counts * config.held_out_every * config.loss_cost
    )
    if not good_counts.any() or cost_savings.max() <= 0:
        return weights.count()
    return weights.filter(
        F.col("sampling_key") > int(cutoffs[cost_savings.argmax()])
    ).count()


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Sample `k` documents that resemble those whose `quality` in `labels` is 1.

    Returns one row per row of `docs`, with the columns of `compute_importance_weights` and `gumbel_top_k`. If `k` is
    omitted, it is chosen from the labels: all rows are kept if the corpus is already clean or has no held-out good
    documents.

    Null labels are ignored, and a document with conflicting labels counts as low quality. Null or empty texts have
    weight 1, and long texts are not truncated. Ties are broken by `doc_id`, nulls first; duplicate rows share a
    sampling key and get consecutive ranks. Every copy of a frequent text is weighted and eligible for sampling,
    although the models count the text once. Other columns are ignored, and empty input returns an empty result.
    """
    sampled_labels = _sample_labels(labels, config)
    texts_with_labels = select_texts(docs).join(sampled_labels, "doc_id", "left")
    log_ratios = fit_log_ratios(
        _deduplicate_frequent_texts(texts_with_labels, config), config
    )
    weights = materialize(compute_importance_weights(docs, log_ratios, config))
    return gumbel_top_k(
        weights,
        _select_sample_size(weights, sampled_labels, config) if k is None else k,
    )


def drop_unsampled(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows selected by `resample`. Duplicate rows are kept only if every copy is sampled."""
    return anti_join_documents(
        docs, resample(docs, labels, k, config).filter(~F.col("kept"))
    )
