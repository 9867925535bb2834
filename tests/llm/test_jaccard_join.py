"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from platewise.llm import jaccard_join, queries, shuffles
from platewise.llm.jaccard_tiles import pairwise_intersection_sizes
from platewise.llm.minhash import SimilarityConfig, band_hashes
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text

# Limits low enough that a few dozen documents produce oversized buckets, multiple blocks and a core.
SMALL_BLOCK_CONFIG = SimilarityConfig(
    crowded_bucket=5, block_ngrams=2_000, block_sets=8
)


def reference_jaccard_join(rows):
    """Return the document ID, cluster ID, cluster size, link count and keep flag for each row."""
    tokenized_docs = [
        [word.decode() for word in (text or "").lower().encode().split()]
        for _, text in rows
    ]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)), strict=False))
        or {tuple(words)}
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            link_counts[left], link_counts[right], merged = (
                link_counts[left] + 1,
                link_counts[right] + 1,
                clusters[left] | clusters[right],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        sort_nulls_first((rows[member][0],) for member in members)[0][0]
        for members in clusters
    ]
    records = zip(
        (doc_id for doc_id, _ in rows),
        cluster_ids,
        map(len, clusters),
        link_counts,
        strict=True,
    )
    return sort_nulls_first(
        (doc_id, cluster_id, *counts, doc_id == cluster_id)
        for doc_id, cluster_id, *counts in records
    )


def edited(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def generate_corpus():
    base_text = generate_text(10, 300)
    shared_passage = generate_text(11, 100)
    long_text_words = generate_text(12, 400).split()
    texts = [
        *(edited(base_text, seed, seed % 9) for seed in range(70)),
        *[edited(base_text, 1, 1).upper()] * 3,
        *(
            f"{shared_passage} {generate_text(seed, 5 + seed % 40)}"
            for seed in range(100, 160)
        ),
        *(
            " ".join(long_text_words[start : start + 150])
            for start in range(0, 200, 10)
        ),
        *(" ".join(f"w{i}" for i in range(length)) for length in (83, 84, 104)),
    ]
    return EDGE_CASE_ROWS + list(
        enumerate(random.Random(1).sample(texts, len(texts)), start=100)
    )


def test_lsh_banding_reaches_target_recall_at_threshold():
    assert SimilarityConfig().banding() == (31, 6)
    num_bands, rows_per_band = SimilarityConfig(recall=0.9).banding()
    unions = np.random.default_rng(1).integers(-(2**63), 2**63, (4_000, 100))
    left_hashes, right_hashes = (
        band_hashes(list(sets), num_bands, rows_per_band, seed=1)
        for sets in (unions[:, :90], unions[:, 10:])
    )
    assert (left_hashes == right_hashes).any(axis=1).mean() == pytest.approx(
        1 - (1 - 0.8**rows_per_band) ** num_bands, abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01).banding()


def test_intersection_sizes_with_rare_and_frequent_values():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.1, 400) % 100_000) for _ in range(60)] + [
        np.arange(5_000)
    ] * 20
    intersection_sizes = pairwise_intersection_sizes(sets)
    assert all(
        intersection_sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )


@pytest.mark.parametrize(
    ("similarity", "max_broadcast"),
    [(SimilarityConfig(), 2**24), (SMALL_BLOCK_CONFIG, 2**24), (SMALL_BLOCK_CONFIG, 0)],
)
def test_links_and_clusters_are_independent_of_bucketing_blocking_and_join_strategy(
    spark, monkeypatch, similarity, max_broadcast
):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", max_broadcast)
    rows = generate_corpus()
    assert values(
        jaccard_join.find_near_duplicates(documents(spark, rows), similarity)
    ) == reference_jaccard_join(rows)


def test_shared_passages_and_bulk_near_duplicates_mostly_skip_tiled_comparison(
    spark, monkeypatch
):
    captured_dfs = []
    original_fn = jaccard_join.meetings
    monkeypatch.setattr(
        jaccard_join,
        "meetings",
        lambda df: captured_dfs.append(original_fn(df)) or captured_dfs[0],
    )
    near_duplicates = [edited(generate_text(10, 300), seed, 1) for seed in range(300)]
    shared_passage_texts = [
        f"{generate_text(11, 100)} {generate_text(seed, 30)}"
        for seed in range(100, 400)
    ]
    result_df = jaccard_join.find_near_duplicates(
        documents(spark, enumerate(near_duplicates + shared_passage_texts)),
        SMALL_BLOCK_CONFIG,
    )
    assert values(result_df.groupBy("n_links").count()) == [(0, 300), (299, 300)]
    assert captured_dfs[0].count() < 60


@pytest.mark.parametrize("rows", [[], generate_corpus()])
def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    expected_ids = {
        doc_id for doc_id, *_, is_kept in reference_jaccard_join(rows) if is_kept
    }
    assert values(jaccard_join.drop_near_duplicates(docs_df)) == [
        row for row in values(docs_df.distinct()) if row[0] in expected_ids
    ]


def test_query_finds_all_near_duplicate_pairs(spark, medium_snapshot):
    rows = values(queries.table(spark, medium_snapshot, "documents"), "doc_id", "text")
    assert values(
        queries.near_copies(spark, medium_snapshot)
    ) == reference_jaccard_join(rows)
