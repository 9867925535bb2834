"""Test the cutting-stock solver against brute force, and packed sequences against the source token IDs."""

import zlib
from collections import Counter
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest

from platewise.llm import packing, queries
from platewise.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from platewise.llm.packing import PackingConfig
from platewise.llm.queries import PACKING_TOKENIZER
from platewise.llm.tokenizing import resolve_tokenizer_path
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.llm.test_tokenizing import reference_token_ids


def reference_chunks(rows, chunk_size):
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(PACKING_TOKENIZER, text), "<u4")
        yield from (
            (doc_id, start, ids[start : start + chunk_size], len(ids))
            for start in range(0, len(ids), chunk_size)
        )


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_finds_optimal_pattern(seed):
    prices = np.concatenate(
        ([0], np.random.default_rng(seed).uniform(-0.2, 1, 7) * np.arange(1, 8))
    )
    candidates = product(*(range(7 // size + 1) for size in range(1, 8)))
    feasible_patterns = (
        counts for counts in candidates if counts @ np.arange(1, 8) <= 7
    )
    pattern = find_best_pattern(prices)
    assert pattern @ np.arange(8) <= 7
    assert pattern @ prices == pytest.approx(
        max(counts @ prices[1:] for counts in feasible_patterns)
    )


def test_solver_finds_perfect_packing_where_greedy_fails():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [600, 600, 600, 1200]
    assert solve_lp_relaxation(demand)[1].sum() == pytest.approx(900, rel=1e-4)
    assert sum(num_bins for _, num_bins in solve_cutting_stock(demand)) == 900


@pytest.mark.parametrize("most", [1, 3, 1_000, 10**10])
def test_plan_meets_demand_exactly_with_near_optimal_bin_count(most):
    demand = np.concatenate(([0], np.random.default_rng(most).integers(0, most, 64)))
    plan = solve_cutting_stock(demand)
    assert all(
        pattern @ np.arange(65) <= 64 and num_bins > 0 for pattern, num_bins in plan
    )
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()
    assert (
        sum(num_bins for _, num_bins in plan)
        <= solve_lp_relaxation(demand)[1].sum() + 3
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_sequences_contain_each_token_once_followed_by_padding(spark, rows):
    config = PackingConfig(sequence_tokens=256, pad_id=7, grain=4)
    actual = Counter()
    for sequence in packing.pack_sequences(
        documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), config
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 256 and (ids[sequence.n_tokens :] == 7).all()
        actual.update(
            (doc_id, start, ids[offset : offset + length].tobytes())
            for offset, doc_id, start, length in sequence.pieces
        )
    assert actual == Counter(
        (doc_id, start, ids.tobytes())
        for doc_id, start, ids, _ in reference_chunks(rows, 256)
    )


def test_query_packs_sequences_without_gaps(spark, medium_snapshot):
    plan_df = queries.packed_pieces(spark, medium_snapshot)
    chunks = reference_chunks(
        values(queries.table(spark, medium_snapshot, "documents"), "doc_id", "text"),
        2048,
    )
    expected = sort_nulls_first(
        (doc_id, start, len(ids), zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in chunks
    )
    assert (
        values(plan_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )

    token_counts = []
    for sequence_id, sequence_rows in groupby(
        values(plan_df, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        _, offsets, lengths = zip(*sequence_rows, strict=True)
        assert sequence_id == len(token_counts) and list(offsets) == [
            0,
            *np.cumsum(lengths)[:-1],
        ]
        token_counts.append(sum(lengths))
    assert max(token_counts) <= 2048 and np.mean(token_counts) >= 0.99 * 2048
