"""Test exact deduplication against SQL and Python references, for both heavy-hitter and infrequent digests."""

import hashlib
import re
from collections import defaultdict

import pytest

from platewise.llm import exact_dedup, queries, sql
from tests.builders import values
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "Hot TEXT" if doc_id % 2 else "hot text") for doc_id in range(100, 130)),
    *(
        (200, "École"),
        (201, "école"),
        (202, "ÉCOLE"),
        (203, "hot text "),
        (None, "one"),
        (129, "Hot TEXT"),
    ),
]


def reference_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("counters", [2, 8, exact_dedup.FREQUENT_ITEM_COUNTERS])
@pytest.mark.parametrize("rows", [[], ROWS])
def test_dedup_is_independent_of_heavy_hitter_threshold(spark, rows, counters):
    docs_df = documents(spark, rows)
    expected = sort_nulls_first(reference_dedup(rows))
    assert values(exact_dedup.find_exact_duplicates(docs_df, counters)) == expected
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, counters)
    keep_id_by_digest = {digest: keep_id for _, keep_id, _, _, digest in expected}
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", *CONFLICTING_COLUMNS) == sort_nulls_first(
        (doc_id, *["theirs"] * len(CONFLICTING_COLUMNS))
        for doc_id in keep_id_by_digest.values()
    )


def test_find_heavy_hitters_returns_only_frequent_digests_with_exact_counts(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 30 = 1 THEN 'thirtieth' ELSE string(id div 5) END"
    digests_df = spark.range(0, 30_000, numPartitions=7).selectExpr(
        "id AS doc_id", f"{digest_expr} AS text_sha256"
    )
    assert values(exact_dedup.find_heavy_hitters(digests_df, 50)) == [
        ("third", 29_997, 10_000),
        ("thirtieth", 29_971, 1_000),
    ]


def test_query_matches_reference_sql_without_python_udfs(
    spark, medium_snapshot, capsys
):
    duplicates_df = queries.exact_copies(spark, medium_snapshot)
    assert_same_rows(
        duplicates_df.toArrow(),
        run_duckdb_query(sql.EXACT_DUPLICATES_SQL, medium_snapshot),
    )
    duplicates_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
