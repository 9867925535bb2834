"""Tests for token store writes, full reads and partial reads."""

import zlib
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from platewise.llm import queries
from platewise.llm.queries import STORE_TOKENIZER
from platewise.llm.token_store import StorageLayout, write_tokens
from platewise.llm.tokenizing import resolve_tokenizer_path
from platewise.session import session_settings
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.llm.test_tokenizing import reference_token_ids

ROWS = EDGE_CASE_ROWS + [
    (number, generate_text(number)) for number in range(1_000, 100, -1)
]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def encoding(request):
    return request.param


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, encoding):
    folder = str(tmp_path_factory.mktemp("store"))
    layout = StorageLayout(encoding, row_group_bytes=20_000, page_rows=16)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        return write_tokens(
            documents(spark, ROWS),
            folder,
            resolve_tokenizer_path(STORE_TOKENIZER),
            layout=layout,
        )


def test_documents_are_contiguous_and_sorted_by_id(store):
    offsets, doc_ids, token_counts, ids = zip(
        *values(store.documents(), "start", "doc_id", "n_tokens", "ids"), strict=True
    )
    assert sort_nulls_first(zip(doc_ids, ids, strict=True)) == sort_nulls_first(
        (doc_id, reference_token_ids(STORE_TOKENIZER, text)) for doc_id, text in ROWS
    )
    assert list(zip(doc_ids)) == sort_nulls_first(zip(doc_ids))
    assert token_counts == tuple(map(len, ids)) and list(offsets) == [
        0,
        *np.cumsum(token_counts)[:-1],
    ]


def test_reads_arbitrary_token_ranges(store):
    def collect_token_ids(df):
        return list(chain.from_iterable(ids for _, ids in values(df, "start", "ids")))

    all_ids, (_, (second_shard_start,), _) = collect_token_ids(
        store.documents()
    ), values(store.manifest(), "shard_start")
    for start, stop in (
        (0, 1),
        (second_shard_start - 700, second_shard_start + 9_000),
        (len(all_ids) - 5, 10**9),
        (10**9, 10**10),
    ):
        assert collect_token_ids(store.token_range(start, stop)) == all_ids[start:stop]


def test_document_lookup_uses_predicate_pushdown_and_column_pruning(store, capsys):
    assert values(store.documents().filter("doc_id = 777"), "ids") == [
        (reference_token_ids(STORE_TOKENIZER, generate_text(777)),)
    ]
    store.documents().filter("doc_id = 777").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,777)" in plan and "ids:" not in plan


def test_files_have_configured_encoding_row_groups_and_page_indexes(store, encoding):
    metadata = pq.read_metadata(max(Path(store.folder, "tokens").glob("*.parquet")))
    column_encodings = {
        column["path_in_schema"]: column["encodings"]
        for column in metadata.row_group(0).to_dict()["columns"]
    }
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ] in column_encodings["ids.list.element"]
    assert "DELTA_BINARY_PACKED" in column_encodings["doc_id"]
    assert metadata.num_row_groups > 1
    assert (
        metadata.row_group(0).column(0).has_column_index
        and metadata.row_group(0).column(3).has_offset_index
    )


def test_handles_empty_input(spark, tmp_path):
    empty_store = write_tokens(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER)
    )
    assert (
        empty_store.documents().isEmpty() and empty_store.token_range(0, 10).isEmpty()
    )


def test_query_returns_offset_and_checksum_per_document(spark, small_snapshot):
    expected, offset = [], 0
    for doc_id, text in values(
        queries.table(spark, small_snapshot, "documents"), "doc_id", "text"
    ):
        ids = np.array(reference_token_ids(STORE_TOKENIZER, text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert values(queries.stored_tokens(spark, small_snapshot)) == expected
