"""Tests that chunked encoding with a scan matches SentencePiece's token ids for the full text."""

import random
import struct
from functools import cache, reduce
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from platewise.llm import queries, sentence_pieces
from platewise.llm.max_plus import find_best_path, multiply
from platewise.llm.piece_lattice import LatticeChunk, PieceModel
from platewise.llm.tokenizing import resolve_tokenizer_path
from platewise.session import create_literal_df
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "b",
    "ab",
    " ",
    "  ",
    "\n",
    "=",
    "====",
    "1",
    "é",
    "野",
    "\U0001f94e",
    "▁",
]


def build_unigram_model():
    """Build a serialized unigram model protobuf with synthetic scores and byte fallback."""

    def serialize_piece(text, score, kind):
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            kind,
        )
        return b"\x0a%c%b" % (len(body), body)

    rng = random.Random(1)
    texts = [
        start + "".join(rest)
        for size in range(4)
        for start in "ab▁"
        for rest in product("ab", repeat=size)
    ]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [serialize_piece(text, rng.uniform(-9, -1), 1) for text in texts]
    return b"".join(pieces) + b"\x12\x05\x18\x01\x98\x02\x01"


@cache
def models(kind):
    proto = (
        build_unigram_model()
        if kind == "unigram"
        else Path(resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    )
    return PieceModel(proto), SentencePieceProcessor(model_proto=proto)


def encode_in_chunks(model, text, chunk_chars):
    chunks = [
        LatticeChunk(model, *window) for window in model.windows(text, chunk_chars)
    ]
    states = find_best_path(
        [np.array(chunk.transfer_matrix()) for chunk in chunks], 0, 0
    )
    ids_per_chunk = [
        chunk.backtrace(*endpoints)
        for chunk, endpoints in zip(chunks, pairwise(states), strict=True)
    ]
    return np.concatenate(ids_per_chunk).tolist()


@pytest.fixture(scope="module")
def model(spark):
    return sentence_pieces.load_model(
        spark, resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def test_max_plus_product_is_associative_and_best_path_is_optimal():
    matrices = list(np.random.default_rng(1).normal(size=(4, 3, 3)))

    def score_path(states):
        return sum(
            matrix[step]
            for matrix, step in zip(matrices, pairwise(states), strict=True)
        )

    best_path = max(
        ((1, *inner, 2) for inner in product(range(3), repeat=3)), key=score_path
    )
    assert tuple(find_best_path(matrices, 1, 2)) == best_path
    tree_product = multiply(multiply(*matrices[:2]), multiply(*matrices[2:]))
    assert tree_product[1, 2] == pytest.approx(score_path(best_path)) and np.allclose(
        tree_product, reduce(multiply, matrices)
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
    chunk_chars=st.integers(1, 40),
)
def test_bpe_ids_are_independent_of_chunk_boundaries(text, chunk_chars):
    model, reference = models("byte pairs")
    assert encode_in_chunks(model, text, chunk_chars) == reference.encode(text)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(text=st.text("aabb c", max_size=80), chunk_chars=st.integers(1, 30))
def test_unigram_score_is_optimal_for_any_chunk_size(text, chunk_chars):
    model, reference = models("unigram")
    actual = encode_in_chunks(model, text, chunk_chars)
    expected = reference.encode(text)
    assert reference.decode(actual) == reference.decode(expected)
    assert sum(map(reference.get_score, actual)) == pytest.approx(
        sum(map(reference.get_score, expected))
    )


@pytest.mark.parametrize(
    ("rows", "chunk_chars"), [([], 100), (EDGE_CASE_ROWS, 500), (EDGE_CASE_ROWS, 10**6)]
)
def test_document_encode_decode_round_trip(spark, model, rows, chunk_chars):
    _, reference = models("byte pairs")
    encoded_df = sentence_pieces.encode_documents(
        documents(spark, rows), model, chunk_chars, fan_in=8
    )
    actual = values(
        encoded_df, "doc_id", sentence_pieces.decode_ids("ids", model), "ids"
    )
    assert actual == sort_nulls_first(
        (doc_id, text or "", reference.encode(text or "")) for doc_id, text in rows
    )


def test_decode_handles_control_ids_invalid_bytes_and_null(spark, model):
    _, reference = models("byte pairs")
    id_lists = [
        None,
        [],
        [1, *reference.encode("one two"), 2],
        [reference.piece_to_id("<0xFF>")],
    ]
    df = create_literal_df(
        spark, enumerate(id_lists), {"number": "int", "ids": "array<int>"}
    )
    actual = values(df, "number", sentence_pieces.decode_ids("ids", model))
    assert actual == list(enumerate([None, "", "one two", "\ufffd"]))


def test_query_round_trips_every_document(spark, medium_snapshot):
    document_count = queries.table(spark, medium_snapshot, "documents").count()
    assert values(
        queries.sentence_piece_ids(spark, medium_snapshot), "count_if(round_trip)"
    ) == [(document_count,)]
