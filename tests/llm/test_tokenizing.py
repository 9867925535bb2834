"""Tests that word-by-word encoding matches the tokenizer's ids for the full text."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from platewise.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from platewise.llm.tokenizing import build_encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_STRINGS = st.text(
    " \n\t\r.,!#'_-sAte1é\u0301\u00a0\u0085\u2003\u3000×Σ野\U0001f94e"
)


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text):
    """Return the token ids for the full text, followed by the EOS id."""
    return [*plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def encoder(name):
    return build_encoder(Path(resolve_tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | EDGE_CASE_STRINGS | st.text(), max_size=5))
@example(texts=EDGE_CASE_TEXTS)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=1)
    assert pa.LargeListArray.from_arrays(offsets, ids).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    text = "One, two.\nThree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = build_encoder(tokenizer.to_str().encode()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text).ids
