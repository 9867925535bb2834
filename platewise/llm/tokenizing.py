"""Tokenize batches of text, using a word-level cache to avoid re-encoding repeated words.

Most tokenizers never merge across word boundaries, and most words in a corpus are repeats. Texts are therefore split
where the tokenizer would split them anyway, and only words missing from the worker's cache are sent to the tokenizer.
"""

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from platewise.llm.batches import (
    BroadcastModel,
    build_binary_column,
    flatten_binary_column,
    flatten_list_column,
    lengths_to_offsets,
)
from platewise.llm.ngrams import chain_hash

# Each cache slot holds a zero-padded word, with its length in the last byte, and its token ids. Total size is 64 MB.
_KEY_BYTES, _SLOT_IDS, _SLOTS = 24, 9, 2**20
_CACHE_SLOT_DTYPE = np.dtype(
    [
        ("key", np.uint64, _KEY_BYTES // 8),
        ("count", np.int32),
        ("ids", np.int32, _SLOT_IDS),
    ]
)

_WORDS_PER_CALL = 2_000

# Latin-1 letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_PROBE_WORDS = (
    "of",
    "the",
    "It's",
    "Été",
    "iPhone",
    "McDonald",
    "unprecedentedly",
    "42",
    ")",
)
_PROBE_SEPARATORS = (" ", "  ", "\n", "\n\n", ". ", ", ", "!?", "#", ".\n", " \n")

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]
WordBoundaryFn = Callable[[np.ndarray], np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def no_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask with no word boundaries, so that texts are not split."""
    return np.zeros(len(data), bool)


def _keys(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_column(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class WordCache:
    """An encoder that caches token ids by word. `boundary_fn` marks the UTF-8 bytes at which a new word may start."""

    def __init__(self, encode_fn: EncodeFn, boundary_fn: WordBoundaryFn):
        self._encode, self._cuts = encode_fn, boundary_fn
        self._slots = np.zeros(_SLOTS, _CACHE_SLOT_DTYPE)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        is_cacheable = (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _SLOT_IDS)
        entries = np.zeros(is_cacheable.sum(), _CACHE_SLOT_DTYPE)
        entries["key"], entries["count"] = keys[is_cacheable], counts[is_cacheable]
        entries["ids"][np.arange(_SLOT_IDS) < counts[is_cacheable, None]] = ids[
            np.repeat(is_cacheable, counts)
        ]
        self._slots[slots[is_cacheable]] = entries

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids, as bytes, for distinct words. The cache is direct-mapped: collisions evict old entries."""
        keys = _keys(words)
        slots = (reduce(chain_hash, keys.T, np.uint64(0)) % _SLOTS).astype(np.int64)
        entries = self._slots.take(slots)
        is_miss = (entries["key"] != keys).any(axis=1)
        encoded = self._encode(
            words.filter(is_miss)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_ids, new_offsets = flatten_list_column(
            pa.array(encoded, pa.large_list(pa.int32()))
        )
        self._remember(slots[is_miss], keys[is_miss], new_ids, np.diff(new_offsets))

        counts = np.where(is_miss, 0, entries["count"])
        ids = np.concatenate(
            (entries["ids"][np.arange(_SLOT_IDS) < counts[:, None]], new_ids)
        )
        hits_then_misses = build_binary_column(
            ids,
            lengths_to_offsets(np.concatenate((counts, np.diff(new_offsets))))
            * ids.itemsize,
        )
        return hits_then_misses.take(
            np.where(
                is_miss, len(words) + np.cumsum(is_miss) - 1, np.arange(len(words))
            )
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_column(data, boundaries).dictionary_encode()
        distinct_word_ids = self._ids_of(words.dictionary)
        id_bytes, word_offsets = flatten_binary_column(
            distinct_word_ids.take(words.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ids.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a boundary at each space after a visible character, and at punctuation or a newline after a letter."""
    raw = data.tobytes()

    def match_bytes(byte_values: Iterable[int]) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(byte_values)] = True
        return np.frombuffer(raw.translate(table.tobytes()), bool)

    is_visible_char_end = match_bytes(range(0x21, 0x7F)).copy()
    # These lead bytes start the characters U+00C0 to U+07FF, none of which is whitespace.
    is_visible_char_end[1:] |= match_bytes(range(0xC3, 0xE0))[:-1]
    is_ascii_letter = match_bytes(string.ascii_letters.encode())
    is_boundary = no_cuts(data)
    is_boundary[1:] = (
        is_visible_char_end[:-1] & (data[1:] == ord(" "))
        | is_ascii_letter[:-1] & match_bytes(b".,;:!?#$%&*\n")[1:]
    )
    return is_boundary


def _encode_with_full_pipeline(
    tokenizer: Tokenizer, texts: list[str]
) -> Iterator[list[int]]:
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = texts[start : start + _WORDS_PER_CALL]
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )


def _build_fast_path_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Build an encoder that passes plain words directly to the tokenizer's model via a character translation table.

    The table replaces normalization and pre-tokenization, which dominate runtime because they track character offsets.
    """

    def preprocess(character: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(character)
            if tokenizer.normalizer
            else character
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return "".join(part for part, _ in parts)

    translation_table = [preprocess(chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize

    def encode(words: list[str]) -> Iterator[list[int]]:
        plain_matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = _encode_with_full_pipeline(
            tokenizer,
            [
                word
                for word, is_plain in zip(words, plain_matches, strict=True)
                if not is_plain
            ],
        )
        for word, is_plain in zip(words, plain_matches, strict=True):
            yield (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain
                else next(fallback_ids)
            )

    return encode


def build_encoder(definition: bytes) -> WordCache:
    """Build an encoder from the contents of a `tokenizers` JSON file.

    Selects the fastest encoder that matches the tokenizer's output on a probe text of varied words and separators.
    Falls back to encoding whole texts if the tokenizer merges or adds markers across word boundaries.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_with_full_pipeline, tokenizer)
    if all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        probe = " ".join(
            map("".join, product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS))
        )
        for candidate in (
            WordCache(_build_fast_path_encoder(tokenizer), _find_word_boundaries),
            WordCache(encode, _find_word_boundaries),
        ):
            if candidate.encode(pa.array([probe]))[0].tolist() == next(encode([probe])):
                return candidate
    return WordCache(encode, no_cuts)


def load_tokenizer(spark: SparkSession, path: str) -> BroadcastModel[WordCache]:
    """Broadcast a `tokenizers` JSON file. The encoder adds no special tokens and treats any in the input as text."""
    return BroadcastModel(spark, Path(path).read_bytes(), build_encoder)
