"""Hash the words and word n-grams of a batch of texts.

A batch's hashes are stored in one flat array, with offsets that mark where each text starts.
"""

import string

import numpy as np
import pyarrow as pa
import xxhash

from platewise.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
)

_SPACE, _LETTER, _MARK = range(3)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running 64-bit hash with the corresponding value. The hash is order-sensitive."""
    mixed = (state + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(
    texts: pa.Array, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return a 64-bit hash per word, with per-text offsets.

    With `split_punctuation`, each run of punctuation is a separate word.
    """
    char_class_table = np.full(256, _LETTER, np.uint8)
    char_class_table[list(string.whitespace.encode())] = _SPACE
    if split_punctuation:
        char_class_table[list(string.punctuation.encode())] = _MARK
    data, text_offsets = flatten_binary_column(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(char_class_table.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = char_classes[boundaries[:-1]] != _SPACE
    words = build_binary_column(data, boundaries).filter(is_word).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return vocab_hashes[words.indices.to_numpy()], np.searchsorted(
        boundaries[:-1][is_word], text_offsets
    )


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per window of `n` words within a text, with per-text offsets. Shorter texts have none."""
    num_windows = max(len(words) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(n):
        hashes = chain_hash(hashes, words[shift : shift + num_windows])
    lengths = np.diff(offsets)
    text_ends = np.repeat(offsets[1:], lengths)[:num_windows]
    return hashes[np.arange(n, n + num_windows) <= text_ends], lengths_to_offsets(
        np.maximum(lengths - n + 1, 0)
    )
