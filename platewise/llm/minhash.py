"""Compute word n-gram sets, MinHash signatures and band hashes for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewise.llm.batches import lengths_to_offsets, split_by_offsets
from platewise.llm.ngrams import chain_hash, ngram_hashes, word_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection, including the similarity threshold and target recall."""

    ngram_words: int = 5
    threshold: float = 0.8
    # Probability that a pair exactly at the threshold shares a band. It is higher for more similar pairs.
    recall: float = 0.9999
    max_hashes: int = 200
    seed: int = 42
    # A bucket with more distinct sets than this is treated as skewed, and is refined by their rarest n-grams.
    crowded_bucket: int = 500
    # Candidates are verified in blocks of about this many n-grams and at most about `block_sets` sets.
    block_ngrams: int = 2**20
    block_sets: int = 1_000

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that reach the target recall with the fewest false positives.

        A pair with similarity s shares a band with probability 1 - (1 - s^rows)^bands. More rows are more selective
        but need more bands, so this uses as many rows as `max_hashes` allows.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - collision_prob) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )

    def set_load(self) -> int:
        """Return the minimum load, in n-grams, that a set contributes when sizing blocks."""
        return math.ceil(self.block_ngrams / self.block_sets)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    A text with fewer than `n` words, including an empty text, gets a single n-gram made of all its words.
    """
    words = word_hashes(pc.utf8_lower(texts))
    sets = []
    for text_words, ngrams in zip(
        split_by_offsets(*words),
        split_by_offsets(*ngram_hashes(*words, n)),
        strict=True,
    ):
        hashes = (
            ngrams
            if len(ngrams)
            else np.array([xxhash.xxh3_64_intdigest(text_words.tobytes())], np.uint64)
        )
        sets.append(_sorted_unique(hashes.view(np.int64)))
    return sets


def band_hashes(
    sets: list[np.ndarray], num_bands: int, rows_per_band: int, seed: int
) -> np.ndarray:
    """Return a 64-bit hash per band of each set's MinHash signature, salted by band to avoid cross-band matches."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(np.array([len(members) for members in sets]))[:-1]
    permuted = np.empty_like(values)
    signatures = np.empty((num_bands * rows_per_band, len(sets)), np.uint64)
    for index in range(num_bands * rows_per_band):
        # The values are already hashes, so multiplying by an odd number is enough to permute them.
        np.multiply(
            values,
            np.uint32(xxhash.xxh32_intdigest(index.to_bytes(4), seed) | 1),
            out=permuted,
        )
        signatures[index] = np.minimum.reduceat(permuted, starts)
    band_salts = np.arange(num_bands, dtype=np.uint64)[:, None] << np.uint64(32)
    return reduce(
        chain_hash, signatures.reshape(rows_per_band, num_bands, len(sets)), band_salts
    ).T.view(np.int64)
