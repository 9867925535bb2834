"""Compute a SentencePiece segmentation as the best path through a lattice of pieces, one text chunk at a time.

For a unigram model this holds by definition. For byte-pair encoding (BPE) it follows from a local property: a sequence
of pieces is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the same two
pieces (Berglund and van der Merwe, 2023). All other transitions are disallowed, leaving one path with a finite score.

The state at a chunk boundary is the piece that covers the first character after the boundary.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from platewise.llm.batches import build_binary_column, flatten_binary_column
from platewise.llm.tokenizing import WordCache, no_cuts

# The marker that replaces spaces in normalized text.
SPACE = "\u2581"
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_UP_TO_LAST_WORD_START = re.compile(f".*[^{SPACE}](?={SPACE})", re.DOTALL)

# Concatenated protobuf messages are merged. Appending these bytes to a model disables the normalizer's character map,
# dummy prefix and trimming, so already normalized text passes through unchanged.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_PAIRS = 200_000


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    first, second, third = SPACE.encode()
    boundaries = no_cuts(data)
    boundaries[:-2] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    boundaries[3:] &= ~boundaries[:-3]
    return boundaries


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class PieceModel:
    """A unigram or BPE model with byte fallback, loaded from its serialized protobuf."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        vocab_ids = range(model.vocab_size())
        if not any(map(model.is_byte, vocab_ids)):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text."
            )
        self.normalize = model.normalize
        self._verbatim = SentencePieceProcessor(model_proto=proto + _NO_NORMALIZER)
        self._is_unigram = _is_unigram(model)
        self._has_dummy_prefix = model.normalize("a").startswith(SPACE)

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in vocab_ids
            if not any(check(piece_id) for check in special_checks)
        }
        if not self._is_unigram:
            self._ids = {
                piece: piece_id
                for piece, piece_id in self._ids.items()
                if self._verbatim.encode(piece) == [piece_id]
            }
        self.scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, self._ids))
        self.splits_words = not any(map(_WORD_START.search, self._ids))
        self.words = WordCache(
            self._encode, _find_word_boundaries if self.splits_words else no_cuts
        )
        self._pairs: dict[tuple[str, str], bool] = {}
        self._spellings = pa.array(
            [self._spelling(model, piece_id) for piece_id in vocab_ids],
            pa.large_binary(),
        )

    @staticmethod
    def _spelling(model: SentencePieceProcessor, piece_id: int) -> bytes:
        if model.is_byte(piece_id):
            return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
        if model.is_control(piece_id) or model.is_unknown(piece_id):
            return model.decode([piece_id]).encode()
        return model.id_to_piece(piece_id).replace(SPACE, " ").encode()

    def _encode(self, normalized: list[str]) -> list[list[int]]:
        return self._verbatim.encode(normalized, num_threads=1) if normalized else []

    def windows(self, text: str, chunk_chars: int) -> Iterator[tuple[str, int, int]]:
        """Normalize text and split it into one or more chunks, yielding `(window, start, stop)` for `LatticeChunk`."""
        normalized = self.normalize(text)
        for start in range(0, max(len(normalized), 1), chunk_chars):
            window_start = max(start - self.longest, 0)
            stop = min(start + chunk_chars, len(normalized))
            yield normalized[
                window_start : stop + self.longest
            ], start - window_start, stop - window_start

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's id, or the byte fallback ids for an out-of-vocabulary character."""
        return (
            [self._ids[piece]] if piece in self._ids else self._verbatim.encode(piece)
        )

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether two pieces can be adjacent in an encoding."""
        if self._is_unigram:
            return True
        if (left, right) not in self._pairs:
            if len(self._pairs) >= _MAX_CACHED_PAIRS:
                self._pairs.clear()
            self._pairs[left, right] = self._verbatim.encode(
                left + right
            ) == self.ids_of(left) + self.ids_of(right)
        return self._pairs[left, right]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of `ids`, delimited by `offsets`, to bytes."""
        data, piece_offsets = flatten_binary_column(self._spellings.take(ids))
        texts = build_binary_column(data, piece_offsets[offsets])
        if not self._has_dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


class LatticeEdge(NamedTuple):
    """A lattice edge: either one piece or a span of `whole_words` with a single entry and exit."""

    start: int
    end: int
    whole_words: bool = False


class LatticeChunk:
    """The lattice over `window[start:stop]`, with the maximum piece length of context on each side.

    A side with no context is the start or end of the document, which has a single state.
    """

    def __init__(self, model: PieceModel, window: str, start: int, stop: int):
        self._model = model
        self._window = window
        self._stop = stop
        self._steps: dict[int, list[LatticeEdge]] = {
            len(window): [LatticeEdge(len(window), len(window) + 1, whole_words=True)]
        }
        # No piece crosses a word boundary, so all paths are identical between the first and last word boundaries.
        if model.splits_words and (
            first_match := _WORD_START.search(window, start + 1, stop)
        ):
            last_word_start = _UP_TO_LAST_WORD_START.match(window, 0, stop).end()
            if first_match.start() < last_word_start:
                self._steps[first_match.start()] = [
                    LatticeEdge(first_match.start(), last_word_start, whole_words=True)
                ]
        self._entries = (
            self._covering(start) if start else [LatticeEdge(0, 0, whole_words=True)]
        )
        self._exits = self._covering(stop) if stop < len(window) else self._steps[stop]

    def _pieces_from(self, start: int) -> list[LatticeEdge]:
        ends = range(start + 2, min(start + self._model.longest, len(self._window)) + 1)
        matching_ends = (
            end for end in ends if self._window[start:end] in self._model.scores
        )
        return [LatticeEdge(start, end) for end in (start + 1, *matching_ends)]

    def _covering(self, position: int) -> list[LatticeEdge]:
        starts = range(max(position - self._model.longest + 1, 0), position + 1)
        return [
            edge
            for start in starts
            for edge in self._pieces_from(start)
            if edge.end > position
        ]

    def _text(self, edge: LatticeEdge) -> str:
        return self._window[edge.start : edge.end]

    def _weight(self, prev_edge: LatticeEdge, edge: LatticeEdge) -> float:
        """Score `edge` following `prev_edge`. Whole-word spans score 0 because they add the same to every path."""
        if edge.whole_words:
            return 0.0
        if prev_edge.whole_words or self._model.may_follow(
            self._text(prev_edge), self._text(edge)
        ):
            return self._model.scores.get(self._text(edge), self._model.unknown_score)
        return -math.inf

    def _viterbi(
        self, entry: LatticeEdge
    ) -> dict[LatticeEdge, tuple[float, LatticeEdge]]:
        """Return the best score and backpointer for each edge reachable from `entry`."""
        best = {entry: (0.0, entry)}
        edges_by_end = defaultdict(list, {entry.end: [entry]})
        while edges_by_end and (position := min(edges_by_end)) <= self._stop:
            if position not in self._steps:
                self._steps[position] = self._pieces_from(position)
            incoming = edges_by_end.pop(position)
            for edge in self._steps[position]:
                candidate = max(
                    (best[prev_edge][0] + self._weight(prev_edge, edge), prev_edge)
                    for prev_edge in incoming
                )
                if candidate[0] > -math.inf:
                    best[edge] = candidate
                    edges_by_end[edge.end].append(edge)
        return best

    def transfer_matrix(self) -> list[list[float]]:
        """Return the best score from each of the chunk's entry states to each of its exit states."""
        viterbi_tables = map(self._viterbi, self._entries)
        return [
            [best[edge][0] if edge in best else -math.inf for edge in self._exits]
            for best in viterbi_tables
        ]

    def backtrace(self, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the token ids on the best path between two states. The exit piece is left to the next chunk."""
        entry_edge = self._entries[entry_state]
        edge = self._exits[exit_state]
        segments = []
        best = self._viterbi(entry_edge)
        while edge != entry_edge:
            edge = best[edge][1]
            if edge.whole_words:
                segments.append(
                    self._model.words.encode(pa.array([self._text(edge)]))[0]
                )
            else:
                segments.append(self._model.ids_of(self._text(edge)))
        return np.concatenate([[], *reversed(segments)]).astype(np.int32)
