"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Only the histogram of piece lengths is collected to the
driver, where it is solved as a cutting-stock problem. Pieces are then ranked by length, and each piece's rank
determines its cutting pattern and its slot in that pattern.

Token ids are stored as bytes: little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.batches import build_binary_column, map_batches, lengths_to_offsets
from platewise.llm.cutting_stock import solve_cutting_stock
from platewise.llm.documents import select_texts, row_struct
from platewise.llm.shuffles import with_global_position
from platewise.llm.tokenizing import load_tokenizer
from platewise.session import materialize, new_scratch_path, create_literal_df

_TOKEN_ID_DTYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = dict.fromkeys(
    ("size", "first_position", "end_position", "first_sequence", "per_sequence"),
    "bigint",
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids and planning granularity for packing."""

    sequence_tokens: int = 2048
    end_id: int = 1
    pad_id: int = 0
    # Lengths are rounded up to a multiple of this for planning. This adds fewer than `grain` padding tokens per piece
    # and reduces the number of rows in the linear program by a factor of `grain`.
    grain: int = 8

    def __post_init__(self) -> None:
        if self.sequence_tokens % self.grain:
            raise ValueError("The grain must divide the sequence length.")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each row, append the EOS token, and split it into full-length pieces and a remainder.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`. Null
    or empty text yields one piece containing only the EOS token. Duplicate rows and rows with a null id are processed
    normally. Other columns are ignored, and empty input yields no pieces.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            ids, offsets = tokenizer.get().encode(batch["text"], config.end_id)
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // config.sequence_tokens)
            doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            ) * config.sequence_tokens
            lengths = np.minimum(
                doc_tokens[doc_indices] - starts, config.sequence_tokens
            )
            pieces = build_binary_column(
                ids.astype(_TOKEN_ID_DTYPE),
                lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
            )
            yield batch["doc_id"].take(doc_indices), starts, lengths, doc_tokens[
                doc_indices
            ], pieces

    return map_batches(
        select_texts(docs),
        split_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _plan_placements(demand: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLACEMENT_SCHEMA` row for each size in each pattern, with the range of piece ranks assigned to it."""
    plan = solve_cutting_stock(demand)
    first_sequences = lengths_to_offsets(np.array([bins for _, bins in plan])).tolist()
    position = 0
    for size in np.flatnonzero(demand).tolist():
        for (pattern, bins), first_sequence in zip(plan, first_sequences, strict=False):
            if per_sequence := int(pattern[size]):
                yield size, position, position + bins * per_sequence, first_sequence, per_sequence
                position += bins * per_sequence


def assign_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence. Requires `doc_id`, `start` and `length`.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0. Pieces of equal size
    are ordered by `doc_id` and `start`. All columns go through two shuffles, so drop wide columns first.
    """
    size = F.ceil(F.col("length") / config.grain).alias("size")
    sized = materialize(pieces.drop("sequence_id", "offset").select(row_struct(), size))
    demand = np.zeros(math.ceil(config.sequence_tokens / config.grain) + 1, np.int64)
    for row in sized.groupBy("size").count().collect():
        demand[row["size"]] = row["count"]
    placements = create_literal_df(
        pieces.sparkSession, _plan_placements(demand), _PLACEMENT_SCHEMA
    )

    ranked = with_global_position(sized, ["size", "row.doc_id", "row.start"]).join(
        F.broadcast(placements), "size"
    )
    assigned = ranked.filter(
        "position >= first_position AND position < end_position"
    ).withColumn(
        "sequence_id",
        F.expr("first_sequence + (position - first_position) div per_sequence"),
    )
    cumulative_length = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy("position")
    )
    return assigned.select(
        "row.*",
        "sequence_id",
        (cumulative_length - F.col("row.length")).alias("offset"),
    )


def _assemble_sequences(assigned: DataFrame, config: PackingConfig) -> DataFrame:
    """Concatenate and pad the token ids of each sequence's pieces. Full-length pieces skip the shuffle."""
    is_full = F.col("length") == config.sequence_tokens
    piece = F.struct("offset", "doc_id", "start", "length")
    single_piece = assigned.filter(is_full).select(
        "sequence_id", "length", "ids", F.array(piece)
    )
    padding = F.lit(np.array(config.pad_id, _TOKEN_ID_DTYPE).tobytes())
    ids = F.rpad(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)"),
        config.sequence_tokens * _TOKEN_ID_DTYPE.itemsize,
        padding,
    )
    # A partition rarely holds two pieces of the same sequence, so map-side aggregation would not reduce the shuffle.
    by_sequence = (
        assigned.filter(~is_full).repartition("sequence_id").groupBy("sequence_id")
    )
    multi_piece = by_sequence.agg(
        F.sum("length"), ids, F.sort_array(F.collect_list(piece))
    )
    return single_piece.union(multi_piece).toDF(
        "sequence_id", "n_tokens", "ids", "pieces"
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, padded `ids`, and `pieces` for the attention mask.

    Nulls and duplicates are handled as in `tokenize_and_split`. Pieces are staged as Parquet in the cluster's shared
    directory, so texts are tokenized only once and planning does not read the token ids.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "pieces")
    tokenized = tokenize_and_split(docs, tokenizer_path, config).withColumn(
        "piece", F.monotonically_increasing_id()
    )
    tokenized.write.parquet(scratch_path, compression="zstd")
    pieces = spark.read.schema(tokenized.schema).parquet(scratch_path)
    placements = materialize(
        assign_sequences(pieces.drop("ids"), config).select(
            "piece", "sequence_id", "offset"
        )
    )
    # A shuffle hash join built on the narrow side avoids sorting the rows that carry token ids.
    return _assemble_sequences(
        pieces.join(placements.hint("shuffle_hash"), "piece"), config
    )
