"""Encode and decode documents with a SentencePiece model, distributing large documents across tasks.

A large document is split into fixed-length chunks, regardless of token boundaries. Each chunk yields a transfer matrix
between the states at its two boundaries, a max-plus scan over the matrices selects the state at every boundary, and
each chunk then backtraces its own token ids. The result matches the `sentencepiece` library on the full text, up to
ties between unigram scores. Documents that fit in one chunk skip the scan.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName, as_column
from platewise.llm.batches import (
    BroadcastModel,
    build_list_column,
    flatten_list_column,
    map_batches,
    map_rows,
)
from platewise.llm.documents import select_texts
from platewise.llm.max_plus import compute_boundary_states
from platewise.llm.piece_lattice import LatticeChunk, PieceModel
from platewise.session import materialize_lookup, materialize

CHUNK_CHARS = 2**14
FAN_IN = 256

_DECODE_BATCH_ROWS = 256
_DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_sha256 string"


def load_model(spark: SparkSession, path: str) -> BroadcastModel[PieceModel]:
    """Read a model file and broadcast it to the executors."""
    return BroadcastModel(spark, Path(path).read_bytes(), PieceModel)


def _encode_unchunked(texts: DataFrame, model: BroadcastModel[PieceModel]) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            normalized = pa.array(
                map(model.get().normalize, batch["text"].to_pylist()), pa.large_string()
            )
            encoded = model.get().words.encode(normalized)
            round_trip = pc.equal(
                model.get().decode(*encoded), batch["text"].cast(pa.large_binary())
            )
            yield batch["doc_id"], build_list_column(*encoded), round_trip

    return map_batches(
        texts, encode, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def _split_into_chunks(
    texts: DataFrame, model: BroadcastModel[PieceModel], chunk_chars: int
) -> DataFrame:
    """Return the chunks of each distinct row, distributed across tasks.

    `copies` is the number of times the source row occurs, and `chain` is the key that identifies it.
    """

    def split_rows(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for doc_id, text, digest in rows:
            for chunk_index, window in enumerate(
                model.get().windows(text, chunk_chars)
            ):
                yield doc_id, digest, chunk_index, *window

    hashed = texts.select("*", F.sha2("text", 256).alias("text_sha256"))
    chunks = map_rows(
        hashed,
        split_rows,
        f"{_DOCUMENT_KEY_SCHEMA}, link bigint, window string, start int, stop int",
    )
    deduplicated = chunks.groupBy(chunks.columns).agg(
        F.count("*").cast("int").alias("copies")
    )
    return materialize(
        deduplicated.withColumn("chain", F.concat_ws(" ", "doc_id", "text_sha256"))
    )


def _encode_by_scan(
    chunks: DataFrame, model: BroadcastModel[PieceModel], max_chunks: int, fan_in: int
) -> DataFrame:
    def compute_matrices(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for doc_key, chunk_index, *chunk_args in rows:
            yield doc_key, chunk_index, LatticeChunk(
                model.get(), *chunk_args
            ).transfer_matrix()

    def backtrace(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
        for *passthrough, window, start, stop, entry_state, exit_state in rows:
            yield *passthrough, LatticeChunk(
                model.get(), window, start, stop
            ).backtrace(entry_state, exit_state)

    doc_cols = ("doc_id", "text_sha256", "copies")
    chunk_cols = ("window", "start", "stop")
    matrices = map_rows(
        chunks.select("chain", "link", *chunk_cols),
        compute_matrices,
        "chain string, link bigint, matrix array<array<double>>",
    )
    states = materialize_lookup(compute_boundary_states(matrices, max_chunks, fan_in))
    with_states = chunks.join(states, ["chain", "link"]).select(
        *doc_cols, "link", *chunk_cols, "entry", "exit"
    )
    encoded_chunks = map_rows(
        with_states,
        backtrace,
        f"{_DOCUMENT_KEY_SCHEMA}, copies int, link bigint, ids array<int>",
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("link", "ids")))["ids"]
    )
    encoded_docs = (
        encoded_chunks.repartition(*doc_cols)
        .groupBy(*doc_cols)
        .agg(ordered_ids.alias("ids"))
    )
    round_trip = (F.sha2(decode_ids("ids", model), 256) == F.col("text_sha256")).alias(
        "round_trip"
    )
    with_duplicates = encoded_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("doc_id", "ids", round_trip)


def encode_documents(
    docs: DataFrame,
    model: BroadcastModel[PieceModel],
    chunk_chars: int = CHUNK_CHARS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Encode each row, returning `doc_id`, token `ids` and `round_trip` (whether the ids decode to the exact text).

    Null or empty text yields no ids, and text over `chunk_chars` bytes is encoded with the chunked scan. Rows with null
    or duplicate ids and fully duplicate rows each get their own output row. Other columns are ignored, and empty input
    yields an empty result.
    """
    texts = select_texts(docs)
    is_large = F.octet_length("text") > chunk_chars
    encoded = _encode_unchunked(texts.filter(~is_large), model)
    chunks = _split_into_chunks(texts.filter(is_large), model, chunk_chars)
    max_index = chunks.select(F.max("link")).first()[0]
    return (
        encoded
        if max_index is None
        else encoded.unionByName(_encode_by_scan(chunks, model, max_index + 1, fan_in))
    )


def decode_ids(ids: ColumnOrName, model: BroadcastModel[PieceModel]) -> Column:
    """Decode each array of ids to text, preserving nulls. Control ids are dropped, and invalid UTF-8 becomes U+FFFD.

    Decoding is the inverse of encoding, except for the model's normalization and U+2581, which decodes to a space.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, _DECODE_BATCH_ROWS)
            for start in range(0, len(id_lists) or 1, _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [
                model.get().decode(*flatten_list_column(batch)).cast(pa.binary())
                for batch in batches
            ]
        )

    return F.when(
        as_column(ids).isNotNull(), F.make_valid_utf8(decode(ids).cast("string"))
    )
