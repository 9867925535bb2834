"""Run each operator with its production settings on full tables from a directory of `<name>.parquet` exports."""

import zlib
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    divergence,
    exact_dedup,
    importance,
    jaccard_join,
    main_text,
    packing,
    sentence_pieces,
    token_store,
    warc,
)
from platewise.llm.batches import map_rows
from platewise.llm.tokenizing import resolve_tokenizer_path
from platewise.session import new_scratch_path, ensure_min_partitions

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good, and flag the sampled documents."""
    docs = ensure_min_partitions(table(spark, data_dir, "documents"))
    return importance.resample(docs, table(spark, data_dir, "labels")).drop("text_key")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and divergence from its language."""
    return divergence.evaluate_quality(table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        ensure_min_partitions(table(spark, data_dir, "pages")), archive_dir
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's placement and token id checksum."""
    pieces = packing.tokenize_and_split(
        ensure_min_partitions(table(spark, data_dir, "documents")),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _with_checksums(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
    return ((*fields, zlib.crc32(ids.astype("<u4"))) for *fields, ids in rows)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and return each one's location and checksum."""
    docs = table(spark, data_dir, "documents")
    store = token_store.write_tokens(
        docs, new_scratch_path(spark, "tokens"), resolve_tokenizer_path(STORE_TOKENIZER)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_rows(store.documents(), _with_checksums, schema)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece, and flag whether its ids decode to the original text."""
    model = sentence_pieces.load_model(spark, resolve_tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode_documents(
        ensure_min_partitions(table(spark, data_dir, "documents")), model
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(
        ensure_min_partitions(table(spark, data_dir, "pages"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return jaccard_join.find_near_duplicates(
        ensure_min_partitions(table(spark, data_dir, "documents"))
    )
