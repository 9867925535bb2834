"""Helpers for normalizing document columns and joining operator results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize_lookup


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with the empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), coalesce_to_empty("text"))


def text_key() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(coalesce_to_empty("text")).alias("text_key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Select `row.*` to unpack them."""
    return F.struct("*").alias("row")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key()
    ).alias("name")
    key_lookup = materialize_lookup(
        doc_keys.select(F.struct("doc_id", "text_key").alias("name"))
    )
    return (
        docs.select(row_struct(), join_key)
        .join(key_lookup, "name", how)
        .select("row.*")
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have a match in `doc_keys` on `doc_id` and `text_key`."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `doc_keys` on `doc_id` and `text_key`."""
    return _join_on_document_key(docs, doc_keys, "left_anti")
