"""Store a tokenized corpus as Parquet, with random access by document or token range.

The `tokens` folder holds one file per *shard*, a range of documents in ascending `doc_id` order. Each row has the
document's token ids in a list column and its position within the shard in scalar columns. The scalar columns are
sorted, so readers can skip data using row group statistics and page indexes. The `manifest` folder records each
shard's offset in the global token stream. It is written last and marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.batches import build_list_column, map_batches
from platewise.llm.documents import text_key, select_texts
from platewise.llm.tokenizing import load_tokenizer
from platewise.session import broadcast_if_small

_TOKEN_SCHEMA = "doc_id bigint, shard_offset bigint, n_tokens bigint, ids array<int>"
_MANIFEST_SCHEMA = "shard int, documents bigint, shard_tokens bigint, longest bigint, shard_start bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Readers decode at least one page at a time, and writers buffer one row group."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 2**23
    page_bytes: int = 2**18
    page_rows: int = 512
    compression: str = "zstd"

    def options(self) -> dict[str, Any]:
        """Return the Parquet writer options. Writer v2 delta-encodes all integers that are not dictionary-encoded."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 2**22,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written by `write_tokens`."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the raw rows of all shards."""
        return self.spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").parquet(
            f"{self.folder}/tokens"
        )

    def manifest(self) -> DataFrame:
        """Read each shard's document count, token count, maximum document length and global token offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def _located(self, shards_df: DataFrame) -> DataFrame:
        manifest_df = self.manifest()
        start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
        return shards_df.join(
            broadcast_if_small(manifest_df, manifest_df.count()), "shard"
        ).select("doc_id", start, "n_tokens", "ids")

    def documents(self) -> DataFrame:
        """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

        Filtering on `doc_id` skips unrelated pages, and no token data is read unless `ids` is selected.
        """
        return self._located(self.shards())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents` that overlap the global token range `[start, stop)`, sliced to that range."""
        shard = F.col("shard")
        offset = F.col("shard_offset")
        shard_start = F.col("shard_start")
        overlapping_df = self.manifest().filter(
            (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
        )
        first, last = overlapping_df.select(
            F.min(F.struct("*")), F.max(F.struct("*"))
        ).first()
        if first is None:
            return self.documents().limit(0)
        candidates_df = self.shards().filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (offset > start - first.shard_start - first.longest)
            )
            & ((shard < last.shard) | (offset < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return (
            self._located(candidates_df)
            .filter(length > 0)
            .withColumns({"start": slice_start, "n_tokens": length, "ids": ids})
        )


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize every row, append `end_id`, and write a token store to `folder`, which must not already contain one.

    Null or empty text is stored as just `end_id`, and long text is never split across rows. Rows are sorted by
    `doc_id` (nulls first), then by text hash, and are not deduplicated. Other columns are ignored, and empty input
    produces an empty store. The texts are shuffled once and tokenized during the write.
    """
    tokenizer = load_tokenizer(docs_df.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Any, ...]]:
        shard_offset = 0
        for batch in batches:
            ids, offsets = tokenizer.get().encode(batch["text"], end_id)
            yield batch["doc_id"], shard_offset + offsets[:-1], np.diff(
                offsets
            ), build_list_column(ids, offsets)
            shard_offset += len(ids)

    sort_keys = ("doc_id", "text_key")
    sorted_df = (
        select_texts(docs_df)
        .select("*", text_key())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens_df = map_batches(sorted_df, tokenize_partition, _TOKEN_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    tokens_df.write.options(**layout.options()).parquet(f"{folder}/tokens")

    store = TokenStore(docs_df.sparkSession, folder)
    shard_stats_df = (
        store.shards()
        .groupBy("shard")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("shard_tokens"),
            F.max("n_tokens").alias("longest"),
        )
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_stats_df.withColumn("shard_start", shard_start).write.parquet(
        f"{folder}/manifest"
    )
    return store
