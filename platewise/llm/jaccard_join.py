"""Self-join a corpus on the Jaccard similarity of word n-grams, and cluster its near duplicates.

1. Compute the band hashes of each document's MinHash signature. Documents with equal n-gram sets become one node.
2. Shuffle on the band hashes to find the nodes that have a candidate. Only their texts are read again.
3. Group candidates into tiles of bounded size, and verify them on their full n-gram sets.
4. Compute the clusters as the connected components of the verified links.

There are no false positives. A true link is missed with probability at most 1 - `SimilarityConfig.recall`.
"""

from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.batches import build_list_column, map_batches, map_rows
from platewise.llm.components import connected_components
from platewise.llm.documents import (
    semi_join_documents,
    text_key,
    select_texts,
    row_struct,
    anti_join_documents,
)
from platewise.llm.jaccard_candidates import (
    assign_blocks,
    meetings,
    refine_skewed_buckets,
    find_shared_buckets,
)
from platewise.llm.jaccard_tiles import verify_tiles
from platewise.llm.minhash import SimilarityConfig, band_hashes, ngram_sets
from platewise.llm.shuffles import LookupTable
from platewise.llm.text_statistics import array_sum
from platewise.session import materialize

_NAME = ["doc_id", "text_key"]


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's document key, a 128-bit `set_key` of its n-gram set, and its band hashes as `buckets`."""
    num_bands, rows_per_band = config.banding()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            sets = ngram_sets(batch["text"], config.ngram_words)
            hashes = band_hashes(sets, num_bands, rows_per_band, config.seed)
            buckets = build_list_column(
                hashes.ravel(), num_bands * np.arange(len(sets) + 1)
            )
            yield batch["doc_id"], batch["text_key"], list(
                map(xxhash.xxh3_128_digest, sets)
            ), buckets

    return map_batches(
        texts,
        hash_batches,
        "doc_id bigint, text_key bigint, set_key binary, buckets array<bigint>",
    )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one row per `set_key`, with a `node` id, its `copies`, its `buckets` and its smallest document key."""
    first_doc = F.min(F.struct(*_NAME, "buckets")).alias("first")
    grouped = signatures.groupBy("set_key").agg(F.count("*").alias("copies"), first_doc)
    return materialize(
        grouped.select(
            "set_key",
            "copies",
            "first.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def _build_candidate_sets(
    texts: DataFrame, distinct_signatures: DataFrame, nodes: DataFrame, ngram_words: int
) -> DataFrame:
    """Return each candidate node's `copies`, `neighbours` (the sum of its bucket sizes) and full `ngrams` set."""

    def compute_ngram_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            yield batch["node"], batch["copies"], batch["neighbours"], ngram_sets(
                batch["text"], ngram_words
            )

    candidates = nodes.select("node", array_sum("sizes").alias("neighbours"))
    candidate_keys = LookupTable(
        distinct_signatures.select("node", "copies", *_NAME).join(candidates, "node"),
        _NAME,
        "copies",
    )
    candidate_texts = candidate_keys.join(texts, "doc_id", "inner").dropDuplicates(
        ["node"]
    )
    schema = "node bigint, copies bigint, neighbours bigint, ngrams array<bigint>"
    return materialize(map_batches(candidate_texts, compute_ngram_sets, schema))


def _compute_links(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `links`, `partner`) rows. A node's links sum to its degree; partner edges connect its cluster."""
    block_assignments = assign_blocks(
        find_shared_buckets(refine_skewed_buckets(nodes, sets, config)), sets, config
    )
    replicated = (
        meetings(block_assignments)
        .join(sets, "node")
        .withColumn("other", F.explode("partners"))
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    tiles = replicated.select(
        *tile_key, "block", "node", "copies", "ngrams"
    ).repartition("low", "high")
    verified_links = map_rows(
        tiles.sortWithinPartitions("low", "high"),
        partial(verify_tiles, threshold=config.threshold),
        "node bigint, links bigint, partner bigint",
    )
    core_nodes = block_assignments.dropna(subset="core")
    core_sizes = LookupTable(
        core_nodes.groupBy("core").agg(F.sum("copies").alias("total")),
        ["core"],
        "total",
    )
    core_links = core_sizes.join(core_nodes, "node").select(
        "node", F.col("total") - F.col("copies"), "core"
    )
    return materialize(verified_links.union(core_links))


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_texts(docs).select("*", text_key())
    signatures = materialize(_compute_signatures(texts, config))
    distinct_signatures = _deduplicate_signatures(signatures)
    nodes = find_shared_buckets(distinct_signatures.withColumn("label", F.col("node")))
    links = _compute_links(
        nodes,
        _build_candidate_sets(texts, distinct_signatures, nodes, config.ngram_words),
        config,
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = degrees.join(
        connected_components(links.select("node", "partner")), "node", "left"
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    matched = distinct_signatures.join(linked_nodes, "node", "left").select(
        "set_key", "copies", *_NAME, n_links, F.coalesce("root", "node").alias("root")
    )
    matched = materialize(matched.filter("n_links > 0"))
    clusters = matched.groupBy("root").agg(
        F.min(F.struct(*_NAME)).alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_set = (
        LookupTable(clusters, ["root"], "class_size")
        .join(matched, "set_key")
        .drop("root", *_NAME)
    )
    clustered_docs = LookupTable(clusters_by_set, ["set_key"], "copies").join(
        signatures.drop("buckets"), "doc_id"
    )
    representative = F.coalesce("first", F.struct(*_NAME))
    return clustered_docs.select(
        *_NAME,
        representative["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative == F.struct(*_NAME)).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `class_id`, `class_size`, `n_links` and `kept` flag.

    `n_links` counts the other rows whose similarity to the row reaches the threshold, including exact duplicates.
    `class_id` is the cluster's smallest `doc_id`, nulls first, and that document is kept. Texts shorter than one n-gram
    match only texts with the same words, so null, empty and blank texts form one cluster. Duplicate rows link to each
    other and share a `kept` value; ties between different texts with the same id are broken by hash. Long texts are
    not truncated, other columns are ignored, and empty input returns an empty result.
    """
    return _cluster_documents(docs, config).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per `find_near_duplicates` cluster: the kept row, or any one copy if it is duplicated."""
    cluster_members = materialize(
        _cluster_documents(docs, config).filter("class_size > 1")
    )
    key_counts = cluster_members.groupBy(*_NAME, "kept").count()
    unique_docs = anti_join_documents(docs, key_counts.filter("NOT kept OR count > 1"))
    duplicate_keys = key_counts.filter("kept AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        semi_join_documents(docs, duplicate_keys)
        .select(row_struct(), "doc_id", text_key())
        .dropDuplicates(_NAME)
    )
    return unique_docs.union(deduplicated.select("row.*"))
