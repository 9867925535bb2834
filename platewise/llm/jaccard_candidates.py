"""Co-locate sets that share an LSH bucket, without enumerating pairs or creating unbounded groups.

A *node* is a distinct set of n-grams, and a *bucket* is a band hash. Nodes that share buckets get a common label, each
label is split into blocks of bounded size, and a node is replicated to every block in which it has a candidate. Labels
only affect the replication factor: for any labelling, two nodes that share a bucket are compared exactly once.

Two exact optimizations avoid quadratic work for the usual causes of bucket skew. A prefix filter separates documents
that only share a passage, and large groups of near duplicates are linked by their distance from a pivot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.minhash import SimilarityConfig
from platewise.llm.shuffles import LookupTable
from platewise.session import materialize

_ROUNDING = 1e-9


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Shuffle rows of `node`, `label` and `buckets` by bucket, and keep the nodes that share at least one.

    Returns each node with the minimum `label` in its buckets, its shared `buckets`, and their `sizes`.
    """
    members = nodes.select("node", "label", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("label").alias("lowest")
    )
    shared_buckets = LookupTable(
        bucket_stats.filter("size > 1"), ["bucket"], "size"
    ).join(members.drop("label"), "node", "inner")
    by_node = shared_buckets.groupBy("node").agg(
        F.min("lowest").alias("label"),
        F.collect_list(F.struct("bucket", "size")).alias("shared"),
    )
    return materialize(
        by_node.select(
            "node",
            "label",
            F.col("shared.bucket").alias("buckets"),
            F.col("shared.size").alias("sizes"),
        )
    )


def refine_skewed_buckets(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replace skewed buckets from `find_shared_buckets` with buckets keyed on their members' rarest n-grams.

    This is a prefix filter: under a global n-gram order, two sets that reach the threshold t share an n-gram in their
    prefixes of length n - ceil(t n) + 1, where n is each set's size (Chaudhuri et al., 2006). With the rarest first, a
    document that only quotes a common passage has only unique n-grams in its prefix, so it is pruned.
    """
    is_skewed = F.array_max("sizes") > config.crowded_bucket
    if nodes.filter(is_skewed).isEmpty():
        return nodes
    skewed_sets = sets.join(nodes.filter(is_skewed), "node", "left_semi")
    occurrences = skewed_sets.select(
        "node", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram")
    )
    shared_ngrams = LookupTable(
        occurrences.groupBy("ngram").count().filter("count > 1"), ["ngram"], "count"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "ngram")))[
        "ngram"
    ].alias("common")
    sorted_ngrams = (
        shared_ngrams.join(occurrences, "node", "inner")
        .groupBy("node", "n")
        .agg(rarest_first)
    )
    prefix_length = (
        F.size("common") - F.ceil(F.col("n") * config.threshold - _ROUNDING) + 1
    )
    prefixes = sorted_ngrams.filter(prefix_length > 0).select(
        "node", F.slice("common", 1, prefix_length.cast("int")).alias("buckets")
    )
    small_buckets = F.filter(
        "buckets", lambda _, i: F.get("sizes", i) <= config.crowded_bucket
    )
    refined = nodes.select("node", small_buckets.alias("buckets")).unionByName(
        materialize(prefixes)
    )
    return find_shared_buckets(refined.withColumn("label", F.col("node")))


def assign_blocks(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's `buckets`, `copies`, `block` and `core` (its label's pivot if close enough, otherwise null).

    A label that spans several blocks uses its most connected set P as the pivot. A set that lacks d of P's n-grams and
    has e others is in the core if d + t e <= (1 - t) |P| / 2. Two such sets have a similarity of at least
    (|P| - d - d') / (|P| + e + e') >= t, so a core is a clique and needs no further verification.
    """
    members = nodes.join(sets, "node")
    total_load = F.sum(F.greatest(F.size("ngrams"), F.lit(config.set_load())))
    label_stats = members.groupBy("label").agg(
        F.count("*").alias("members"),
        F.ceil(total_load / config.block_ngrams).alias("blocks"),
        F.max_by("node", F.struct("neighbours", "node")).alias("pivot"),
    )
    pivots = sets.select(
        F.col("node").alias("pivot"), F.col("ngrams").alias("pivot_ngrams")
    )
    large_labels = LookupTable(
        label_stats.filter("blocks > 1").join(pivots, "pivot"),
        ["label"],
        "members",
        8 * F.size("pivot_ngrams"),
    )

    threshold = config.threshold
    pivot_size = F.array_size("pivot_ngrams")
    intersection_size = F.array_size(F.array_intersect("ngrams", "pivot_ngrams"))
    distance = (
        pivot_size + threshold * F.size("ngrams") - (1 + threshold) * intersection_size
    )
    core = F.when(
        distance <= (1 - threshold) * pivot_size / 2 - _ROUNDING, F.col("pivot")
    )
    block = F.xxhash64(
        "label",
        F.col("core").isNull(),
        F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))),
    )
    with_core = large_labels.join(members, spread_by="node").withColumn("core", core)
    return materialize(
        with_core.select("node", "buckets", "copies", "core", block.alias("block"))
    )


def meetings(placed: DataFrame) -> DataFrame:
    """Return each node's `block` and `partners`, the blocks outside its own core with which it shares a bucket."""
    members = placed.select(
        "node", "block", "core", F.explode("buckets").alias("bucket")
    )
    core_groups = members.groupBy("bucket", "core").agg(
        F.count("*").alias("size"), F.collect_set("block").alias("blocks")
    )
    bucket_groups = F.collect_list(F.struct("core", "blocks")).over(
        Window.partitionBy("bucket")
    )
    candidate_groups = F.filter(
        "everyone",
        lambda group: F.coalesce(group["core"] != F.col("core"), F.lit(True)),
    )
    candidate_blocks = core_groups.withColumn("everyone", bucket_groups).select(
        "bucket",
        "core",
        "size",
        F.sort_array(F.flatten(candidate_groups["blocks"])).alias("partners"),
    )
    lookup = LookupTable(
        candidate_blocks.filter(F.size("partners") > 0),
        ["bucket", "core"],
        "size",
        8 * F.size("partners"),
    )
    partners = F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
    return lookup.join(members, "node", "inner").groupBy("node", "block").agg(partners)
