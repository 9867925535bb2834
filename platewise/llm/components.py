"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.shuffles import LookupTable
from platewise.session import materialize
from platewise.sources import files


def _find_inner_nodes(edges: DataFrame) -> LookupTable:
    """Return nodes with degree > 1 and a smaller neighbour as `root`, with their minimum neighbour as `lowest`."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )
    neighbour_stats = symmetric_edges.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("degree")
    )
    return LookupTable(
        neighbour_stats.filter("degree > 1 AND lowest < root"), ["root"], "degree"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    neighbour_stats = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    joined = LookupTable(neighbour_stats.filter("degree > 1"), ["node"], "degree").join(
        edges, spread_by="root"
    )
    source_node = F.when(F.col("root") > F.col("lowest"), F.col("root")).otherwise(
        F.col("node")
    )
    return joined.select(
        source_node.alias("node"), F.coalesce("lowest", "root").alias("root")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in an edge list of numeric ids to `root`, the minimum id in its component.

    Roots have no row of their own. The edge count never grows, and the number of iterations is logarithmic in the
    component size.
    """
    spark = pairs.sparkSession
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    with files.temporary_folder(spark, "components") as temp_dir:
        paths = (f"{temp_dir}/{step}" for step in count())

        # A checkpoint would retain the optimizer's size estimate, whose digit count multiplies with every iteration.
        def write_and_reload(edges: DataFrame) -> DataFrame:
            edges.distinct().write.parquet(path := next(paths))
            return spark.read.schema(edges.schema).parquet(path)

        edges = write_and_reload(oriented_edges.filter("node > root"))
        while (inner_nodes := _find_inner_nodes(edges)).size:
            large_star = inner_nodes.join(edges, spread_by="node").select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
            edges = write_and_reload(_small_star(large_star))
        return materialize(edges)
