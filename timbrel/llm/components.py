"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from timbrel.llm.corpus import aggregate_with_own_shuffle, settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two id columns. Each step uses a min with map-side partial aggregation and a join
    that adaptive query execution (AQE) can split on skew, so the neighbours of a high-degree node
    are never collected in one task. The number of steps grows with the logarithm of the component
    size, and no step increases the edge count.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = settle(
        edges.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = settle(_small_star(settle(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return aggregate_with_own_shuffle(edges, ["node"], F.min("root")).toDF(
        key_col, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_edges = _min_neighbours(edges, "node")
    other_edges = edges.join(min_edges, "node").filter(col("root") != col("lowest"))
    return (
        min_edges.union(other_edges.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("larger"))
    endpoints = endpoints.union(edges.select("root", lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (F.max("larger") & (count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").isEmpty()
