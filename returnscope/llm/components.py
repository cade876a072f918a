"""Connected components using the alternating large-star/small-star algorithm.

Both steps connect nodes to their minimum neighbour and never increase the edge count. Even long
chains converge in a few iterations. Each step is materialised, and joins on high-degree nodes
are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.corpus import store
from returnscope.operators.skew import join_lookup


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``edges`` has two node columns. Edges are undirected and may contain duplicates.
    """
    stars = _contract_to_stars(edges).toDF("node", "root")
    members = stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
    members = store(members.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = join_lookup(members, component_ids, "root").select("node", "component_id")
    labelled_nodes = nodes.join(labels, "node", "left")
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the minimum node in its component."""
    high = F.greatest(*raw_edges.columns).alias("high")
    low = F.least(*raw_edges.columns).alias("low")
    edges = store(raw_edges.select(high, low).where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's higher endpoint to the minimum neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined_df = join_lookup(edges, min_neighbours, "low")
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    src = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        join_lookup(edges, min_neighbours, "high")
        .select(src, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()
