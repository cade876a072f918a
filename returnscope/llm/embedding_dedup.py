"""Near-duplicate embedding detection using E8 lattice LSH and cosine similarity verification.

Two vectors are a candidate pair if they share a cell or one probes the other's cell. Two steps
avoid quadratic cost on large duplicate groups. Identical vectors are deduplicated into one node.
Nodes within half the threshold angle of a common centroid form a clique: by the triangle
inequality they are all linked, so those links are counted without being materialised.
Neighbouring cliques are compared in tiles, so no task receives all the members of a large clique.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.buckets import join_bucket_members
from returnscope.llm.components import label_components
from returnscope.llm.corpus import store
from returnscope.llm.e8 import LatticeHasher
from returnscope.operators.skew import join_lookup

VECTOR_ID = "vec_id"
VECTOR = "embedding"

# Minimum number of nodes in a cell for it to be checked for cliques.
_DENSE_CELL_THRESHOLD = 8
# Tolerance well above the floating-point error of a computed angle.
_ANGLE_MARGIN = 1e-6
_TILE_NODES = 256
# The join key and struct column name for each side of a candidate clique pair.
_SIDES = (("low", "one"), ("high", "other"))


def group_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``component_id`` is
    the minimum id in the connected component, and ``kept`` flags that vector. Null, empty and
    zero vectors and those with a null or non-finite element have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1")
    rows = _with_digest(embeddings)
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    deduplicated = by_digest.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min(VECTOR_ID).alias("first_id"),
    )
    nodes = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))
    hasher = LatticeHasher.plan(nodes.count(), min_cosine, recall, seed=seed)
    cells = store(_cells(nodes, hasher))
    members = store(
        _with_cliques(nodes, cells, math.acos(min_cosine) / 2 - _ANGLE_MARGIN)
    )
    links = store(_links_between_cliques(members, cells, min_cosine))

    edges = links.select("one.node", "other.node").union(
        members.select("node", "clique")
    )
    labelled = label_components(nodes.drop("vector"), edges.toDF("one", "other"))
    node_stats = labelled.join(_count_links(members, links), "node")
    node_stats = store(
        node_stats.where("n_links > 0").select("digest", "n_links", "component_id")
    )
    component_id = F.coalesce("component_id", VECTOR_ID)
    return join_lookup(rows.drop("vector"), node_stats, "digest").select(
        VECTOR_ID,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(VECTOR_ID)).alias("kept"),
    )


def cosine(one: Column, other: Column) -> Column:
    """Return cosine similarity as a double, or null for a zero vector or mismatched dimensions."""
    return F.try_divide(
        _dot(one, other), F.sqrt(_dot(one, one)) * F.sqrt(_dot(other, other))
    )


def _dot(one: Column, other: Column) -> Column:
    products = F.zip_with(one, other, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _angle(one: Column, other: Column) -> Column:
    return F.acos(F.least(F.coalesce(cosine(one, other), F.lit(0.0)), F.lit(1.0)))


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Return ids and vectors, with a 128-bit ``digest`` where the norm is finite and non-zero."""
    vector = F.col(VECTOR)
    # A null element makes the norm null, and Spark orders NaN above infinity.
    has_valid_norm = F.abs(F.log(_dot(vector, vector))) < math.inf
    hashes = (
        F.xxhash64(F.lit(field), vector).alias(field) for field in ("high", "low")
    )
    digest = F.when(has_valid_norm, F.struct(*hashes))
    return embeddings.select(VECTOR_ID, vector.alias("vector"), digest.alias("digest"))


def _cells(nodes: DataFrame, hasher: LatticeHasher) -> DataFrame:
    """Return a row per ``node`` and LSH ``bucket``, with ``is_home`` false for probed buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                group = batch.filter(dimensions == dimension)
                vectors = (
                    group["vector"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, dimension)
                    .astype(float)
                )
                keys = hasher.cells(
                    vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                )
                yield pa.record_batch(
                    {
                        "node": np.repeat(group["node"].to_numpy(), keys[0].size),
                        "bucket": keys.ravel(),
                        "is_home": np.arange(keys.size) % keys.shape[2] == 0,
                    }
                )

    vectors = nodes.select("node", "vector")
    return vectors.mapInArrow(assign_buckets, "node long, bucket long, is_home boolean")


def _with_cliques(nodes: DataFrame, cells: DataFrame, max_angle: float) -> DataFrame:
    """Assign each node a ``clique`` id and its ``angle`` to the clique's centroid.

    Nodes in dense cells are clustered by the minimum hash in those cells. Nodes within
    ``max_angle`` of their cluster's centroid form a clique, and the rest are singleton cliques.
    The clique id is the id of a representative node, whose row holds the centroid in ``centre``.
    """
    home = cells.where("is_home")
    dense = store(
        home.groupBy("bucket").count().where(F.col("count") >= _DENSE_CELL_THRESHOLD)
    )
    dense_nodes = join_lookup(home, dense, "bucket", how="inner")
    dense_nodes = store(
        dense_nodes.join(nodes, "node").select("node", "bucket", "digest")
    )
    min_hashes = dense_nodes.groupBy("bucket").agg(F.min("digest.high").alias("flock"))
    by_node = join_lookup(dense_nodes, min_hashes, "bucket").groupBy("node")
    clustered = store(by_node.agg(F.min("flock").alias("flock")).join(nodes, "node"))

    coordinates = clustered.select(
        "flock", F.posexplode("vector").alias("axis", "value")
    )
    means = coordinates.groupBy("flock", "axis").agg(F.avg("value").alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    centroids = store(means.groupBy("flock").agg(centroid.alias("centre")))
    angle = _angle(F.col("vector"), F.col("centre")).alias("angle")
    inliers = join_lookup(clustered, centroids, "flock").select(
        "node", "flock", "centre", angle
    )
    inliers = store(inliers.where(F.col("angle") <= max_angle))
    clique_ids = inliers.groupBy("flock").agg(F.min("node").alias("clique"))

    return nodes.join(join_lookup(inliers, clique_ids, "flock"), "node", "left").select(
        "node",
        "vector",
        "copies",
        F.coalesce("clique", "node").alias("clique"),
        F.when(F.col("clique") == F.col("node"), F.col("centre")).alias("centre"),
        F.coalesce("angle", F.lit(0.0)).alias("angle"),
    )


def _links_between_cliques(
    members: DataFrame, cells: DataFrame, min_cosine: float
) -> DataFrame:
    """Return verified links as ``one`` and ``other`` structs of ``node`` and ``copies``."""
    probes = cells.join(members.select("node", "clique"), "node").groupBy(
        "bucket", "clique"
    )
    probes = store(probes.agg(F.max("is_home").alias("is_home")))
    bucket_members = probes.where("is_home").select(
        "bucket", F.col("clique").alias("member")
    )
    joined = join_bucket_members(probes.drop("is_home"), bucket_members)
    joined = joined.select("clique", F.explode("members").alias("member")).where(
        "clique != member"
    )
    keys = F.least("clique", "member").alias("low"), F.greatest(
        "clique", "member"
    ).alias("high")
    candidates = store(joined.select(*keys).distinct())

    # Prune clique pairs whose centroids are too far apart before comparing their members.
    tiles = F.ceil(F.count("*") / _TILE_NODES).alias("tiles")
    extents = store(
        members.groupBy("clique").agg(F.max("angle").alias("radius"), tiles)
    )
    centroids = members.where("node = clique").selectExpr(
        "clique", "nvl(centre, vector) AS centre"
    )
    bounds = centroids.join(extents, "clique").select("clique", F.struct("*"))
    for key, side in _SIDES:
        candidates = candidates.join(bounds.toDF(key, side), key)
    max_angle = (
        math.acos(min_cosine)
        + F.col("one.radius")
        + F.col("other.radius")
        + _ANGLE_MARGIN
    )
    is_in_range = _angle(F.col("one.centre"), F.col("other.centre")) <= max_angle
    tile_counts = (F.col(f"{side}.tiles").alias(f"{key}_tiles") for key, side in _SIDES)
    clique_pairs = store(
        candidates.where(is_in_range).select("low", "high", *tile_counts)
    )

    pairs = _expand_clique_pairs(clique_pairs, members, extents)
    verified = pairs.where(
        cosine(F.col("one.vector"), F.col("other.vector")) >= min_cosine
    )
    sides = (
        F.struct(f"{side}.node", f"{side}.copies").alias(side)
        for side in ("one", "other")
    )
    return verified.select(*sides)


def _expand_clique_pairs(
    pairs: DataFrame, members: DataFrame, extents: DataFrame
) -> DataFrame:
    """Expand clique pairs to member pairs (``one``, ``other``), joining by tile to limit skew."""
    large_cliques = extents.where("tiles > 1").select("clique", "tiles")
    tile = F.pmod(F.xxhash64("node"), F.coalesce("tiles", F.lit(1)))
    member = F.struct("node", "vector", "copies")
    tiled = join_lookup(members, large_cliques, "clique").select("clique", tile, member)
    for key, side in _SIDES:
        tile_ids = F.explode(F.sequence(F.lit(0), F.col(f"{key}_tiles") - 1))
        pairs = pairs.withColumn("tile", tile_ids)
        pairs = pairs.join(tiled.toDF(key, "tile", side), [key, "tile"]).drop("tile")
    return pairs


def _count_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Count, for each node, the other rows in its clique plus the rows of its linked nodes."""
    counts = members.groupBy("clique").agg((F.sum("copies") - 1).alias("others"))
    intra_clique = join_lookup(
        members.select("node", "clique"), counts.where("others > 0"), "clique"
    )
    return (
        intra_clique.select("node", "others")
        .union(links.select("one.node", "other.copies"))
        .union(links.select("other.node", "one.copies"))
        .groupBy("node")
        .agg(F.sum("others").alias("n_links"))
    )
