"""Distributed k-nearest-neighbour join of new order lines to history; both sides may be large.

The history is partitioned into regions of feature space, and regions too large for one task are
split into several cells. Each query row is first shuffled to a nearby cell, which yields candidate
neighbours and a search radius. It then probes only the other cells within that radius, usually
none. Candidates are shuffled and ranked only for queries that probe multiple cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import predicted_class
from returnscope.functions.points import coordinates
from returnscope.operators.frames import top_n_per_group, create_local_df, with_place
from returnscope.operators.matrix import Matrix
from returnscope.operators.regions import (
    DISTANCE_DECIMALS,
    Region,
    build_region_tree,
    find_nearest_rows,
)
from returnscope.operators.skew import broadcast_limit
from returnscope.schema import LABEL, PREDICTION, PROBABILITY
from returnscope.sources.scratch import checkpoint

CELL_ROWS_SETTING = "spark.returnscope.neighbourCellRows"

_DEFAULT_CELL_ROWS = 20_000
# Caps the size of the sample used to build the region tree.
_MAX_REGIONS = 65_536
_SAMPLES_PER_REGION = 32
_BYTES_PER_CELL = 64
_QUERY_SCHEMA = "id string, point array<double>, exact int, cell int"
_NEIGHBOUR_SCHEMA = (
    "place int, neighbour_id string, neighbour_returned int, distance double"
)
_RESULT_COLUMNS = ("id", "place", "neighbour_id", "neighbour_returned", "distance")


def find_nearest_neighbours(
    history: Matrix, query_df: DataFrame, neighbours: int = 5, recall: float = 1.0
) -> DataFrame:
    """Return the nearest history rows for each query row, with their rank in ``place``.

    ``query_df`` must have unique ids and be transformed by the history's encoder. Distance is
    Euclidean over all matrix columns, with ties broken by lowest id. ``recall`` is the fraction
    of a row's neighbours, nearest first, that must be exact; a hash of its id determines whether
    that count is rounded up or down. Each row's result is independent of the other query rows.
    """
    cell_index = _CellIndex.of(history, neighbours)
    if cell_index is None:
        return create_local_df(
            query_df.sparkSession, [], f"id string, {_NEIGHBOUR_SCHEMA}"
        )
    num_exact = F.floor(
        recall * neighbours + F.pmod(F.hash("id"), F.lit(2**16)) / 2**16
    ).cast("int")
    points_df = query_df.select("id", history.encoder.point(), num_exact).toDF(
        "id", "point", "exact"
    )
    first_pass_df = checkpoint(
        cell_index.search(checkpoint(cell_index.first_visits(points_df)))
    )
    pending_df = first_pass_df.where("goes_on")
    candidates_df = pending_df.unionByName(
        cell_index.search(checkpoint(cell_index.further_visits(pending_df)))
    )
    ranked_df = with_place(
        candidates_df, rounded_distance(), "neighbour_id", within=["id"]
    )
    nearest_df = ranked_df.where(F.col("place") <= neighbours)
    return (
        first_pass_df.where("NOT goes_on")
        .unionByName(nearest_df)
        .select(*_RESULT_COLUMNS)
    )


def rounded_distance() -> Column:
    """Round ``distance`` for ranking so that floating-point error does not break ties."""
    return F.rint(F.col("distance") * 10**DISTANCE_DECIMALS) / 10**DISTANCE_DECIMALS


def predict_knn(history: Matrix, query_df: DataFrame, neighbours: int = 5) -> DataFrame:
    """Predict from the mean label of each row's exact neighbours; null if the history is empty."""
    if history.rows.isEmpty():
        neighbours_df = query_df.selectExpr(
            "id", "int(NULL) neighbour_returned", "double(NULL) distance"
        )
    else:
        neighbours_df = find_nearest_neighbours(history, query_df, neighbours)
    return neighbours_df.groupBy("id").agg(
        F.avg("neighbour_returned").alias(PROBABILITY),
        predicted_class(F.avg("neighbour_returned")).alias(PREDICTION),
        F.max("distance").alias("farthest_distance"),
    )


@dataclass(frozen=True)
class _CellIndex:
    """History rows indexed by ``cell``. The cell ids of region r start at ``first_cells[r]``."""

    rows: DataFrame
    root: Region
    first_cells: np.ndarray
    cell_rows: int
    neighbours: int

    @classmethod
    def of(cls, history: Matrix, neighbours: int) -> Self | None:
        spark = history.rows.sparkSession
        total_rows = history.rows.count()
        if total_rows == 0:
            return None
        cell_rows = int(spark.conf.get(CELL_ROWS_SETTING, str(_DEFAULT_CELL_ROWS)))
        region_rows = min(total_rows, max(cell_rows, total_rows / _MAX_REGIONS))
        samples_per_region = max(_SAMPLES_PER_REGION, 2 * neighbours)
        points_df = history.rows.select(
            "id", LABEL, history.encoder.point().alias("point")
        )
        # Sample by id hash so that the result does not depend on partitioning.
        is_sampled = (
            F.abs(F.xxhash64("id") / 2.0**63) <= samples_per_region / region_rows
        )
        sample = points_df.where(is_sampled).distinct().toArrow().sort_by("id")
        sample = sample if len(sample) else points_df.limit(1).toArrow()
        num_slots = len(history.encoder.slot_columns)
        root = build_region_tree(
            coordinates(sample["point"]), num_slots, samples_per_region, neighbours
        )

        @F.arrow_udf("int")
        def assign_region(points: pa.Array) -> pa.Array:
            return pa.array(root.assign(coordinates(points)))

        # Among rows with identical points, only the lowest ids can be selected. Pruning the rest
        # keeps the search cheap even if a third of the history has identical features. The hash
        # only speeds up the sort.
        candidates_df = top_n_per_group(
            points_df, [F.xxhash64("point"), "point"], ["id"], neighbours
        )
        assigned_df = checkpoint(
            candidates_df.withColumn("region", assign_region("point"))
        )
        axes = [F.col("point")[axis] for axis in range(len(root.low))]
        id_hash = F.crc32("id")
        bounds = (F.array([agg_fn(axis) for axis in axes]) for agg_fn in (F.min, F.max))
        region_stats = sorted(
            assigned_df.groupBy("region")
            .agg(F.count("*"), F.min(id_hash), *bounds)
            .collect()
        )
        region_ids, sizes, min_hashes, lows, highs = zip(*region_stats, strict=True)
        root.resize(dict(zip(region_ids, zip(lows, highs, strict=True), strict=True)))

        # Offset by the region's minimum hash so that its first cell is never empty.
        cell_counts = [math.ceil(size / (2 * cell_rows)) for size in sizes]
        first_cells = np.cumsum([0, *cell_counts])
        layout_rows = zip(region_ids, cell_counts, min_hashes, first_cells.tolist())
        layout_df = create_local_df(
            spark, layout_rows, "region int, parts int, least_lot long, first int"
        )
        cell = (F.col("first") + (id_hash - F.col("least_lot")) % F.col("parts")).cast(
            "int"
        )
        indexed_df = assigned_df.join(F.broadcast(layout_df), "region").withColumn(
            "cell", cell
        )
        return cls(
            indexed_df.drop(*layout_df.columns),
            root,
            first_cells,
            cell_rows,
            neighbours,
        )

    def first_visits(self, points_df: DataFrame) -> DataFrame:
        """Route each query point to a nearby cell with an unbounded search radius."""
        root, first_cells = self.root, self.first_cells

        @F.arrow_udf("int")
        def find_nearby_cell(points: pa.Array) -> pa.Array:
            return pa.array(
                first_cells[root.assign(coordinates(points), nearest=True)], pa.int32()
            )

        return points_df.withColumns(
            {"cell": find_nearby_cell("point"), "radius": F.lit(math.inf)}
        )

    def further_visits(self, first_pass_df: DataFrame) -> DataFrame:
        """Route each query point to the remaining cells within its ``radius``."""
        root, first_cells = self.root, self.first_cells

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probed_cells = batch["cell"].to_numpy()
                radii = batch["radius"].to_numpy()
                points = coordinates(batch["point"])
                field_index = batch.schema.get_field_index("cell")
                for region, indices in root.within(
                    points, radii, np.arange(len(batch))
                ):
                    for cell in range(*first_cells[region : region + 2]):
                        probes = batch.take(indices[probed_cells[indices] != cell])
                        cells = pa.array(np.full(len(probes), cell, np.int32))
                        yield probes.set_column(field_index, "cell", cells)

        query_df = first_pass_df.where("place = 1").select(
            "id", "point", "exact", "cell", "radius"
        )
        return query_df.mapInArrow(route_queries, f"{_QUERY_SCHEMA}, radius double")

    def search(self, probes_df: DataFrame) -> DataFrame:
        """Find each query's nearest history rows within the probed cell.

        The output ``radius`` is the search distance needed to guarantee the ``exact`` nearest
        neighbours, and ``goes_on`` indicates whether any other cell lies within it.
        """
        root = self.root
        first_cells = self.first_cells
        neighbours = self.neighbours

        def overlaps_other_cells(
            points: np.ndarray, radii: np.ndarray, cells: np.ndarray
        ) -> np.ndarray:
            overlaps = np.zeros(len(points), bool)
            for region, indices in root.within(points, radii, np.arange(len(points))):
                start, end = first_cells[region : region + 2]
                overlaps[indices] |= (cells[indices] != start) | (end - start > 1)
            return overlaps

        def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("id")
            points = coordinates(queries["point"])
            indices, distances = find_nearest_rows(
                coordinates(candidates["point"]),
                points,
                queries["radius"].to_numpy(),
                root.slots,
                neighbours,
            )
            radius_by_rank = np.insert(distances, 0, -np.inf, axis=1)
            radii = radius_by_rank[np.arange(len(queries)), queries["exact"].to_numpy()]
            radii[np.isinf(distances[:, -1])] = np.inf
            needs_more_probes = overlaps_other_cells(
                points, radii, queries["cell"].to_numpy()
            )
            query_indices, ranks = np.nonzero(np.isfinite(distances))
            matches = candidates.take(indices[query_indices, ranks])
            return (
                queries.select(["id", "point", "exact", "cell"])
                .take(query_indices)
                .append_column("radius", pa.array(radii[query_indices]))
                .append_column("goes_on", pa.array(needs_more_probes[query_indices]))
                .append_column("place", pa.array(ranks + 1, pa.int32()))
                .append_column("neighbour_id", matches["id"])
                .append_column("neighbour_returned", matches[LABEL])
                .append_column("distance", pa.array(distances[query_indices, ranks]))
            )

        # Salt hot cells: replicate their history rows and spread the queries across the replicas.
        num_salts = F.ceil(F.count("*") / self.cell_rows).cast("int").alias("shares")
        salt_counts_df = probes_df.groupBy("cell").agg(num_salts)
        if self.first_cells[-1] * _BYTES_PER_CELL <= broadcast_limit(
            probes_df.sparkSession
        ):
            salt_counts_df = F.broadcast(salt_counts_df)
        salted_probes_df = probes_df.join(salt_counts_df, "cell").withColumn(
            "share", F.expr("pmod(hash(id), shares)")
        )
        salted_history_df = self.rows.join(salt_counts_df, "cell").withColumn(
            "share", F.expr("explode(sequence(0, shares - 1))")
        )
        return (
            salted_probes_df.drop("shares")
            .groupBy("cell", "share")
            .cogroup(salted_history_df.drop("shares").groupBy("cell", "share"))
            .applyInArrow(
                search_cell,
                f"{_QUERY_SCHEMA}, radius double, goes_on boolean, {_NEIGHBOUR_SCHEMA}",
            )
        )
