"""Exact similarity self-join within regions, recursively splitting those too large for one task.

A member row has ``region``, ``earlier`` and the set columns ``node``, ``copies``, ``size`` and
``shingles``. Regions overlap, so ``earlier`` lists the preceding regions that also contain the set.
To avoid duplicates, a pair is counted only in the first region containing both sets, which is the
one where their ``earlier`` lists are disjoint.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import (
    from_list_array,
    lengths_to_row_indices,
    run_start_mask,
    to_list_array,
)
from vouchercast.llm.metric_space import (
    NUM_PIVOTS,
    DISTANCE_TOLERANCE,
    MAX_SPLIT_PAIR_RATIO,
    SetCollection,
    label_components,
    build_adjacency_matrix,
    assign_voronoi_cells,
)
from vouchercast.llm.staging import join_summary, checkpoint_to_table
from vouchercast.runtime.frames import union_all
from vouchercast.runtime.session import get_parallelism

SET_COLUMNS = ("node", "copies", "size", "shingles")

# Sentinel IDs for the two bands that need no within-band comparisons.
_MET_BEFORE, _CORE = -2, -1


def members_of(sets: DataFrame, regions: Column, inherited: Column) -> DataFrame:
    """Explode each set into one row per region. ``regions`` must be ordered consistently."""
    with_regions = sets.select(
        *SET_COLUMNS, regions.alias("regions"), inherited.alias("inherited")
    )
    exploded = with_regions.select(
        "*", F.posexplode("regions").alias("place", "region")
    )
    earlier = F.concat("inherited", F.slice("regions", 1, F.col("place")))
    return exploded.select("region", earlier.alias("earlier"), *SET_COLUMNS)


@dataclass(frozen=True)
class RegionSimilarityJoin:
    """A Jaccard join with a similarity threshold and per-task limits on sets and shingle bytes."""

    percent: int = 75
    task_sets: int = 1024
    task_bytes: int = 8 << 20

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.task_sets < 2:
            raise ValueError(
                "percent must lie in (0, 100], and a task must hold two sets"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between two matching sets."""
        return 1 - self.percent / 100

    def links(self, members: DataFrame) -> DataFrame:
        """Summarize matches as (``node``, ``other``, ``links``) rows without listing every pair.

        The edges span the connected components of the similarity graph. Summing ``links`` for a
        node gives the total ``copies`` of the sets it matches.
        """
        assignments, core_edges = [], []
        while True:
            region_loads = members.groupBy("region").agg(
                F.count("*").alias("sets"), F.sum(self._load()).alias("load")
            )
            oversized = checkpoint_to_table(
                region_loads.where("load > 1"), "large-regions"
            )
            if not oversized.count():
                assignments.append(_single_task_assignments(members))
                break
            assignments.append(
                _single_task_assignments(members.join(oversized, "region", "anti"))
            )
            with_cells = checkpoint_to_table(
                self._place(members.join(oversized, "region")), "voronoi"
            )
            splittable = checkpoint_to_table(_find_useful_splits(with_cells), "splits")
            with_bands = self._bands(with_cells.join(splittable, "region", "anti"))
            assignments.append(self._tiles(with_bands))
            core_edges.append(
                _build_core_edges(with_bands.where(F.col("band") == _CORE))
            )
            if not splittable.count():
                break
            subregions = F.transform("cells", lambda cell: F.xxhash64("region", cell))
            members = members_of(
                with_cells.join(splittable, "region", "semi"),
                subregions,
                F.col("earlier"),
            )
        partitioned = union_all(assignments).repartition(
            get_parallelism(members.sparkSession), "task"
        )
        schema = "node long, other long, links long"
        edges = partitioned.sortWithinPartitions("task").mapInArrow(self._join, schema)
        return union_all([edges, *core_edges])

    def _load(self) -> Column:
        """Return the fraction of task capacity a set uses, capped so that any two sets fit."""
        byte_fraction = F.least(F.length("shingles") / self.task_bytes, F.lit(0.5))
        return F.greatest(byte_fraction, F.lit(1 / self.task_sets)).cast(
            "decimal(12, 9)"
        )

    def _place(self, members: DataFrame) -> DataFrame:
        """Sample pivots per region; add Voronoi ``cells`` and ``distance`` to the first pivot."""
        samples = (
            F.min_by("node", F.xxhash64("region", "node", F.lit(n)))
            for n in range(NUM_PIVOTS)
        )
        pivot_ids = members.groupBy("region").agg(
            F.array_distinct(F.array(*samples)).alias("nodes")
        )
        pivot_ids = pivot_ids.select(
            "region", F.posexplode("nodes").alias("draw", "node")
        )
        pivots = members.join(pivot_ids, ["region", "node"]).groupBy("region")
        pivot = F.struct("draw", "node", "size", "shingles")
        pivots = pivots.agg(F.sort_array(F.collect_list(pivot)).alias("pivots"))

        # Salt each region, and start each salted group with a header row containing the pivots.
        num_salts = F.ceil("load").cast("long")
        salted = members.withColumn(
            "part", F.xxhash64("region", F.xxhash64("node") % num_salts)
        )
        headers = join_summary(
            salted.select("region", "part").distinct(), pivots, "region"
        )
        combined = salted.unionByName(headers, allowMissingColumns=True)
        combined = combined.repartition(get_parallelism(members.sparkSession), "part")
        member_schema = members.drop("load").schema

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _iter_sorted_groups(batches, "part"):
                distances = self._distances(group[1:], group["pivots"][0].values)
                cell_mask = assign_voronoi_cells(distances, self.radius)
                cells = to_list_array(np.nonzero(cell_mask)[1], cell_mask.sum(axis=1))
                with_cells = (
                    group[1:].select(member_schema.names).append_column("cells", cells)
                )
                yield from with_cells.append_column(
                    "distance", pa.array(distances[:, 0])
                ).to_batches()

        schema = (
            f"{member_schema.toNullable().toDDL()}, cells array<long>, distance double"
        )
        return combined.sortWithinPartitions("part", "node").mapInArrow(
            assign_cells, schema
        )

    def _distances(
        self, members: pa.Table, sampled_pivots: pa.StructArray
    ) -> np.ndarray:
        """Compute member-to-pivot distances, skipping pivots within two radii of a selected one."""
        sets = SetCollection.read(members["shingles"], members["size"])
        pivots = SetCollection.read(
            sampled_pivots.field("shingles"), sampled_pivots.field("size")
        )
        pivot_ids = np.asarray(sampled_pivots.field("node"))
        columns = []
        is_eligible = np.ones(len(pivot_ids), bool)
        for index, pivot_id in enumerate(pivot_ids):
            if is_eligible[index]:
                pivot = pivots.take(np.array([index]))
                is_eligible &= (
                    pivots.distances(pivot, pivot_ids == pivot_id) > 2 * self.radius
                )
                columns.append(
                    sets.distances(pivot, np.asarray(members["node"]) == pivot_id)
                )
        return np.column_stack(columns)

    def _bands(self, with_cells: DataFrame) -> DataFrame:
        """Bucket unsplittable regions by distance to one pivot, in bands half a radius wide."""
        first_region = F.get("earlier", 0)
        modes = with_cells.groupBy("region").agg(
            F.mode(first_region, deterministic=True).alias("usual")
        )
        in_core = first_region.isNull() & (
            F.col("distance") <= self.radius / 2 - DISTANCE_TOLERANCE
        )
        distance_bucket = F.floor(
            F.col("distance") / (max(self.radius, 0.01) / 2 + DISTANCE_TOLERANCE)
        )
        band = F.when(F.array_contains("earlier", F.col("usual")), _MET_BEFORE).when(
            in_core, _CORE
        )
        return join_summary(with_cells, modes, "region").withColumn(
            "band", band.otherwise(distance_bucket)
        )

    def _tiles(self, with_bands: DataFrame) -> DataFrame:
        """Split bands into half-task tiles and create a task per tile pair that could match."""
        num_tiles = F.ceil(2 * F.sum(self._load())).cast("long").alias("tiles")
        tile_counts = (
            with_bands.groupBy("region", "band").agg(num_tiles).groupBy("region")
        )
        plans = tile_counts.agg(
            F.expr("map_from_entries(collect_list(struct(band, tiles))) AS plan")
        )
        band = F.col("band")
        other_band = F.col("facing")
        plan = F.col("plan")
        band_gap = F.abs(F.greatest(band, F.lit(0)) - F.greatest(other_band, F.lit(0)))
        in_window = (F.least(band, other_band) == _MET_BEFORE) | (band_gap <= 2)
        paired = (
            join_summary(with_bands, plans, "region")
            .withColumn("facing", F.explode(F.map_keys(plan)))
            .where(in_window & ((band != other_band) | (band >= 0)))
            .withColumn(
                "facing_tile", F.explode(F.sequence(F.lit(0), plan[other_band] - 1))
            )
        )
        tile = F.array(band, F.pmod(F.xxhash64("node"), plan[band]))
        other_tile = F.array(other_band, "facing_tile")
        task_id = F.xxhash64(
            "region", F.least(tile, other_tile), F.greatest(tile, other_tile)
        )
        side = F.when(tile < other_tile, -1).when(tile > other_tile, 1).otherwise(0)
        return paired.select(
            task_id.alias("task"), side.alias("side"), "earlier", *SET_COLUMNS
        )

    def _join(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _iter_sorted_groups(batches, "task"):
            nodes, copies, sides = (
                np.asarray(task[name]) for name in ("node", "copies", "side")
            )
            pair_mask = (sides[:, None] != sides) | (sides == 0)
            earlier, lengths = from_list_array(task["earlier"])
            row_indices = lengths_to_row_indices(lengths)
            for region in np.unique(earlier):
                region_rows = row_indices[earlier == region]
                pair_mask[np.ix_(region_rows, region_rows)] = False
            if pair_mask.any():
                sets = SetCollection.read(task["shingles"], task["size"])
                adjacency = build_adjacency_matrix(sets, self.percent) & pair_mask
                link_counts = np.einsum("ij,j->i", adjacency, copies)
                roots = nodes[label_components(adjacency)]
                edges = pa.record_batch(
                    {"node": nodes, "other": roots, "links": link_counts}
                )
                yield edges.filter(link_counts > 0)


def _single_task_assignments(members: DataFrame) -> DataFrame:
    return members.selectExpr("region AS task", "0 AS side", "earlier", *SET_COLUMNS)


def _find_useful_splits(with_cells: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells substantially reduces the number of pairs."""
    cells = with_cells.select("region", "sets", F.explode("cells").alias("cell"))
    cells = cells.groupBy("region", "sets", "cell").count()
    pair_ratio = F.sum(F.pow(F.col("count") / F.col("sets"), 2)).alias("share")
    return (
        cells.groupBy("region")
        .agg(pair_ratio)
        .where(F.col("share") <= MAX_SPLIT_PAIR_RATIO)
        .select("region")
    )


def _build_core_edges(core: DataFrame) -> DataFrame:
    """Connect sets within half a radius of a pivot; all pairs match by the triangle inequality."""
    totals = core.groupBy("region").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    return join_summary(core, totals, "region").selectExpr(
        "node", "other", "n - copies AS links"
    )


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by ``key``. The caller must bound group size."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = np.asarray(batch[key])
            starts = np.flatnonzero(run_start_mask(keys)).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])
