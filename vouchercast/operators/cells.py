"""Distributed k-nearest-neighbour search over spatial cells of bounded size.

1. The space is partitioned into cells from samples, and each point is shuffled to its home cell.
2. A few nearby points give each point an upper bound on the distance to its k-th neighbour.
3. The point visits (queries) every cell within that radius, encoded in about a byte per feature.
4. A point sent with a lossy encoding is sent again, losslessly, to the few cells where the
   quantisation error left the result ambiguous.

The encoding therefore reduces shuffle size without changing results. Only a :class:`VisitPlan`
makes the search approximate.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.functions.values import hash_uniform
from vouchercast.operators.codes import (
    CODE_TYPE,
    WIDE_FEATURES,
    decode,
    encode,
    count_escapes,
)
from vouchercast.operators.spatial import (
    DISTANCE_SAFETY_FACTOR,
    CellSearch,
    SpacePartition,
)
from vouchercast.runtime.arrow import (
    group_consecutive_rows,
    split_by,
    list_array_to_matrix,
)
from vouchercast.runtime.session import get_parallelism
from vouchercast.runtime.workspace import materialise

MIN_CELL_ROWS = 256
# A task holds several copies of a cell's features, each 12 MB at this size.
MAX_CELL_ROWS = 8_000
MIN_CELLS = 32
SAMPLES_PER_CELL = 32
# A task splits a cell into at most this many subcells, which bounds the sample held in memory.
MAX_FAN_OUT = 1_024
# Approximate limit on the number of visits that a task plans at a time.
VISITS_PER_STEP = 1_000_000

# Lossy encoding is used only for points with more visits than this, and only if the quantisation
# error is at most this fraction of the search radius.
INITIAL_MAX_VISITS = 4
MAX_ROUNDING_ERROR = 1 / 16
# Ranking penalty for a cell's scatter: compact cells hold disproportionately many neighbours.
SCATTER_WEIGHT = 0.25


class CellIndex:
    """Assigns an ID to each cell of every scope and finds the cells within a point's radius.

    A scope is partitioned along its features, or along the orthonormal rows of its ``bases`` entry.
    """

    def __init__(
        self, partitions: dict[str, SpacePartition], bases: Mapping[str, np.ndarray]
    ):
        self._partitions, self._bases = partitions, bases
        self.cells = [
            (scope, part)
            for scope, partition in partitions.items()
            for part in partition.parts()
        ]
        self._numbers = {cell: cell_id for cell_id, cell in enumerate(self.cells)}

    def places(self, scope: str, features: np.ndarray) -> np.ndarray:
        """Project features onto the coordinates used to partition the scope."""
        if scope not in self._bases:
            return features
        # Unlike matmul, einsum gives the same result for a row regardless of its batch position.
        return np.einsum("rf,pf->rp", features, self._bases[scope])

    def reach(
        self, scope: str, coords: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired row indices and cell IDs for all cells that a row's radius may overlap."""
        overlaps = list(self._partitions[scope].reach(coords, radii))
        cell_ids = [
            np.full(len(rows), self._numbers[scope, part]) for part, rows in overlaps
        ]
        return np.concatenate([rows for _, rows in overlaps]), np.concatenate(cell_ids)

    def reach_counts(
        self, scope: str, coords: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Count the cells that :meth:`reach` would return for each row."""
        counts = np.zeros(len(coords), np.int64)
        for _, rows in self._partitions[scope].reach(coords, radii):
            counts[rows] += 1
        return counts

    def with_home(self, points: DataFrame) -> DataFrame:
        """Return each point's ``scope``, ``id``, lossless ``code`` and home ``cell``."""

        def assign_home_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for scope, batch in split_by(batches, "scope"):
                features = list_array_to_matrix(batch["features"])
                rows, cell_ids = self.reach(
                    scope, self.places(scope, features), np.zeros(len(batch))
                )
                encoded = batch.select(["scope", "id"]).append_column(
                    "code", encode(features)
                )
                yield encoded.append_column(
                    "cell", pa.array(cell_ids[np.argsort(rows)], pa.int32())
                )

        return points.mapInArrow(
            assign_home_cells,
            f"{_point_key_schema(points)}, code {CODE_TYPE}, cell int",
        )

    def homes(self, points: DataFrame) -> DataFrame:
        """Checkpoint :meth:`with_home` output, partitioned by cell and sorted by cell and ID."""
        partitioned_df = self.with_home(points).repartitionById(
            get_parallelism(points.sparkSession), "cell"
        )
        return materialise(partitioned_df.sortWithinPartitions("cell", "id"))


@dataclass(frozen=True)
class VisitPlan:
    """Limits each point to its ``most[scope]`` top-ranked cells, including its home cell."""

    centres: np.ndarray
    scatters: np.ndarray
    most: Mapping[str, int]

    def turns(
        self,
        coords: np.ndarray,
        home_cells: np.ndarray | int,
        rows: np.ndarray,
        cell_ids: np.ndarray,
    ) -> np.ndarray:
        """Rank each row's visits from 0: home first, then by scatter-adjusted centroid distance."""
        costs = SCATTER_WEIGHT * self.scatters[cell_ids]
        for point_coords, centre_coords in zip(coords.T, self.centres.T, strict=True):
            costs += np.square(point_coords[rows] - centre_coords[cell_ids])
        order = np.lexsort((costs, cell_ids != home_cells, rows))
        ranks = np.empty_like(rows)
        ranks[order] = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        return ranks


def build_cell_index(
    points: DataFrame, sizes: Mapping[str, int], k: int, bases: Mapping[str, np.ndarray]
) -> CellIndex:
    """Partition each scope into cells using deterministic samples, collecting only the boundaries.

    Cells built on ``bases`` are intended for a :class:`VisitPlan`, which prunes more work when
    cells are smaller.
    """
    max_scope_rows = max(sizes.values(), default=1)
    cell_rows = sum(sizes.values()) // MIN_CELLS
    if bases:
        cell_rows = min(cell_rows, 2 * math.isqrt(max_scope_rows))
    cell_rows = min(max(cell_rows, MIN_CELL_ROWS), MAX_CELL_ROWS)
    partitions = {scope: SpacePartition(np.empty(0), 0, 0) for scope in sorted(sizes)}

    def split_cell(sample: pa.Table) -> pa.Table:
        coords = current_index.places(
            sample["scope"][0].as_py(), decode(sample["code"])
        )
        subpartition = SpacePartition(coords, SAMPLES_PER_CELL, least=k + 1)
        return pa.table(
            {"cell": sample["cell"][:1], "cuts": [cloudpickle.dumps(subpartition)]}
        )

    for rounds_left in reversed(
        range(math.ceil(math.log(max_scope_rows / cell_rows, MAX_FAN_OUT)))
    ):
        sample_rate = SAMPLES_PER_CELL / (cell_rows * MAX_FAN_OUT**rounds_left)
        current_index = CellIndex(partitions, bases)
        sample = current_index.with_home(
            points.where(hash_uniform("sample", "id") < sample_rate)
        )
        cell_splits = (
            sample.groupBy("cell")
            .applyInArrow(split_cell, "cell int, cuts binary")
            .collect()
        )
        for cell_id, pickled_partition in sorted(cell_splits):
            scope, part = current_index.cells[cell_id]
            partitions[scope].refine(part, cloudpickle.loads(pickled_partition))
    return CellIndex(partitions, bases)


def search_cells(
    indexed_points: DataFrame,
    cell_index: CellIndex,
    k: int,
    visit_plan: VisitPlan | None = None,
) -> DataFrame:
    """Return each point's best ``neighbour`` candidates with their exact ``squared`` distances."""
    candidates = materialise(
        _search_visited_cells(
            _assign_cell_visits(indexed_points, cell_index, k, visit_plan), k
        )
    )
    columns = ["scope", "id", "neighbour", "squared"]
    exact_candidates = candidates.where("error = 0").select(*columns)
    if candidates.where("error > 0").isEmpty():
        return exact_candidates

    lower_bound = F.sqrt("squared") - F.col("error")
    upper_bound = F.sqrt("squared") + F.col("error")
    point_window = Window.partitionBy("scope", "id").orderBy(upper_bound)
    point_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius = (
        F.coalesce(F.nth_value(upper_bound, k).over(point_window), F.lit(math.inf))
        * DISTANCE_SAFETY_FACTOR
    )
    ambiguous_df = candidates.withColumn("radius", radius).where("error > 0")
    ambiguous_df = ambiguous_df.where(lower_bound <= F.col("radius")).select(
        "scope", "id", "cell", "radius"
    )
    ambiguous_df = materialise(ambiguous_df.distinct())

    queries = ambiguous_df.join(indexed_points.drop("cell"), ["scope", "id"])
    members = indexed_points.join(
        ambiguous_df.select("cell").distinct(), "cell", "left_semi"
    )
    combined_df = queries.unionByName(members, allowMissingColumns=True)
    queue_expr = "2L * cell + int(radius IS NOT NULL) AS queue"
    exact_visits = combined_df.selectExpr(
        "*", "radius * radius AS bound", queue_expr, "0D AS error"
    )
    return exact_candidates.union(
        _search_visited_cells(exact_visits, k).select(*columns)
    )


def _point_key_schema(points: DataFrame) -> str:
    return f"scope string, id {points.schema['id'].dataType.simpleString()}"


def _assign_cell_visits(
    indexed_points: DataFrame,
    cell_index: CellIndex,
    k: int,
    visit_plan: VisitPlan | None,
) -> DataFrame:
    """Emit one row per point and visited cell, with its ``queue`` and squared distance ``bound``.

    ``queue`` is ``2 * cell`` for the cell's members and ``2 * cell + 1`` for queries from other
    cells. ``error`` is the distance between a query's encoded and true features.
    """

    def plan_visits(
        home_cell: int, members: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        scope = members["scope"][0].as_py()
        features = decode(members["code"])
        coords = cell_index.places(scope, features)
        radii = np.sqrt(bounds)
        rows, cell_ids = cell_index.reach(scope, coords, radii * DISTANCE_SAFETY_FACTOR)
        if visit_plan:
            within_limit = (
                visit_plan.turns(coords, home_cell, rows, cell_ids)
                < visit_plan.most[scope]
            )
            rows, cell_ids = rows[within_limit], cell_ids[within_limit]

        has_many_escapes = count_escapes(members["code"]) > 2 * WIDE_FEATURES
        lossy_rows = np.flatnonzero(
            has_many_escapes & (np.bincount(rows) > INITIAL_MAX_VISITS)
        )
        codes, errors, code_indices = members["code"], np.zeros(len(members)), rows
        if len(lossy_rows):
            lossy_codes = encode(features[lossy_rows], exact=False)
            codes = pa.concat_arrays([codes, lossy_codes])
            errors = np.append(
                errors,
                np.linalg.norm(decode(lossy_codes) - features[lossy_rows], axis=1),
            )
            query_code_indices = np.arange(len(members))
            query_code_indices[lossy_rows] = np.arange(len(members), len(codes))
            within_tolerance = errors[query_code_indices] <= MAX_ROUNDING_ERROR * radii
            code_indices = np.where(
                within_tolerance[rows] & (cell_ids != home_cell),
                query_code_indices[rows],
                rows,
            )

        for start in range(0, len(rows), MAX_CELL_ROWS):
            row_idx, code_idx, cell_idx = (
                v[start : start + MAX_CELL_ROWS] for v in (rows, code_indices, cell_ids)
            )
            yield pa.record_batch(
                {
                    "scope": members["scope"].take(row_idx),
                    "id": members["id"].take(row_idx),
                    "code": codes.take(code_idx),
                    "bound": np.square(radii[row_idx] + errors[code_idx]),
                    "queue": 2 * cell_idx + (cell_idx != home_cell),
                    "error": errors[code_idx],
                }
            )

    def plan_partition_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for home_cell, cell_table in group_consecutive_rows(batches, "cell"):
            members = pa.concat_batches(cell_table.to_batches())
            scope = members["scope"][0].as_py()
            features = decode(members["code"])
            bounds = CellSearch(features, k).bounds()
            coords = cell_index.places(scope, features)
            cumulative_visits = np.cumsum(
                cell_index.reach_counts(
                    scope, coords, np.sqrt(bounds) * DISTANCE_SAFETY_FACTOR
                )
            )
            chunk_starts = np.flatnonzero(
                np.diff(cumulative_visits // VISITS_PER_STEP, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, len(members)]):
                yield from plan_visits(home_cell, members[start:end], bounds[start:end])

    schema = f"{_point_key_schema(indexed_points)}, code {CODE_TYPE}, bound double, queue long, error double"
    return indexed_points.mapInArrow(plan_partition_visits, schema)


def _search_visited_cells(visits: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest cell members for each visit with a non-null ``bound``.

    A cell's members are held in memory, while queries from other cells are streamed in batches.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queue, group in groupby(split_by(batches, "queue"), key=itemgetter(0)):
            query_batches = (batch for _, batch in group)
            cell_id, is_external = divmod(queue, 2)
            if not is_external:
                members = pa.concat_batches(list(query_batches))
                search = CellSearch(decode(members["code"]), k)
                query_batches = [] if members["bound"].null_count else [members]
            for batch in query_batches:
                features = decode(batch["code"]) if is_external else search.members
                bounds = batch["bound"].to_numpy()
                rows, neighbour_indices, squared_distances = search.nearest(
                    features, bounds, not is_external
                )
                pairs = batch.select(["scope", "id", "error"]).take(rows)
                pairs = pairs.append_column(
                    "neighbour", members["id"].take(neighbour_indices)
                )
                pairs = pairs.append_column(
                    "cell", pa.array(np.full(len(rows), cell_id, np.int32))
                )
                yield pairs.append_column("squared", pa.array(squared_distances))

    neighbour_field = f"neighbour {visits.schema['id'].dataType.simpleString()}"
    schema = f"{_point_key_schema(visits)}, error double, {neighbour_field}, cell int, squared double"
    visits_by_cell = visits.repartitionById(
        get_parallelism(visits.sparkSession), F.expr("int(queue DIV 2)")
    )
    return visits_by_cell.sortWithinPartitions("queue", "id").mapInArrow(
        search_partition, schema
    )
