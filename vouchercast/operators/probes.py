"""Estimate recall from a bounded sample of probes and their exact neighbours, to stop a search."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.values import hash_uniform
from vouchercast.operators.cells import INITIAL_MAX_VISITS, CellIndex, VisitPlan
from vouchercast.operators.codes import decode
from vouchercast.operators.spatial import DISTANCE_SAFETY_FACTOR, CellSearch
from vouchercast.runtime.arrow import (
    group_consecutive_rows,
    aggregate_summaries,
    list_array_to_matrix,
)

# Approximate sample size per scope. Smaller scopes are collected in full.
NUM_PROBES = 512
NUM_DIRECTIONS = 16
# The probes must exceed the requested recall by this many standard errors.
MARGIN = 3


def compute_principal_directions(
    points: DataFrame, sizes: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Compute the principal directions of each scope's sample, zero-padded to a fixed count."""
    bases = {}
    for scope, sample in _collect_probe_column(points, sizes, "features").items():
        features = list_array_to_matrix(sample["features"])
        _, _, directions = np.linalg.svd(
            features - features.mean(axis=0), full_matrices=False
        )
        bases[scope] = np.pad(directions, ((0, NUM_DIRECTIONS), (0, 0)))[
            :NUM_DIRECTIONS
        ]
    return bases


def build_initial_visit_plan(
    assigned_points: DataFrame, cell_index: CellIndex
) -> VisitPlan:
    """Build a plan from each cell's centroid and variance, limited to ``INITIAL_MAX_VISITS``."""

    def compute_cell_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell, members in group_consecutive_rows(batches, "cell"):
            features = decode(members["code"])
            centroid = cell_index.places(members["scope"][0].as_py(), features).mean(
                axis=0
            )
            stats = np.append(centroid, features.var(axis=0).sum())
            yield pa.record_batch({"cell": [cell], "shape": [stats]})

    stats_table = assigned_points.mapInArrow(
        compute_cell_stats, "cell long, shape array<double>"
    ).toArrow()
    cell_stats = list_array_to_matrix(stats_table.sort_by("cell")["shape"])
    max_visits = {scope: INITIAL_MAX_VISITS for scope, _ in cell_index.cells}
    return VisitPlan(cell_stats[:, :-1], cell_stats[:, -1], max_visits)


@dataclass(frozen=True, eq=False)
class _ProbeNeighbours:
    """Squared distances and cells of each probe's nearest points, starting with the probe itself."""

    squared: np.ndarray
    cells: np.ndarray

    def __add__(self, other: Self) -> Self:
        merged = np.hstack([self.squared, other.squared]), np.hstack(
            [self.cells, other.cells]
        )
        order = np.lexsort(merged[::-1])[:, : self.cells.shape[1]]
        return type(self)(
            *(np.take_along_axis(values, order, axis=1) for values in merged)
        )


@dataclass(frozen=True)
class RecallProbes:
    """Per-scope row counts, probe features in a fixed order, and the probes' exact neighbours."""

    sizes: Mapping[str, int]
    features: Mapping[str, np.ndarray]
    nearest: Mapping[str, _ProbeNeighbours]

    @classmethod
    def of(cls, assigned_points: DataFrame, sizes: Mapping[str, int], k: int) -> Self:
        """Sample probes and find their ``k`` neighbours in one pass, without shuffling the points."""
        samples = {
            name: decode(rows["code"])
            for name, rows in _collect_probe_column(
                assigned_points, sizes, "code"
            ).items()
        }

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, _ProbeNeighbours]]:
            shapes = {scope: (len(probes), k + 1) for scope, probes in samples.items()}
            top_k = {
                s: _ProbeNeighbours(np.full(shape, np.inf), np.zeros(shape, int))
                for s, shape in shapes.items()
            }
            for cell, members in group_consecutive_rows(batches, "cell"):
                scope = members["scope"][0].as_py()
                search = CellSearch(decode(members["code"]), k + 1)
                _, sq_distances = search.best(
                    samples[scope], top_k[scope].squared[:, -1], False
                )
                top_k[scope] += _ProbeNeighbours(
                    sq_distances, np.full(shapes[scope], cell)
                )
            yield from top_k.items()

        return cls(
            sizes, samples, aggregate_summaries(assigned_points, search_partition)
        )

    def goal(self, scope: str, recall: float) -> float:
        """Return the recall the probes must reach: ``recall`` plus a margin for sampling error."""
        std_error = math.sqrt(recall * (1 - recall) / len(self.features[scope]))
        return min(recall + MARGIN * std_error, 1.0)

    def lengthened(
        self, visit_plan: VisitPlan, cell_index: CellIndex, recall: float
    ) -> VisitPlan:
        """Raise the visit limits until the probes meet their recall goal, up to every cell."""
        max_visits = dict(visit_plan.most)
        for scope, nearest in self.nearest.items():
            cells = np.flatnonzero(
                [cell_scope == scope for cell_scope, _ in cell_index.cells]
            )
            row_indices = np.zeros_like(cells)
            required_visits = []
            projections = cell_index.places(scope, self.features[scope])
            for projection, (home_cell, *neighbour_cells), sq_distances in zip(
                projections, nearest.cells, nearest.squared
            ):
                ranks = visit_plan.turns(
                    projection[None], home_cell, row_indices, cells
                )
                required_visits += list(
                    ranks[np.searchsorted(cells, neighbour_cells)][
                        np.isfinite(sq_distances[1:])
                    ]
                    + 1
                )
            visit_limit = np.quantile(
                required_visits or [1], self.goal(scope, recall), method="inverted_cdf"
            )
            max_visits[scope] = max(max_visits[scope], int(visit_limit))
        return replace(visit_plan, most=max_visits)

    def shortfall(self, neighbours: DataFrame, recall: float) -> float:
        """Return the largest recall gap of any scope, given each point's sorted ``squared`` column."""
        gaps = [0.0]
        for scope, sample in _collect_probe_column(
            neighbours, self.sizes, "squared"
        ).items():
            ground_truth = self.nearest[scope].squared[:, 1:]
            pairs = zip(sample["squared"].to_pylist(), ground_truth, strict=True)
            hits = sum(
                np.less_equal(
                    approx[: len(exact)], exact[-1] * DISTANCE_SAFETY_FACTOR
                ).sum()
                for approx, exact in pairs
            )
            if num_expected := np.isfinite(ground_truth).sum():
                gaps.append(self.goal(scope, recall) - hits / num_expected)
        return max(gaps)


def _collect_probe_column(
    df: DataFrame, sizes: Mapping[str, int], column: str
) -> dict[str, pa.Table]:
    """Collect a column of each scope's probes, sampled and ordered by a hash of ``id``."""
    scope_size = F.create_map(
        *(F.lit(item) for pair in sizes.items() for item in pair)
    )[F.col("scope")]
    hashed = df.select("scope", hash_uniform("probe", "id").alias("lot"), column)
    sample = (
        hashed.where(F.col("lot") * scope_size < NUM_PROBES).toArrow().sort_by("lot")
    )
    return {scope: sample.filter(pc.field("scope") == scope) for scope in sizes}
