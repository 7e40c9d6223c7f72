"""Refine a k-nearest-neighbour graph with NN-Descent (Dong et al., 2011).

Searching a few cells gives each point an initial list of ``width`` neighbours. In each iteration,
a point computes its distance to its neighbours' links: their own neighbours and their nearest
reverse neighbours. The work per point is constant, regardless of the number of points. Each cell
fetches an adjacency list or encoded vector once for all its members, so a hub that appears in a
third of all neighbour lists costs only one row per cell.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.operators.cells import CellIndex, search_cells
from vouchercast.operators.codes import decode
from vouchercast.operators.probes import RecallProbes, build_initial_visit_plan
from vouchercast.operators.skew import join_lookup
from vouchercast.operators.spatial import find_nearest_candidates
from vouchercast.runtime.session import get_parallelism, run_concurrently
from vouchercast.runtime.workspace import materialise

# Neighbour lists start with this many entries beyond k. They grow, up to a limit, when an
# iteration improves recall too little.
EXTRA_NEIGHBOURS = 15
WIDTH_GROWTH_FACTOR = 1.5
MAX_WIDTH_INCREASES = 3
# Minimum fraction of the gap to the target recall that an iteration should close.
MIN_GAIN = 0.5
# Approximate maximum number of candidates that a task sorts at a time.
CANDIDATES_PER_STEP = 200_000

_GRAPH_SCHEMA = (
    "scope string, cell int, id long, near array<long>, squared array<double>"
)


def search_graph(
    points: DataFrame,
    cell_index: CellIndex,
    sizes: dict[str, int],
    k: int,
    recall: float,
) -> DataFrame:
    """Iterate until the probes reach the target ``recall``; return candidates as ``search_cells``.

    If recall stalls at the maximum list width, fall back to searching as many cells as needed.
    """
    row_in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("id"))
    node_id = F.shiftleft(F.col("cell").cast("long"), 32) + row_in_cell
    partitioned = points.repartitionById(get_parallelism(points.sparkSession), "cell")
    indexed = materialise(
        partitioned.withColumn("name", F.col("id")).withColumn("id", node_id)
    )
    nodes = indexed.drop("name")
    width = k + EXTRA_NEIGHBOURS
    visit_plan, probes = run_concurrently(
        lambda: build_initial_visit_plan(nodes, cell_index),
        lambda: RecallProbes.of(nodes, sizes, k),
    )

    graph = _build_initial_graph(
        nodes, search_cells(nodes, cell_index, width, visit_plan), width
    )
    width_increases, previous_gap = 0, math.inf
    while recall_gap := probes.shortfall(graph, recall):
        if recall_gap > (1 - MIN_GAIN) * previous_gap:
            width_increases = width_increases + 1
            width = math.ceil(WIDTH_GROWTH_FACTOR * width)
        if width_increases > MAX_WIDTH_INCREASES:
            return search_cells(
                points, cell_index, k, probes.lengthened(visit_plan, cell_index, recall)
            )
        graph = _next_graph(nodes, graph, width)
        previous_gap = recall_gap

    kth_squared = f"get(squared, {k - 1}) AS kth"
    edges = graph.selectExpr("id", kth_squared, "inline(arrays_zip(near, squared))")
    edges = edges.where("kth IS NULL OR squared <= kth").join(
        indexed.drop("code", "cell"), "id"
    )
    edges = join_lookup(
        edges, indexed.selectExpr("id AS near", "name neighbour"), ["near"], "inner"
    )
    return edges.selectExpr("scope", "name AS id", "neighbour", "squared")


def _build_initial_graph(
    nodes: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Collect each node's ``near`` neighbours and their ``squared`` distances, nearest first."""
    edges = candidates.select(
        "scope", "id", F.struct("squared", "neighbour").alias("link")
    )
    edges = edges.unionByName(nodes.drop("code"), allowMissingColumns=True)
    nearest = F.slice(F.sort_array(F.collect_list("link")), 1, width).alias("best")
    adjacency = edges.groupBy("scope", "id").agg(F.max("cell").alias("cell"), nearest)
    graph = adjacency.selectExpr(
        "scope", "cell", "id", "best.neighbour AS near", "best.squared"
    )
    return materialise(graph)


def _next_graph(nodes: DataFrame, graph: DataFrame, width: int) -> DataFrame:
    """Run one iteration: keep each node's ``width`` nearest of its neighbours and their links."""
    edges = graph.selectExpr("cell", "id", "inline(arrays_zip(near, squared))")
    distance_rank = F.row_number().over(
        Window.partitionBy("near").orderBy("squared", "id")
    )
    reverse = edges.withColumn("rank", distance_rank).where(F.col("rank") <= width)
    reverse = reverse.groupBy(F.col("near").alias("id")).agg(
        F.collect_list("id").alias("back")
    )
    links = graph.join(reverse, "id").select(
        "id", F.array_union("near", "back").alias("near")
    )

    cell_links = materialise(
        edges.selectExpr("cell", "near AS id").distinct().join(links, "id")
    )
    adjacency = graph.drop("squared").unionByName(cell_links, allowMissingColumns=True)
    referenced = adjacency.select(
        "cell", F.explode(F.array_append("near", F.col("id"))).alias("id")
    )
    codes = (
        referenced.distinct()
        .join(nodes.select("id", "code"), "id")
        .toDF("id", "cell", "code")
    )

    def refine_cell(adjacency: pa.Table, codes: pa.Table) -> pa.Table:
        codes = codes.sort_by("id")
        is_member = pc.is_valid(adjacency["scope"])
        ids = np.asarray(codes["id"])
        features = decode(codes["code"])
        members = adjacency.filter(is_member)
        neighbours = adjacency.filter(pc.invert(is_member)).sort_by("id")
        near = _padded(members, ids)
        links = _padded(neighbours, ids)
        # Padding entries refer to the member itself, so any list in the cell can be used for them.
        link_rows = np.searchsorted(np.asarray(neighbours["id"]), ids[near]).clip(
            max=len(neighbours) - 1
        )
        member_idx = np.searchsorted(ids, np.asarray(members["id"]))
        batch_size = max(
            1, CANDIDATES_PER_STEP // max(1, near[0].size * links[:1].size)
        )
        parts = []
        for start in range(0, len(members), batch_size):
            batch = slice(start, start + batch_size)
            candidates = np.hstack(
                [
                    near[batch],
                    links[link_rows[batch]].reshape(len(member_idx[batch]), -1),
                ]
            )
            counts, nearest, squared = find_nearest_candidates(
                features, member_idx[batch], candidates, width
            )
            offsets = np.cumulative_sum(counts, dtype=np.int32, include_initial=True)
            part = members.select(["scope", "cell", "id"])[batch]
            part = part.append_column(
                "near", pa.ListArray.from_arrays(offsets, ids[nearest])
            )
            parts.append(
                part.append_column(
                    "squared", pa.ListArray.from_arrays(offsets, squared)
                )
            )
        return pa.concat_tables(parts)

    num_partitions = get_parallelism(nodes.sparkSession)
    adjacency, codes = (
        df.repartitionById(num_partitions, "cell").groupBy("cell")
        for df in (adjacency, codes)
    )
    return materialise(
        adjacency.cogroup(codes).applyInArrow(refine_cell, _GRAPH_SCHEMA)
    )


def _padded(adjacency: pa.Table, ids: np.ndarray) -> np.ndarray:
    """Stack the ``near`` lists as indices into ``ids``, padding short lists with their own node."""
    lengths = np.asarray(pc.list_value_length(adjacency["near"]))
    matrix = np.repeat(
        np.asarray(adjacency["id"])[:, None], lengths.max(initial=0), axis=1
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        adjacency["near"]
    )
    return np.searchsorted(ids, matrix)
