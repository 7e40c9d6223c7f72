"""Exact and approximate k-nearest-neighbour joins that avoid an all-pairs comparison.

The exact search scans the :mod:`~vouchercast.operators.cells` within each point's search radius.
It scales almost linearly when a few high-variance features dominate, such as unscaled epochs. When
many features matter equally, as among the receipts of a mass campaign, every radius overlaps most
cells. Two approximate searches avoid most of that work. Both partition the points into cells along
the principal directions, and stop once the :mod:`~vouchercast.operators.probes` reach the target
recall:

- For ``k = 1``, each point searches only its most promising cells.
- For ``k > 1``, each point searches very few cells to seed a
  :mod:`~vouchercast.operators.neighbour_graph`, which is refined to find the remaining neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.operators.cells import build_cell_index, search_cells
from vouchercast.operators.neighbour_graph import search_graph
from vouchercast.operators.probes import (
    RecallProbes,
    compute_principal_directions,
    build_initial_visit_plan,
)
from vouchercast.operators.skew import join_lookup
from vouchercast.runtime.session import run_concurrently
from vouchercast.runtime.workspace import materialise

# The recall value that selects the exact search.
EXACT_RECALL = 1.0
# Larger groups of identical vectors are resolved directly instead of being searched.
MAX_DUPLICATE_VECTORS = 64


def find_nearest_neighbours(
    points: DataFrame, k: int, recall: float = EXACT_RECALL
) -> DataFrame:
    """Find each point's ``k`` nearest other points within its scope, by Euclidean distance.

    ``points`` must be stored or checkpointed and have a low-cardinality ``scope``, an orderable
    ``id`` that is unique within the scope, and ``features``. Returns ``scope``, ``id``, a 1-based
    ``rank``, ``neighbour`` (its id) and ``distance``. Ties are broken by the smaller id.

    With a ``recall`` below 1, every point still gets ``k`` neighbours with exact distances, and at
    least that fraction of each scope's are true nearest neighbours. Results are deterministic.
    """
    if not 0 < recall <= EXACT_RECALL:
        raise ValueError(f"a recall must be above 0 and at most 1, not {recall}")
    points = points.select("scope", "id", "features")
    vector_counts = points.groupBy("scope", _fingerprint()).count()
    scope_stats = vector_counts.groupBy("scope").agg(
        F.max("count").alias("most_twins"),
        F.sum("count").alias("rows"),
        F.sum(F.least("count", F.lit(k + 1))).alias("leading_rows"),
    )
    scopes = scope_stats.collect()

    if any(scope.most_twins > MAX_DUPLICATE_VECTORS for scope in scopes):
        search_points, duplicate_matches = _split_duplicate_vectors(points, k)
        sizes = {scope.scope: scope.leading_rows for scope in scopes}
        candidates = _search(search_points, sizes, k, recall).unionByName(
            duplicate_matches
        )
    else:
        candidates = _search(
            points, {scope.scope: scope.rows for scope in scopes}, k, recall
        )

    rank = F.row_number().over(
        Window.partitionBy("scope", "id").orderBy("squared", "neighbour")
    )
    ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(
        "scope", "id", "rank", "neighbour", F.sqrt("squared").alias("distance")
    )


def _search(
    points: DataFrame, sizes: dict[str, int], k: int, recall: float
) -> DataFrame:
    """Return candidates that include each point's ``k`` neighbours, with ``squared`` distances."""
    if recall == EXACT_RECALL or not sizes:
        cell_index = build_cell_index(points, sizes, k, bases={})
        return search_cells(cell_index.homes(points), cell_index, k)
    cell_index = build_cell_index(
        points, sizes, k, compute_principal_directions(points, sizes)
    )
    assigned = cell_index.homes(points)
    if k > 1:
        return search_graph(assigned, cell_index, sizes, k, recall)
    visit_plan, probes = run_concurrently(
        lambda: build_initial_visit_plan(assigned, cell_index),
        lambda: RecallProbes.of(assigned, sizes, k),
    )
    return search_cells(
        assigned, cell_index, k, probes.lengthened(visit_plan, cell_index, recall)
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the feature vector."""
    hashes = F.xxhash64("features").alias("high"), F.xxhash64(
        F.lit(1), "features"
    ).alias("low")
    return F.struct(*hashes).alias("fingerprint")


def _split_duplicate_vectors(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the points to search, and the neighbours of duplicates beyond the first ``k + 1``.

    Ties are broken by the smaller id, so an excess duplicate is never another point's neighbour,
    and its own neighbours are the first ``k`` points with the same vector. Spark applies the rank
    limit before the shuffle.
    """
    vector_key = ["scope", "fingerprint"]
    hashed = points.select("*", _fingerprint())
    window = Window.partitionBy(*vector_key).orderBy("id")
    leading = hashed.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k + 1
    )
    leading_ids = leading.groupBy(*vector_key).agg(
        F.sort_array(F.collect_list("id")).alias("leaders")
    )
    large_groups = leading_ids.where(F.size("leaders") > k)
    joined = materialise(join_lookup(hashed, large_groups, vector_key, "left"))

    is_excess = F.coalesce(F.col("id") > F.col("leaders")[k], F.lit(False))
    duplicate_matches = joined.where(is_excess).select(
        "scope",
        "id",
        F.explode(F.slice("leaders", 1, k)).alias("neighbour"),
        F.lit(0.0).alias("squared"),
    )
    return joined.where(~is_excess).select(*points.columns), duplicate_matches
