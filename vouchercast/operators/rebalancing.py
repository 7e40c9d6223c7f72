"""Rebalance rare targets: oversample the minority class, then clean the class boundary.

Oversampling is SMOTE (Chawla et al., 2002) and cleaning removes Tomek links (Tomek, 1976). The
functions take *labelled rows*: ``target``, a unique ``id``, ``label`` and unscaled ``features``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.functions.values import draw, hash_uniform
from vouchercast.operators.neighbours import EXACT_RECALL, find_nearest_neighbours
from vouchercast.operators.ordering import assign_shuffled_positions
from vouchercast.runtime.frames import union_all
from vouchercast.runtime.workspace import materialise

SMOTE_NEIGHBOURS = 5


@dataclass(frozen=True)
class ClassImbalance:
    """A target's minority label, its row count and the extra rows needed to balance the classes."""

    label: int
    rows: int
    shortfall: int


def select_minority_rows(
    labelled: DataFrame,
) -> tuple[DataFrame, dict[str, ClassImbalance]]:
    """Select each target's minority class (label 1 on a tie), numbered from 0 in ``position``."""
    numbered, class_counts = assign_shuffled_positions(
        labelled, ["id"], "minority", ["target", "label"]
    )
    imbalances = {}
    for target, _ in class_counts:
        negatives = class_counts[target, 0]
        positives = class_counts[target, 1]
        imbalances[target] = ClassImbalance(
            int(positives <= negatives),
            min(negatives, positives),
            abs(negatives - positives),
        )
    predicates = [
        f"target = '{name}' AND label = {imbalance.label}"
        for name, imbalance in imbalances.items()
    ]
    minority = numbered.where(" OR ".join(predicates) or "false")
    return (
        materialise(minority.select("target", "id", "label", "features", "position")),
        imbalances,
    )


def find_neighbours_by_target(
    df: DataFrame, k: int, recall: float = EXACT_RECALL
) -> DataFrame:
    """Run :func:`find_nearest_neighbours` within each target."""
    neighbours = find_nearest_neighbours(
        df.withColumnRenamed("target", "scope"), k, recall
    )
    return neighbours.withColumnRenamed("scope", "target")


def oversample(labelled: DataFrame, recall: float = EXACT_RECALL) -> DataFrame:
    """Generate the synthetic minority rows that balance each target's classes.

    Each row is interpolated at a random fraction ``gap`` between a random ``parent`` and a random
    ``neighbour`` among the parent's five nearest minority rows. The draws depend only on the target
    and the new row's ``synthetic_no``. Also returns ``label`` and ``features``.
    """
    minority, imbalances = select_minority_rows(labelled)
    if not imbalances or any(imbalance.rows < 2 for imbalance in imbalances.values()):
        raise ValueError(
            f"oversampling needs two minority rows per target, not {imbalances}"
        )

    def generate_draws(target: str, imbalance: ClassImbalance) -> DataFrame:
        synthetic_ids = labelled.sparkSession.range(1, imbalance.shortfall + 1)
        return synthetic_ids.select(
            F.lit(target).alias("target"),
            F.col("id").alias("synthetic_no"),
            (draw(f"{target} parent", "id") % imbalance.rows).alias("position"),
            (
                draw(f"{target} rank", "id") % min(SMOTE_NEIGHBOURS, imbalance.rows - 1)
                + 1
            ).alias("rank"),
            hash_uniform(f"{target} gap", "id").alias("gap"),
        )

    # Parents are sampled uniformly, so only a tiny minority class has hot keys; Spark broadcasts it.
    # Duplicate rows share a few neighbours, so at distance 0 join on the row's own id to avoid skew.
    endpoints = minority.selectExpr("target", "id AS far_id", "features AS far_end")
    sampled_pairs = (
        union_all(
            generate_draws(target, imbalance)
            for target, imbalance in imbalances.items()
        )
        .join(minority, ["target", "position"])
        .join(
            find_neighbours_by_target(minority, SMOTE_NEIGHBOURS, recall),
            ["target", "id", "rank"],
        )
        .withColumn("far_id", F.expr("if(distance = 0, id, neighbour)"))
        .join(endpoints, ["target", "far_id"])
    )
    return sampled_pairs.selectExpr(
        "target",
        "synthetic_no",
        "label",
        "id AS parent",
        "neighbour",
        "gap",
        "zip_with(features, far_end, (x, y) -> x + gap * (y - x)) AS features",
    )


def is_tomek_link() -> Column:
    """Check whether a row and its ``neighbour`` are mutual nearest neighbours with different labels.

    Both rows of such a pair, and no others, fall into the same window partition.
    """
    pair_window = Window.partitionBy(
        "target", F.least("id", "neighbour"), F.greatest("id", "neighbour")
    )
    return F.min("label").over(pair_window) != F.max("label").over(pair_window)


def rebalance(labelled: DataFrame, recall: float = EXACT_RECALL) -> DataFrame:
    """Add synthetic rows to labelled examples and flag both rows of each Tomek link as ``removed``.

    A synthetic row's id is its parent's, with a ``synthetic_no`` above 0.
    """
    columns = ["target", "id", "label", "features"]
    synthetic_id = F.col("parent").withField("synthetic_no", F.col("synthetic_no"))
    synthetic = oversample(labelled, recall).withColumn("id", synthetic_id)
    balanced = materialise(
        labelled.select(*columns).unionByName(synthetic.select(*columns))
    )
    nearest = find_neighbours_by_target(balanced, 1, recall)
    pairs = nearest.join(balanced.drop("features"), ["target", "id"])
    tomek_links = pairs.select("target", "id", is_tomek_link().alias("removed")).where(
        "removed"
    )
    return balanced.join(tomek_links, ["target", "id"], "left").fillna(
        False, ["removed"]
    )
