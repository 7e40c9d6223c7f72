"""Distributed random forests, stored as a DataFrame with one tree per row.

A deep tree grows with its training data, so a forest can exceed the memory of a single process.
Each task therefore loads only a bundle of one or a few trees, and the driver loads none.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.models.model import (
    NODE_FIELDS,
    ModelParts,
    check_model_size,
    sum_leaf_probabilities,
)
from vouchercast.operators.preparation import Preprocessor, with_compact_inputs
from vouchercast.runtime.arrow import list_array_to_matrix
from vouchercast.runtime.workspace import materialise

TREE_SCHEMA = "part int, nodes binary"
NODES_PER_BUNDLE = 2_000_000

_NODE_DTYPE = np.dtype(list(zip(NODE_FIELDS, ["i4", "f8", "i4", "i4", "f8"])))


@dataclass(frozen=True)
class DistributedForest:
    """A forest for one target, with ``trees`` as a checkpointed DataFrame of ``TREE_SCHEMA``."""

    target: str
    trees: DataFrame
    preparation: Preprocessor
    settings: dict

    family = "rf"

    def with_probability(self, examples_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``target`` and ``probability``. Rows must have a unique ``id``.

        Each row is replicated to every bundle of trees, and its leaf probabilities are averaged.
        """
        num_trees, num_nodes = _sizes(self.trees)
        num_bundles = min(num_trees, math.ceil(num_nodes / NODES_PER_BUNDLE))
        num_buckets = math.ceil(
            examples_df.sparkSession.sparkContext.defaultParallelism / num_bundles
        )
        with_target_df = examples_df.withColumn("target", F.lit(self.target))
        schema = with_target_df.drop("features").schema.toNullable()
        passthrough_cols = schema.fieldNames()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bundle = []
            for batch in batches:
                bundle += map(unpack_tree, batch["nodes"].drop_null())
                examples = batch.filter(batch["nodes"].is_null())
                if bundle and len(examples):
                    leaf_sums = sum_leaf_probabilities(
                        bundle, list_array_to_matrix(examples["inputs"])
                    )
                    yield examples.select(passthrough_cols).append_column(
                        "votes", pa.array(leaf_sums)
                    )

        inputs_df = with_compact_inputs(
            with_target_df, "target", {self.target: self.preparation}
        ).selectExpr(
            "*",
            f"explode(sequence(0, {num_bundles - 1})) AS bundle",
            f"pmod(hash(id), {num_buckets}) AS lane",
        )
        trees_df = self.trees.selectExpr(
            "*",
            f"part % {num_bundles} AS bundle",
            f"explode(sequence(0, {num_buckets - 1})) AS lane",
        )
        votes_df = (
            inputs_df.unionByName(trees_df, allowMissingColumns=True)
            .repartitionById(
                num_bundles * num_buckets, F.expr(f"bundle * {num_buckets} + lane")
            )
            .sortWithinPartitions(F.asc_nulls_last("part"))
            .mapInArrow(score_partition, schema.add("votes", "double"))
        )
        # Round so that equal means stay equal regardless of floating-point summation order.
        return votes_df.groupBy(*passthrough_cols).agg(
            F.round(F.sum("votes") / num_trees, 13).alias("probability")
        )


def assemble_trees(rules_df: DataFrame) -> DataFrame:
    """Group node rows into a checkpointed DataFrame with one serialized tree per row.

    Each node has a ``tree_no``, ``node_id`` and ``probability``; split nodes also have an
    ``input_index`` and a ``threshold``. In the input, node ``k`` has children ``2k`` and ``2k + 1``.
    """

    def pack_tree(nodes: pa.Table) -> pa.Table:
        tree_no, node_ids, feature, threshold, probability = map(
            np.asarray, nodes.sort_by("node_id").columns
        )
        children = (
            np.where(feature < 0, -1, np.searchsorted(node_ids, 2 * node_ids + offset))
            for offset in (0, 1)
        )
        return serialize_tree(
            tree_no[0],
            dict(zip(NODE_FIELDS, (feature, threshold, *children, probability))),
        )

    nodes_df = rules_df.select(
        "tree_no", "node_id", "input_index", "threshold", "probability"
    )
    return materialise(
        nodes_df.fillna(-1).groupBy("tree_no").applyInArrow(pack_tree, TREE_SCHEMA)
    )


def collect_trees(trees: DataFrame) -> ModelParts:
    """Collect checkpointed trees to the driver as model parts, subject to the model size limit."""
    check_model_size(_sizes(trees)[1] * len(NODE_FIELDS))
    table = trees.toArrow()
    return [
        unpack_tree(table["nodes"][index])
        for index in np.argsort(table["part"].to_numpy())
    ]


def serialize_tree(part: int, tree: Mapping[str, np.ndarray]) -> pa.Table:
    """Serialize a tree to a single row of ``TREE_SCHEMA``."""
    nodes = np.rec.fromarrays([tree[name] for name in NODE_FIELDS], dtype=_NODE_DTYPE)
    return pa.table({"part": np.int32([part]), "nodes": [nodes.tobytes()]})


def unpack_tree(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize a tree from its binary ``nodes`` value."""
    nodes = np.frombuffer(packed.as_buffer(), _NODE_DTYPE)
    return {name: nodes[name].copy() for name in NODE_FIELDS}


def _sizes(trees: DataFrame) -> tuple[int, int]:
    """Return the number of trees and the total number of nodes."""
    node_count_sql = f"coalesce(sum(length(nodes)), 0) DIV {_NODE_DTYPE.itemsize}"
    return tuple(trees.selectExpr("count(*)", node_count_sql).first())
