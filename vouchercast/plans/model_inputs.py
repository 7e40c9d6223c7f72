"""Split, rebalance, scale and apply PCA to the training features, once for all model families."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.layout import LABELS, RARE_TARGETS, RECEIPT_KEY, TARGETS, ExtraFeature
from vouchercast.operators.features import unpivot_labels
from vouchercast.operators.neighbours import EXACT_RECALL
from vouchercast.operators.preparation import (
    Preprocessor,
    fit_preprocessors,
    with_compact_inputs,
)
from vouchercast.operators.rebalancing import rebalance
from vouchercast.operators.skew import deduplicate_with_counts
from vouchercast.operators.splits import (
    IS_SYNTHETIC,
    expand_to_examples,
    assign_holdout_split,
    key_columns,
)
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import create_small_dataframe, union_all
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.feature_tables import (
    ROW_INDEX,
    uses_prior_orders_only,
    read_export_additions,
    export_uses_prior_orders_only,
    read_counted_features,
    read_feature_export,
    read_table_additions,
)
from vouchercast.sources.ledger import LedgerTable


def build_train_test_examples(features_df: DataFrame) -> DataFrame:
    """Expand deduplicated feature rows to one example per copy, then split and checkpoint them.

    Each example has an ``id``, labels, features and a ``split``.
    """
    examples_df = expand_to_examples(
        features_df.select(*RECEIPT_KEY, *LABELS, "features", "copies")
    )
    return materialise(assign_holdout_split(examples_df))


def rebalance_training_rows(
    examples_df: DataFrame, targets: list[str] = TARGETS, recall: float = EXACT_RECALL
) -> DataFrame:
    """Return the train split per target with a ``removed`` flag, rebalancing the rare targets."""
    train_df = examples_df.where("split = 'train'").drop("split")
    rare_targets = [target for target in targets if target in RARE_TARGETS]
    common_targets = [target for target in targets if target not in RARE_TARGETS]
    dfs = (
        [materialise(rebalance(unpivot_labels(train_df, rare_targets), recall))]
        if rare_targets
        else []
    )
    if common_targets:
        dfs.append(
            unpivot_labels(train_df, common_targets).withColumn("removed", F.lit(False))
        )
    return union_all(dfs)


def _preparations(train_df: DataFrame, targets: list[str]) -> dict[str, Preprocessor]:
    """Fit a preprocessor per target. Non-rebalanced targets have the same rows and share one."""
    common_targets = [
        target for target in dict.fromkeys(targets) if target not in RARE_TARGETS
    ]
    fitted = fit_preprocessors(
        train_df.where(~F.col("target").isin(common_targets[1:])), "target"
    )
    return fitted | {
        target: fitted[common_targets[0]]
        for target in common_targets
        if common_targets[0] in fitted
    }


@dataclass(frozen=True)
class ModelInputs:
    """Training data and fitted preprocessors shared by all model families.

    ``counted`` holds the deduplicated feature rows with their copy counts, and ``examples`` the
    same rows expanded and split 50/50 into train and test. ``training`` holds each target's
    labelled rows after rebalancing. The preprocessors in ``preparations`` are fitted on those only.
    """

    targets: list[str]
    counted: DataFrame
    examples: DataFrame
    training: DataFrame
    preparations: dict[str, Preprocessor]
    earlier_orders: bool = False
    additions: Sequence[ExtraFeature] = ()

    @classmethod
    def prepare(
        cls,
        features_df: DataFrame,
        targets: list[str] = TARGETS,
        recall: float = EXACT_RECALL,
    ) -> Self:
        """Build model inputs from checkpointed, deduplicated feature rows with copy counts.

        ``recall`` is the target recall of the nearest-neighbour search.
        """
        examples_df = build_train_test_examples(features_df)
        rebalanced_df = rebalance_training_rows(examples_df, targets, recall)
        train_df = rebalanced_df.where("NOT removed").drop("removed")
        preprocessors = _preparations(train_df, targets)
        if missing := [target for target in targets if target not in preprocessors]:
            raise ValueError(f"there are no training rows for {', '.join(missing)}")
        return cls(targets, features_df, examples_df, train_df, preprocessors)

    @classmethod
    def from_table(
        cls, table: Location, targets: list[str] = TARGETS, recall: float = EXACT_RECALL
    ) -> Self:
        """Build model inputs from a stored training feature table."""
        inputs = cls.prepare(materialise(read_counted_features(table)), targets, recall)
        prior_orders_only = uses_prior_orders_only(table)
        return replace(
            inputs,
            earlier_orders=prior_orders_only,
            additions=read_table_additions(table),
        )

    @classmethod
    def from_csv(
        cls,
        export: Location,
        targets: list[str] = TARGETS,
        recall: float = EXACT_RECALL,
    ) -> Self:
        """Build model inputs from a CSV export of the training features, dropping the row index."""
        features_df = deduplicate_with_counts(
            read_feature_export(export).drop(ROW_INDEX), RECEIPT_KEY
        )
        inputs = cls.prepare(materialise(features_df), targets, recall)
        prior_orders_only = export_uses_prior_orders_only(export)
        return replace(
            inputs,
            earlier_orders=prior_orders_only,
            additions=read_export_additions(export),
        )

    @property
    def test(self) -> DataFrame:
        """The held-out test examples, which are never used for fitting."""
        return self.examples.where("split = 'test'")

    def write(self, folder: Location) -> DataFrame:
        """Overwrite the ``rows`` and ``preparations`` tables and return the stored rows.

        ``rows`` is partitioned by target and split.
        """
        train_test_df = self.training.withColumn("split", F.lit("train")).unionByName(
            unpivot_labels(self.test, self.targets)
        )
        inputs_df = with_compact_inputs(
            train_test_df, "target", self.preparations
        ).selectExpr(
            "target",
            *key_columns(),
            "split",
            f"{IS_SYNTHETIC} AS synthetic",
            "label",
            "inputs",
        )
        params = {
            target: vars(preprocessor)
            for target, preprocessor in self.preparations.items()
        }
        params_ddl = ", ".join(
            f"{name} array<double>" for name in params[self.targets[0]]
        )
        param_rows = [
            (target, *map(np.ravel, arrays.values()))
            for target, arrays in params.items()
        ]
        params_df = create_small_dataframe(
            folder.spark, param_rows, f"target string, {params_ddl}"
        )
        LedgerTable(folder / "preparations").replace(params_df)
        table = LedgerTable(folder / "rows", partition_by=["target", "split"])
        table.replace(inputs_df)
        return table.read().select(*inputs_df.columns)
