"""Calibrate the ensemble's probabilities against the rates observed in labelled receipts.

Rebalancing inflates the probabilities of rare targets, and forecasts sum probabilities. Isotonic
regression (Zadrozny and Elkan, 2002) fits the non-decreasing map from probability to rate with the
least squared error. It is linear between the observed probabilities, and constant beyond them.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.layout import LABEL_BY_TARGET, RECEIPT_KEY
from vouchercast.models.model import (
    Model,
    get_required_extra_features,
    requires_point_in_time_spend,
)
from vouchercast.models.stages import EnsembleScorer, probability_column
from vouchercast.plans.feature_build import build_scoring_table
from vouchercast.plans.model_inputs import build_train_test_examples
from vouchercast.plans.outputs import Outputs
from vouchercast.plans.prediction import rows_for
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import repartition_across_cores
from vouchercast.runtime.session import map_concurrently
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.csv_files import write_csv
from vouchercast.sources.tables import Tables


def calibrate(outputs: Outputs, models: Sequence[Model]) -> None:
    """Publish a calibrated pipeline, fitted on the holdout half of the training table.

    The split changes when the table grows, so retrain after a rollover.
    """
    holdout = build_train_test_examples(rows_for(models, outputs.training_table)).where(
        "split = 'test'"
    )
    pipeline = fit_calibrated_pipeline(holdout.withColumn("copies", F.lit(1)), models)
    publish_pipeline(pipeline, outputs.pipelines)


def run_calibrated_scoring(tables: Tables, outputs: Outputs) -> None:
    """Build the scoring table, score it with the latest pipeline and overwrite the scores CSV."""
    pipeline = load_latest_pipeline(outputs.pipelines)
    models = pipeline.stages[0].models
    build_scoring_table(
        tables,
        outputs,
        requires_point_in_time_spend(models),
        get_required_extra_features(models),
    )
    scores = score_calibrated_by_target(
        rows_for(models, outputs.scoring_table), pipeline
    )
    write_csv(scores, outputs.calibrated_scores, mode="overwrite")


def fit_calibrated_pipeline(
    labelled: DataFrame, models: Sequence[Model]
) -> PipelineModel:
    """Fit a calibrator per target on checkpointed, counted rows that were held out from training.

    The pipeline adds ``probability_<target>`` and ``calibrated_<target>`` to feature rows.
    """
    scorer = EnsembleScorer(models)
    label_columns = [LABEL_BY_TARGET[target] for target in scorer.targets]
    inputs = repartition_across_cores(
        labelled.select(*label_columns, "copies", "features")
    )
    scored = materialise(scorer.transform(inputs).drop("features"))
    if scored.isEmpty():
        raise ValueError("there are no labelled rows to calibrate on")

    def fit_calibrator(target: str) -> IsotonicRegressionModel:
        positive_rate = F.expr(
            f"sum(copies * {LABEL_BY_TARGET[target]}) / sum(copies) AS label"
        )
        rates = scored.groupBy(probability_column(target)).agg(
            positive_rate, F.sum("copies").alias("rows")
        )
        column_params = {
            "featuresCol": probability_column(target),
            "predictionCol": _calibrated_column(target),
        }
        return IsotonicRegression(weightCol="rows", **column_params).fit(rates)

    return PipelineModel([scorer, *map_concurrently(fit_calibrator, scorer.targets)])


def publish_pipeline(pipeline: PipelineModel, versions_folder: Location) -> None:
    """Save a pipeline as the next numbered version, which is visible only once fully written."""
    version = versions_folder.next_numbered()
    staging = version.draft()
    pipeline.write().session(versions_folder.spark).save(staging.path)
    version.publish(staging)


def load_latest_pipeline(versions_folder: Location) -> PipelineModel:
    """Load the most recently published pipeline version."""
    if not (version := versions_folder.last("[0-9]*")):
        raise FileNotFoundError(f"no pipeline has been saved to {versions_folder.path}")
    return PipelineModel.read().session(versions_folder.spark).load(version.path)


def score_calibrated_by_target(
    counted: DataFrame, pipeline: PipelineModel
) -> DataFrame:
    """Return ``probability`` and ``calibrated`` for each stored feature row and ``target``."""
    targets = pipeline.stages[0].targets
    stack_args = (
        f"'{name}', {probability_column(name)}, {_calibrated_column(name)}"
        for name in targets
    )
    stack_expr = f"stack({len(targets)}, {', '.join(stack_args)}) AS (target, probability, calibrated)"
    scored = pipeline.transform(
        repartition_across_cores(counted.select(*RECEIPT_KEY, "features"))
    )
    unpivoted = scored.selectExpr(*RECEIPT_KEY, stack_expr)
    return unpivoted.select("target", *RECEIPT_KEY, "probability", "calibrated")


def _calibrated_column(target: str) -> str:
    return f"calibrated_{target}"
