"""Score receipts with the pretrained models and evaluate model quality.

Scaling and components are fitted on all training rows, so scores are independent of the batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vouchercast.layout import LABELS, RECEIPT_KEY, TARGETS
from vouchercast.models.model import ENSEMBLE_FAMILIES, Model, with_preprocessor
from vouchercast.models.scoring import (
    score_ensemble_by_target,
    predict_ensemble_labels,
    score_by_model,
)
from vouchercast.models.store import import_pretrained_models
from vouchercast.operators import labelling, metrics
from vouchercast.operators.orders import with_outcomes
from vouchercast.operators.preparation import (
    Preprocessor,
    compute_feature_means,
    fit_preprocessor,
)
from vouchercast.plans import calibration, experiments, what_if
from vouchercast.plans.prediction import refitted, write_predictions
from vouchercast.queries.common import (
    IS_SCORING,
    IS_TRAINING,
    new_outputs,
    open_tables,
    build_features_by_source,
    training_rows,
)
from vouchercast.runtime.session import run_concurrently
from vouchercast.runtime.workspace import materialise
from vouchercast.sources.tables import Tables

THRESHOLD_PERCENTS = range(5, 100, 5)

_MODEL_KEY = ["target", "family"]


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest probability for each scoring receipt and target."""
    return _score_family(open_tables(spark, data_dir), "rf")


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed-forward network probability for each scoring receipt and target."""
    return _score_family(open_tables(spark, data_dir), "nn")


def score_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSTM probability for each scoring receipt and target."""
    return _score_family(open_tables(spark, data_dir), "lstm")


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three probabilities, their mean and the label per scoring receipt and target."""
    return _score_ensemble(open_tables(spark, data_dir))


def predict_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exactly one row of five labels per scoring receipt row to CSV and return the rows."""
    tables = open_tables(spark, data_dir)
    labels_df = predict_ensemble_labels(*_prepare_scoring_rows(tables))
    labelled_df = labelling.label_by_receipt(tables["scoring_receipts"], labels_df)
    return write_predictions(labelled_df, new_outputs(spark).predictions)


def promotion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many of each promotion's vouchers will be redeemed or followed by a purchase."""
    tables = open_tables(spark, data_dir)
    scores_df = _score_ensemble(tables)
    return labelling.promotion_forecast(tables["scoring_receipts"], scores_df)


def promotion_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's forecast with the actual outcomes derived from later orders."""
    tables = open_tables(spark, data_dir)
    scoring_df, models = _prepare_scoring_rows(tables)
    outcomes_df = with_outcomes(
        scoring_df.select(*RECEIPT_KEY, "features"), tables["order_history"]
    )
    labelled_df = materialise(
        outcomes_df.select("promotionid_received", "outcome.*", "features")
    )
    return labelling.forecast_errors(score_ensemble_by_target(labelled_df, models))


def cheapest_effective_voucher(
    spark: SparkSession, data_dir: str, target: str = "voucher"
) -> DataFrame:
    """Find the cheapest promotion predicted to be effective for each scoring receipt."""
    tables = open_tables(spark, data_dir)
    scoring_df, models = _prepare_scoring_rows(tables, targets=[target])
    return what_if.cheapest_effective_offers(
        scoring_df, tables["voucher_mechanics"], models
    )


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each scoring receipt's probabilities against the observed training rates.

    Scoring uses the saved pipeline, which does not require labelled data.
    """
    features_df, models = _prepare_all_rows(open_tables(spark, data_dir))
    pipelines_dir = new_outputs(spark).pipelines
    fitted_pipeline = calibration.fit_calibrated_pipeline(
        features_df.where(IS_TRAINING), models
    )
    calibration.publish_pipeline(fitted_pipeline, pipelines_dir)
    loaded_pipeline = calibration.load_latest_pipeline(pipelines_dir)
    return calibration.score_calibrated_by_target(
        features_df.where(IS_SCORING), loaded_pipeline
    )


def prediction_reasons(
    spark: SparkSession, data_dir: str, target: str = "voucher"
) -> DataFrame:
    """Return each feature group's contribution to each scoring receipt's probability."""
    features_df, models = _prepare_all_rows(
        open_tables(spark, data_dir), targets=[target]
    )
    feature_means = compute_feature_means(features_df.where(IS_TRAINING))
    return what_if.prediction_reasons(
        features_df.where(IS_SCORING), models, feature_means
    )


def refit_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that change when the preprocessor is refitted on the scoring batch."""
    scoring_df, models = _prepare_scoring_rows(open_tables(spark, data_dir))
    return experiments.ensemble_shift(scoring_df, models, refitted(models, scoring_df))


def model_store_reload(
    spark: SparkSession, data_dir: str, name: str = "pretrained"
) -> DataFrame:
    """Save and reload the models as a named set, and compare scores across the round trip."""
    scoring_df, models = _prepare_scoring_rows(open_tables(spark, data_dir))
    outputs = new_outputs(spark)
    outputs.models(name).replace(models)
    return experiments.model_agreement(scoring_df, models, outputs.models(name).load())


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and accuracy of each model and ensemble on labelled receipts."""
    confusion_df = metrics.confusion(
        _score_labelled_receipts(open_tables(spark, data_dir), TARGETS), _MODEL_KEY
    )
    majority_count_sql = (
        "greatest(true_positives + false_negatives, true_negatives + false_positives)"
    )
    return confusion_df.select("*", metrics.accuracy()).selectExpr(
        "*",
        "100 * accuracy AS accuracy_percent",
        f"{majority_count_sql} / ({metrics.ALL_ROWS}) AS majority_rate",
    )


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC and log loss of each model and ensemble on labelled receipts."""
    return metrics.ranking_quality(
        _score_labelled_receipts(open_tables(spark, data_dir), TARGETS), _MODEL_KEY
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, target: str = "voucher"
) -> DataFrame:
    """Evaluate one target's ensemble predictions at decision thresholds from 5% to 95%."""
    scores_df = _score_labelled_receipts(open_tables(spark, data_dir), [target])
    return metrics.threshold_sweep(
        scores_df.where("family = 'ensemble'"), THRESHOLD_PERCENTS
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Compare each model's probabilities with observed rates; forecasts assume they match."""
    scores_df = _score_labelled_receipts(open_tables(spark, data_dir), TARGETS)
    return metrics.calibration(scores_df, _MODEL_KEY, num_bins)


def feature_group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect on the ensemble of ablating profile, terms, activity, events or spend."""
    return what_if.feature_group_importance(
        *_prepare_labelled_rows(open_tables(spark, data_dir), TARGETS)
    )


def _load_rows_and_models(
    tables: Tables,
    build_inputs: Callable[[], tuple[DataFrame, Preprocessor]],
    families: list[str],
    targets: list[str],
) -> tuple[DataFrame, list[Model]]:
    """Import the models concurrently with building the features and fitting the preprocessor."""
    (features_df, preprocessor), models = run_concurrently(
        build_inputs, lambda: import_pretrained_models(tables, families, targets)
    )
    return features_df, with_preprocessor(models, preprocessor)


def _prepare_all_rows(
    tables: Tables,
    families: list[str] = ENSEMBLE_FAMILIES,
    targets: list[str] = TARGETS,
) -> tuple[DataFrame, list[Model]]:
    def build_inputs() -> tuple[DataFrame, Preprocessor]:
        features_df = build_features_by_source(tables, LABELS)
        return features_df, fit_preprocessor(features_df.where(IS_TRAINING))

    return _load_rows_and_models(tables, build_inputs, families, targets)


def _prepare_scoring_rows(
    tables: Tables,
    families: list[str] = ENSEMBLE_FAMILIES,
    targets: list[str] = TARGETS,
) -> tuple[DataFrame, list[Model]]:
    features_df, models = _prepare_all_rows(tables, families, targets)
    return features_df.where(IS_SCORING).drop(*LABELS), models


def _prepare_labelled_rows(
    tables: Tables, targets: list[str]
) -> tuple[DataFrame, list[Model]]:
    def build_inputs() -> tuple[DataFrame, Preprocessor]:
        training_df = training_rows(tables, [*LABELS, "features", "copies"])
        return training_df, fit_preprocessor(training_df)

    return _load_rows_and_models(tables, build_inputs, ENSEMBLE_FAMILIES, targets)


def _score_labelled_receipts(tables: Tables, targets: list[str]) -> DataFrame:
    return score_by_model(*_prepare_labelled_rows(tables, targets), ensemble=True)


def _score_family(tables: Tables, family: str) -> DataFrame:
    scoring_df, models = _prepare_scoring_rows(tables, [family])
    scores_df = score_by_model(scoring_df.select(*RECEIPT_KEY, "features"), models)
    return scores_df.select("target", *RECEIPT_KEY, "probability")


def _score_ensemble(tables: Tables) -> DataFrame:
    scoring_df, models = _prepare_scoring_rows(tables)
    scores_df = score_ensemble_by_target(
        scoring_df.select(*RECEIPT_KEY, "features"), models
    )
    return scores_df.select(
        "target", *(name for name in scores_df.columns if name != "target")
    )
