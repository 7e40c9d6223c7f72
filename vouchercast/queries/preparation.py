"""Preprocessing queries: scaling, PCA and reshaping of model inputs."""

from pyspark.sql import DataFrame, SparkSession

from vouchercast.layout import DAILY_INDICES, RECEIPT_KEY
from vouchercast.operators.preparation import (
    Preprocessor,
    fit_preprocessor,
    with_compact_inputs,
)
from vouchercast.plans.model_inputs import ModelInputs
from vouchercast.queries.common import (
    IS_TRAINING,
    open_tables,
    build_features_by_source,
    training_rows,
)
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.workspace import new_workspace_folder


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale training and scoring features using the ranges of the training rows."""
    features_df, preprocessor = _load_rows_and_fit_preprocessor(spark, data_dir)
    return features_df.select(
        "source", *RECEIPT_KEY, preprocessor.scaled_column().alias("scaled")
    )


def compact_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce training and scoring features to the 12 inputs of the tabular models."""
    features_df, preprocessor = _load_rows_and_fit_preprocessor(spark, data_dir)
    return with_compact_inputs(
        features_df, "source", {"training": preprocessor, "scoring": preprocessor}
    )


def sequence_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape training and scoring features into 31 daily time steps of 16 values, oldest first."""
    features_df, preprocessor = _load_rows_and_fit_preprocessor(spark, data_dir)
    return features_df.select(
        "source", *RECEIPT_KEY, preprocessor.sequence_column().alias("days")
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and variances of the daily features' top two principal components."""
    preprocessor = fit_preprocessor(
        training_rows(open_tables(spark, data_dir), ["features", "copies"])
    )
    total_var = preprocessor.variances.sum()
    rows = [
        (
            component,
            feature_index,
            mean,
            loading,
            variance,
            variance / total_var if total_var else None,
        )
        for component, (loadings, variance) in enumerate(
            zip(preprocessor.loadings, preprocessor.variances), 1
        )
        for feature_index, mean, loading in zip(
            DAILY_INDICES, preprocessor.centre, loadings
        )
    ]
    schema = (
        "component int, feature_index int, feature_mean double, loading double, variance double, "
        "variance_share double"
    )
    return create_small_dataframe(spark, rows, schema)


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, rebalance and preprocess each target's rows, and store them with the preprocessors."""
    inputs = ModelInputs.prepare(training_rows(open_tables(spark, data_dir)))
    return inputs.write(new_workspace_folder(spark, "model-inputs"))


def _load_rows_and_fit_preprocessor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preprocessor]:
    features_df = build_features_by_source(open_tables(spark, data_dir))
    return features_df.select("source", *RECEIPT_KEY, "features"), fit_preprocessor(
        features_df.where(IS_TRAINING)
    )
