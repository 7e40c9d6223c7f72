"""Score feature rows with any number of models in one pass, and compute ensemble predictions."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.values import predicted_label
from vouchercast.layout import LABEL_BY_TARGET, LABELS, RECEIPT_KEY
from vouchercast.models.model import (
    ENSEMBLE_FAMILIES,
    Model,
    check_model_size,
    probabilities,
)
from vouchercast.runtime.arrow import split_by, list_array_to_matrix
from vouchercast.runtime.frames import repartition_across_cores
from vouchercast.runtime.session import get_parallelism


def by_name(models: Iterable[Model], prefix: str = "") -> dict[str, Model]:
    """Key the models by their probability column name, ``<prefix><family>_<target>``."""
    return {prefix + model.name: model for model in models}


def with_probabilities(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace ``features`` with one probability column per model.

    The input should be a stored or checkpointed DataFrame.
    """
    check_model_size(sum(model.numbers for model in models.values()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = list_array_to_matrix(batch["features"])
            scored = batch.drop_columns(["features"])
            for column, scores in zip(models, probabilities(models.values(), features)):
                scored = scored.append_column(column, pa.array(scores))
            yield scored

    schema = df.drop("features").schema.toNullable()
    for column in models:
        schema.add(column, "double")
    return repartition_across_cores(df).mapInArrow(score_batches, schema)


def score_labelled_rows(labelled_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each row with the models for its ``target``, producing one output row per model.

    Returns the columns ``target``, ``label``, ``family`` and ``probability``.
    """
    check_model_size(sum(model.numbers for model in models))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, batch in split_by(batches, "target"):
            features = list_array_to_matrix(batch["features"])
            passthrough = batch.drop_columns(["features"])
            for model in (model for model in models if model.target == target):
                with_family = passthrough.append_column(
                    "family", pa.repeat(model.family, len(passthrough))
                )
                yield with_family.append_column(
                    "probability", pa.array(model.probability(features))
                )

    num_partitions = get_parallelism(labelled_df.sparkSession)
    input_df = labelled_df.repartition(num_partitions, "id").select(
        "target", "label", "features"
    )
    return input_df.mapInArrow(
        score_batches, "target string, label int, family string, probability double"
    )


def ensemble_mean_sql(target: str, prefix: str = "") -> str:
    """Build SQL for the unweighted mean of a target's forest, network and LSTM probabilities."""
    sum_sql = " + ".join(f"{prefix}{family}_{target}" for family in ENSEMBLE_FAMILIES)
    return f"({sum_sql}) / {len(ENSEMBLE_FAMILIES)}"


def score_by_model(
    df: DataFrame, models: Sequence[Model], ensemble: bool = False
) -> DataFrame:
    """Return one row per input row and model, with ``target``, ``family`` and ``probability``.

    A ``label`` column is included if the input is labelled. If ``ensemble`` is true, each target's
    mean probability is added as an extra family named ``ensemble``.
    """
    target_exprs = [
        (model.target, [f"'{model.family}'", model.name]) for model in models
    ]
    if ensemble:
        target_exprs += [
            (target, ["'ensemble'", ensemble_mean_sql(target)])
            for target in _get_distinct_targets(models)
        ]
    return _score_and_unpivot(df, models, ["family", "probability"], target_exprs)


def score_ensemble_by_target(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per input row and target, with ``p_<family>``, their mean and ``predicted``."""
    target_exprs = [
        (
            target,
            [
                *(f"{family}_{target}" for family in ENSEMBLE_FAMILIES),
                ensemble_mean_sql(target),
            ],
        )
        for target in _get_distinct_targets(models)
    ]
    output_cols = [*(f"p_{family}" for family in ENSEMBLE_FAMILIES), "probability"]
    unpivoted_df = _score_and_unpivot(df, models, output_cols, target_exprs)
    return unpivoted_df.withColumn("predicted", predicted_label(F.col("probability")))


def predict_ensemble_labels(
    weighted_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return each feature row's key, its ``copies`` count and one predicted label per target."""
    input_df = weighted_df.select(*RECEIPT_KEY, "copies", "features")
    label_cols = [
        predicted_label(F.expr(ensemble_mean_sql(target))).alias(
            LABEL_BY_TARGET[target]
        )
        for target in _get_distinct_targets(models)
    ]
    return with_probabilities(input_df, by_name(models)).select(
        *RECEIPT_KEY, "copies", *label_cols
    )


def _get_distinct_targets(models: Iterable[Model]) -> list[str]:
    return list(dict.fromkeys(model.target for model in models))


def _score_and_unpivot(
    df: DataFrame,
    models: Sequence[Model],
    output_cols: list[str],
    target_exprs: list[tuple[str, list[str]]],
) -> DataFrame:
    """Score the rows, then unpivot each into one row per entry of ``target_exprs``.

    Each entry pairs a target with the SQL expressions for ``output_cols``.
    """
    has_labels = all(
        LABEL_BY_TARGET[target] in df.columns for target, _ in target_exprs
    )
    output_cols = ["target", *(["label"] if has_labels else []), *output_cols]
    stack_args = [
        expr
        for target, exprs in target_exprs
        for expr in (
            f"'{target}'",
            *([LABEL_BY_TARGET[target]] if has_labels else []),
            *exprs,
        )
    ]
    stack_expr = f"stack({len(target_exprs)}, {', '.join(stack_args)}) AS ({', '.join(output_cols)})"
    passthrough_cols = [
        name for name in df.columns if name not in ("features", *LABELS)
    ]
    return with_probabilities(df, by_name(models)).selectExpr(
        *passthrough_cols, stack_expr
    )
