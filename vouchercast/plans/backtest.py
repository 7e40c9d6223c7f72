"""Expanding-window backtest: evaluate each month with a logistic regression fitted on prior months.

Feature rows are never replicated or shuffled. One pass computes each month's moments, whose running
sums give every fit its scaling and components. All fits then share the solver's passes.
"""

from collections.abc import Iterator
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchercast.functions.dates import SECONDS_PER_DAY
from vouchercast.functions.values import total
from vouchercast.layout import LABEL_BY_TARGET
from vouchercast.models import candidates
from vouchercast.models.networks import cross_entropy, logistic
from vouchercast.operators.preparation import FeatureMoments, compute_feature_moments
from vouchercast.runtime.arrow import (
    matrix_to_list_array,
    split_by,
    sum_by_key,
    aggregate_summaries,
    list_array_to_matrix,
)
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.tuning.logistic_search import LogisticProblem, solve_logistic_problems

REPORT_SCHEMA = (
    "test_month date, train_rows bigint, test_rows bigint, test_positives bigint, "
    "mean_probability double, log_loss double, accuracy double"
)


def run_monthly_backtest(counted: DataFrame, target: str) -> DataFrame:
    """Report metrics for each UTC month of checkpointed rows whose prior months have both labels.

    Log loss is computed from the logit, so the loss of a very bad prediction is not clipped.
    """
    date_expr = (
        f"date_from_unix_date(int(floor(voucher_received_time / {SECONDS_PER_DAY})))"
    )
    monthly_df = counted.selectExpr(
        f"string(trunc({date_expr}, 'month')) AS month",
        f"{LABEL_BY_TARGET[target]} AS label",
        "0 AS fold",
        "features",
        "copies",
    )
    prior_moments = _compute_prior_moments(monthly_df)
    preprocessors = {
        month: moments.preparation() for month, moments in prior_moments.items()
    }

    def prepare_training_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for month, batch in split_by(batches, "month"):
            for test_month in filter(month.__lt__, preprocessors):
                inputs = preprocessors[test_month].compact(
                    list_array_to_matrix(batch["features"])
                )
                yield test_month, batch.append_column(
                    "inputs", matrix_to_list_array(inputs)
                )

    problems = [
        LogisticProblem(month, candidates.logistic()) for month in prior_moments
    ]
    fits = (
        dict(
            zip(
                prior_moments,
                solve_logistic_problems(monthly_df, problems, prepare_training_batches),
            )
        )
        if problems
        else {}
    )

    def evaluate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for month, batch in split_by(batches, "month"):
            if fit := fits.get(month):
                inputs = preprocessors[month].compact(
                    list_array_to_matrix(batch["features"])
                )
                logits = inputs @ fit.weights + fit.intercept
                labels = batch["label"].to_numpy()
                scores = (
                    logistic(logits),
                    cross_entropy(logits, labels),
                    (logits > 0) == labels,
                )
                metrics = np.stack([np.ones(len(batch)), labels, *scores])
                yield month, metrics @ batch["copies"].to_numpy()

    sums_by_month = aggregate_summaries(
        monthly_df, lambda batches: sum_by_key(evaluate_batches(batches))
    )
    report = [
        (
            date.fromisoformat(month),
            prior_moments[month].rows,
            *map(int, sums[:2]),
            *sums[2:] / sums[0],
        )
        for month, sums in sorted(sums_by_month.items())
    ]
    return create_small_dataframe(counted.sparkSession, report, REPORT_SCHEMA)


def _compute_prior_moments(monthly_df: DataFrame) -> dict[str, FeatureMoments]:
    """Compute the moments of all rows before each month, if those rows include both labels."""
    moments = compute_feature_moments(monthly_df, "month")
    positives = dict(
        monthly_df.groupBy("month").agg(total("copies", where="label = 1")).collect()
    )
    months = sorted(moments)
    running_totals = (
        accumulate(map(by_month.get, months)) for by_month in (moments, positives)
    )
    return {
        month: prior
        for month, prior, num_positives in zip(months[1:], *running_totals)
        if 0 < num_positives < prior.rows
    }
