"""Fit many regularised logistic regressions simultaneously using the proximal Newton method.

With twelve features, a problem's loss, gradient and Hessian total a few hundred values. One pass
over the data aggregates them for every target, fold and penalty, so a full grid search takes about
ten passes, versus thousands for separate fits (Friedman, Hastie and Tibshirani, 2010).
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchercast.layout import REDUCED_WIDTH
from vouchercast.models.candidates import Candidate
from vouchercast.models.networks import cross_entropy
from vouchercast.operators.splits import NUM_FOLDS, NO_FOLD
from vouchercast.runtime.arrow import (
    split_by,
    sum_by_key,
    aggregate_summaries,
    list_array_to_matrix,
)
from vouchercast.runtime.frames import get_array_length

MAX_PASSES = 60
# A problem has converged when a full step's predicted relative decrease in objective is below this.
TOLERANCE = 1e-9
MAX_COORDINATE_DESCENT_ITERATIONS = 300

# Maps a partition to (target, batch) pairs with ``fold``, ``label``, ``inputs`` and ``copies``.
BatchReader = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, pa.RecordBatch]]]


class ConvergenceError(RuntimeError):
    """Raised when a problem has not converged within ``MAX_PASSES`` passes."""


class LogisticProblem(NamedTuple):
    """A hyperparameter candidate to fit on a target's rows, excluding the held-out fold."""

    target: str
    candidate: Candidate
    held_out: int = NO_FOLD


class LogisticSolution(NamedTuple):
    """Fitted coefficients, objective value and validation accuracy (None if no rows held out)."""

    weights: list[float]
    intercept: float
    objective: float
    accuracy: float | None


def cross_validate_logistic(
    folded_df: DataFrame, counts: Mapping[str, int], candidates: Sequence[Candidate]
) -> dict[tuple[str, Candidate, int], float]:
    """Return the validation accuracy for each target, candidate and non-empty fold."""
    problems = [
        LogisticProblem(target, candidate, fold)
        for target in counts
        for candidate in candidates
        for fold in range(NUM_FOLDS)
    ]
    weighted_df = folded_df.selectExpr("*", "1 AS copies")
    width = get_array_length(folded_df, "inputs")
    results = zip(problems, solve_logistic_problems(weighted_df, problems, width=width))
    return {
        problem: solution.accuracy
        for problem, solution in results
        if solution.accuracy is not None
    }


def solve_logistic_problems(
    rows: DataFrame,
    problems: Sequence[LogisticProblem],
    reader: BatchReader | None = None,
    width: int = REDUCED_WIDTH,
) -> list[LogisticSolution]:
    """Minimise ``c`` times the total log loss plus the L1 or L2 penalty for each problem.

    ``rows`` should be checkpointed. It needs the columns ``target``, ``fold``, ``label``,
    ``inputs`` and ``copies`` (the sample weight), unless ``reader`` derives them on each pass.
    ``width`` is the number of input features.
    """
    if not reader:
        rows = rows.select("target", "fold", "label", "inputs", "copies")
        reader = partial(split_by, column="target")
    c = np.array([problem.candidate.c for problem in problems])
    l1_reg = np.array([problem.candidate.penalty == "l1" for problem in problems]) / c
    l2_reg = 1 / c - l1_reg

    def compute_penalty(coefficients: np.ndarray, indices: np.ndarray) -> np.ndarray:
        weights = coefficients[indices, :-1]
        return (
            l1_reg[indices] * np.abs(weights).sum(1)
            + l2_reg[indices] * np.square(weights).sum(1) / 2
        )

    # The intercept is the last coefficient.
    best_coefs, trial_coefs = np.zeros((2, len(problems), width + 1))
    objective = np.full(len(problems), np.inf)
    best_val_counts = np.zeros((len(problems), 2))
    active_idx = np.arange(len(problems))
    for _ in range(MAX_PASSES):
        loss, val_counts, gradient, hessian = _compute_loss_statistics(
            rows, reader, problems, trial_coefs, active_idx
        )
        trial_objective = loss + compute_penalty(trial_coefs, active_idx)
        improved = trial_objective < objective[active_idx]
        accepted_idx = active_idx[improved]
        rejected_idx = active_idx[~improved]
        best_coefs[accepted_idx], objective[accepted_idx] = (
            trial_coefs[accepted_idx],
            trial_objective[improved],
        )
        best_val_counts[accepted_idx] = val_counts[improved]

        trial_coefs[rejected_idx] = (
            trial_coefs[rejected_idx] + best_coefs[rejected_idx]
        ) / 2
        gradient = gradient[improved]
        hessian = hessian[improved]
        trial_coefs[accepted_idx] = _solve_newton_subproblem(
            best_coefs[accepted_idx],
            gradient,
            hessian,
            l1_reg[accepted_idx],
            l2_reg[accepted_idx],
        )
        predicted_decrease = (gradient * (best_coefs - trial_coefs)[accepted_idx]).sum(
            axis=1
        )
        predicted_decrease += compute_penalty(
            best_coefs, accepted_idx
        ) - compute_penalty(trial_coefs, accepted_idx)
        # With single-class data the objective tends to 0, so a purely relative tolerance is never met.
        converged = predicted_decrease < TOLERANCE * np.maximum(
            objective[accepted_idx], 1
        )
        active_idx = np.setdiff1d(active_idx, accepted_idx[converged])
        if not len(active_idx):
            break
    else:
        raise ConvergenceError(
            f"{problems[active_idx[0]]} is unsolved after {MAX_PASSES} passes"
        )

    return [
        LogisticSolution(
            coefs[:-1],
            coefs[-1],
            objective_value,
            num_correct / num_rows if num_rows else None,
        )
        for coefs, objective_value, (num_correct, num_rows) in zip(
            best_coefs.tolist(), (c * objective).tolist(), best_val_counts.tolist()
        )
    ]


def _compute_loss_statistics(
    rows: DataFrame,
    reader: BatchReader,
    problems: Sequence[LogisticProblem],
    coefficients: np.ndarray,
    indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate loss, validation (correct, total) counts, gradient and Hessian in one pass.

    Only the problems selected by ``indices`` are evaluated.
    """
    targets = np.array([problem.target for problem in problems])[indices]
    val_folds = np.array([problem.held_out for problem in problems])[indices]
    coefficients, width = coefficients[indices], coefficients.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for target, batch in reader(batches):
            inputs = np.hstack(
                [list_array_to_matrix(batch["inputs"]), np.ones((len(batch), 1))]
            )
            fold, label, sample_weights = (
                batch[name].to_numpy() for name in ("fold", "label", "copies")
            )
            logits = coefficients[targets == target] @ inputs.T
            val_weights = (val_folds[targets == target, None] == fold) * sample_weights
            train_weights = sample_weights - val_weights
            probability = 0.5 + 0.5 * np.tanh(logits / 2)
            outer_products = (inputs[:, :, None] * inputs[:, None, :]).reshape(
                len(batch), -1
            )
            batch_stats = [
                (train_weights * cross_entropy(logits, label)).sum(axis=1),
                (val_weights * ((logits > 0) == label)).sum(axis=1),
                val_weights.sum(axis=1),
                (train_weights * (probability - label)) @ inputs,
                (train_weights * probability * (1 - probability)) @ outer_products,
            ]
            yield target, np.column_stack(batch_stats)

    totals = np.zeros((len(indices), 3 + width + width**2))
    for target, target_totals in aggregate_summaries(
        rows, lambda batches: sum_by_key(compute_partial_sums(batches))
    ).items():
        totals[targets == target] = target_totals
    loss, val_counts, gradient, hessian = np.split(totals, [1, 3, 3 + width], axis=1)
    return loss[:, 0], val_counts, gradient, hessian.reshape(-1, width, width)


def _solve_newton_subproblem(
    start: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_reg: np.ndarray,
    l2_reg: np.ndarray,
) -> np.ndarray:
    """Minimise each problem's regularised quadratic approximation by coordinate descent.

    The intercept is eliminated first, which is equivalent to centring the features.
    """
    hessian = hessian + 1e-12 * np.eye(start.shape[1])
    rhs = np.einsum("pij,pj->pi", hessian, start) - gradient
    feature_means = hessian[:, -1, :-1] / hessian[:, -1, -1:]
    centred_hessian = (
        hessian[:, :-1, :-1] - hessian[:, :-1, -1:] * feature_means[:, None, :]
    )
    centred_rhs = rhs[:, :-1] - feature_means * rhs[:, -1:]

    weights = start[:, :-1].copy()
    for _ in range(MAX_COORDINATE_DESCENT_ITERATIONS):
        previous_weights = weights.copy()
        for j in range(weights.shape[1]):
            weights[:, j] = 0
            partial_residual = centred_rhs[:, j] - np.einsum(
                "pj,pj->p", centred_hessian[:, j], weights
            )
            denominator = np.maximum(centred_hessian[:, j, j] + l2_reg, 1e-12)
            weights[:, j] = (
                partial_residual - partial_residual.clip(-l1_reg, l1_reg)
            ) / denominator
        if np.allclose(weights, previous_weights, rtol=1e-8, atol=1e-12):
            break
    intercept = rhs[:, -1] / hessian[:, -1, -1] - (feature_means * weights).sum(axis=1)
    return np.column_stack([weights, intercept])
