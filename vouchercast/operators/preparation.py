"""Min-max scaling and two principal components, fitted together in one pass over the rows.

Scaling is linear, so the covariance of the scaled features follows from that of the raw ones.
One pass that gathers ranges and second moments therefore fits both steps, for any number of
groups at once.
"""

from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.functions.values import literal_array
from vouchercast.layout import (
    PCA_COMPONENTS,
    DAILY_SLICE,
    time_invariant_indices,
    timestep_indices,
)
from vouchercast.runtime.arrow import (
    matrix_to_list_array,
    split_by,
    sum_by_key,
    aggregate_summaries,
    list_array_to_matrix,
)

# Rows are projected this many at a time, so that no copy of a whole batch is made.
ROWS_PER_PROJECTION = 128


@dataclass(frozen=True, eq=False)
class Preprocessor:
    """A fitted scaling and its components.

    ``low`` and ``span`` cover all features. ``centre`` and ``loadings`` cover the scaled
    daily features, whose eigenvalues are ``variances``, largest first.
    """

    low: np.ndarray
    span: np.ndarray
    centre: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray

    def scale(self, features: np.ndarray) -> np.ndarray:
        """Map the fitted range of each feature to 0 to 1, without clipping."""
        return (features - self.low) / self.span

    def compact(self, features: np.ndarray) -> np.ndarray:
        """Return the tabular models' inputs: scaled constant features, then the projections."""
        starts = range(ROWS_PER_PROJECTION, len(features), ROWS_PER_PROJECTION)
        return np.concatenate(list(map(self._compact, np.split(features, starts))))

    def _compact(self, features: np.ndarray) -> np.ndarray:
        scaled = self.scale(features)
        centred = scaled[:, DAILY_SLICE] - self.centre
        # Unlike a matrix product, this sums each row alike wherever it stands in the batch.
        projections = np.einsum(
            "rf,cf->rc", np.ascontiguousarray(centred), self.loadings
        )
        return np.hstack(
            [scaled[:, time_invariant_indices(len(self.low))], projections]
        )

    def sequences(self, features: np.ndarray) -> np.ndarray:
        """Return the sequence model's inputs, shaped rows by days by values."""
        return self.scale(features)[:, timestep_indices(len(self.low))]

    def scaled_column(self) -> Column:
        """The ``features`` column scaled, as a built-in expression."""
        return F.transform("features", lambda _, position: self._scaled_at(position))

    def sequence_column(self) -> Column:
        """The ``features`` column scaled and arranged by day, as a built-in expression."""
        steps = literal_array(timestep_indices(len(self.low)), "array<int>")
        return F.transform(steps, lambda step: F.transform(step, self._scaled_at))

    def _scaled_at(self, position: Column) -> Column:
        low, span = (
            literal_array(values.tolist(), "double") for values in (self.low, self.span)
        )
        return (F.col("features")[position] - low[position]) / span[position]


@dataclass(frozen=True, eq=False)
class FeatureMoments:
    """Ranges of all features, and mean and centred products of the daily ones, over some rows."""

    rows: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, copies: np.ndarray) -> Self:
        """Summarise a batch in which each row counts ``copies`` times."""
        daily = features[:, DAILY_SLICE]
        mean = np.average(daily, axis=0, weights=copies)
        centred = daily - mean
        products = (centred * copies[:, None]).T @ centred
        return cls(
            int(copies.sum()),
            features.min(axis=0),
            features.max(axis=0),
            mean,
            products,
        )

    def __add__(self, other: Self) -> Self:
        """Combine two summaries without cancellation (Chan, Golub and LeVeque, 1979)."""
        rows = self.rows + other.rows
        shift = other.mean - self.mean
        between = np.outer(shift, shift) * (self.rows * other.rows / rows)
        return type(self)(
            rows,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + shift * (other.rows / rows),
            self.products + other.products + between,
        )

    def preparation(self) -> Preprocessor:
        """Fit the scaling and the components. A constant feature is divided by 1."""
        span = np.where(self.high > self.low, self.high - self.low, 1.0)
        daily_low = self.low[DAILY_SLICE]
        daily_span = span[DAILY_SLICE]
        covariance = (
            self.products / np.outer(daily_span, daily_span) / max(self.rows - 1, 1)
        )
        variances, vectors = np.linalg.eigh(covariance)
        loadings = np.array(
            [_normalize_sign(vector) for vector in vectors.T[::-1][:PCA_COMPONENTS]]
        )
        centre = (self.mean - daily_low) / daily_span
        return Preprocessor(
            self.low, span, centre, loadings, variances[::-1].clip(min=0)
        )


def compute_feature_moments(
    rows: DataFrame, group: Column | str
) -> dict[Hashable, FeatureMoments]:
    """Summarise stored or checkpointed feature rows per group, of which there must be few."""

    def partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Hashable, FeatureMoments]]:
        return sum_by_key(
            (
                key,
                FeatureMoments.of(
                    list_array_to_matrix(batch["features"]), batch["copies"].to_numpy()
                ),
            )
            for key, batch in split_by(batches, "group")
        )

    copies = "copies" if "copies" in rows.columns else F.lit(1)
    return aggregate_summaries(
        rows.select(group, "features", copies).toDF("group", "features", "copies"),
        partial,
    )


def compute_feature_means(counted: DataFrame) -> np.ndarray:
    """Average each feature over stored or checkpointed rows, which weigh as their ``copies``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
        for batch in filter(len, batches):
            copies = batch["copies"].to_numpy()
            yield from {
                "rows": copies.sum(),
                "sums": copies @ list_array_to_matrix(batch["features"]),
            }.items()

    found = aggregate_summaries(
        counted.select("features", "copies"), lambda rows: sum_by_key(partial(rows))
    )
    return found["sums"] / found["rows"]


def fit_preprocessors(
    rows: DataFrame, group: Column | str
) -> dict[Hashable, Preprocessor]:
    """Fit one preparation per group that has rows. Counted rows weigh as their ``copies``."""
    return {
        key: moments.preparation()
        for key, moments in compute_feature_moments(rows, group).items()
    }


def fit_preprocessor(rows: DataFrame) -> Preprocessor:
    """Fit one preparation to all the rows."""
    fitted = fit_preprocessors(rows, F.lit("all"))
    if not fitted:
        raise ValueError(
            "there are no feature rows to fit the scaling and components on"
        )
    return fitted["all"]


def with_compact_inputs(
    rows: DataFrame, group: str, preparations: Mapping[Hashable, Preprocessor]
) -> DataFrame:
    """Replace ``features`` by ``inputs``, using the preparation of each row's group."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, batch in split_by(batches, group):
            inputs = preparations[key].compact(list_array_to_matrix(batch["features"]))
            yield batch.drop_columns(["features"]).append_column(
                "inputs", matrix_to_list_array(inputs)
            )

    kept = rows.drop("features").schema.toNullable().toDDL()
    return rows.mapInArrow(project, f"{kept}, inputs array<double>")


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Make the entry of largest magnitude positive; the first one decides a tie."""
    magnitudes = np.abs(vector)
    leading = np.argmax(magnitudes >= magnitudes.max() - 1e-12)
    return vector if vector[leading] > 0 else -vector
