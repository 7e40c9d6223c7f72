"""Preprocessing and ensemble scoring as ``pyspark.ml`` stages that support ML persistence.

The stages read the unscaled ``features`` array, so they can be combined with built-in MLlib stages:

    Pipeline(stages=[FeaturePreprocessor(), GBTClassifier(featuresCol="inputs", labelCol="used")])
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml import Model as FittedStage
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasFeaturesCol, HasOutputCol, HasWeightCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.models.model import Model, check_model_size, predict_mean_probability
from vouchercast.models.store import ModelStore
from vouchercast.operators.preparation import Preprocessor, fit_preprocessor
from vouchercast.runtime.arrow import matrix_to_list_array, list_array_to_matrix
from vouchercast.runtime.folders import Location


def probability_column(target: str) -> str:
    """Return the name of the :class:`EnsembleScorer` output column for a target's probability."""
    return f"probability_{target}"


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_numbers(Location(self.sparkSession, path) / "data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> "_HoldsNumbers":
        stage = super().load(path)
        stage.load_numbers(Location(self.sparkSession, path) / "data")
        return stage


class _HoldsNumbers(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for stages that persist non-Param state with ``save_numbers`` and ``load_numbers``."""

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)


class _PreprocessorParams(HasFeaturesCol, HasOutputCol, HasWeightCol):
    def __init__(self, **params: str):
        super().__init__()
        self._setDefault(outputCol="inputs")
        self._set(**params)


class FeaturePreprocessorModel(_PreprocessorParams, FittedStage, _HoldsNumbers):
    """Adds ``outputCol``: a vector of the scaled static features and the two components."""

    preparation: Preprocessor

    def using(self, preprocessor: Preprocessor) -> Self:
        """Set the fitted preprocessor (scaling and components) and return this stage."""
        self.preparation = preprocessor
        return self

    def save_numbers(self, data_dir: Location) -> None:
        """Save the preprocessor as JSON."""
        data_dir.publish_json(
            {name: array.tolist() for name, array in vars(self.preparation).items()}
        )

    def load_numbers(self, data_dir: Location) -> None:
        """Load the preprocessor from JSON."""
        arrays = {
            name: np.array(values) for name, values in data_dir.read_json().items()
        }
        self.using(Preprocessor(**arrays))

    def _transform(self, df: DataFrame) -> DataFrame:
        preprocessor = self.preparation

        def preprocess(features: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                preprocessor.compact(list_array_to_matrix(features))
            )

        inputs_col = F.arrow_udf(preprocess, "array<double>")(self.getFeaturesCol())
        return df.withColumn(self.getOutputCol(), array_to_vector(inputs_col))


class FeaturePreprocessor(
    _PreprocessorParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the min-max scaling and the components, with ``weightCol`` as optional frequency weights."""

    def _fit(self, df: DataFrame) -> FeaturePreprocessorModel:
        weight_col = self.getWeightCol() if self.isSet(self.weightCol) else F.lit(1)
        weighted_df = df.select(self.getFeaturesCol(), weight_col).toDF(
            "features", "copies"
        )
        return self._copyValues(
            FeaturePreprocessorModel().using(fit_preprocessor(weighted_df))
        )


class EnsembleScorer(Transformer, HasFeaturesCol, _HoldsNumbers):
    """Adds a :func:`probability_column` per target, averaged over that target's models.

    Each model applies its own preprocessor. Every target must have the same model families.
    """

    def __init__(self, models: Sequence[Model] = ()):
        super().__init__()
        self.models = list(models)

    @property
    def targets(self) -> list[str]:
        """The distinct targets that this stage scores."""
        return list(dict.fromkeys(model.target for model in self.models))

    def save_numbers(self, data_dir: Location) -> None:
        """Save the models as a model set, with a manifest of their families and targets."""
        ModelStore(data_dir / "models").add(self.models)
        families = list(dict.fromkeys(model.family for model in self.models))
        (data_dir / "members.json").publish_json(
            {"families": families, "targets": self.targets}
        )

    def load_numbers(self, data_dir: Location) -> None:
        """Load the models listed in the manifest."""
        self.models = ModelStore(data_dir / "models").load(
            **(data_dir / "members.json").read_json()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        check_model_size(sum(model.numbers for model in self.models))
        ensembles = {
            probability_column(target): [
                model for model in self.models if model.target == target
            ]
            for target in self.targets
        }

        def score(column: pa.Array) -> pa.Array:
            features = list_array_to_matrix(column)
            means = [
                predict_mean_probability(members, features)
                for members in ensembles.values()
            ]
            return pa.StructArray.from_arrays(means, list(ensembles))

        schema = ", ".join(f"{name} double" for name in ensembles)
        struct_col = next(iter(ensembles))
        scored_df = df.withColumn(
            struct_col, F.arrow_udf(score, schema)(self.getFeaturesCol())
        )
        return scored_df.withColumns(
            {name: F.col(struct_col)[name] for name in ensembles}
        )
