"""Tests that custom stages work in MLlib pipelines and survive a save/load round trip."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array

from tests.support.brute_force import ReferencePreprocessor
from tests.support.compare import to_pandas, to_matrix
from tests.support.samples import make_counted_df, random_features
from vouchercast.models.stages import FeaturePreprocessor


def test_saved_pipeline_preprocesses_features_for_mllib_classifier(spark, tmp_path):
    features = random_features(300)
    copies = np.arange(300) % 3 + 1
    df = make_counted_df(spark, features, features[:, 0] > 0.5, copies)
    preprocessor = FeaturePreprocessor(weightCol="copies", outputCol="compact")
    classifier = LogisticRegression(featuresCol="compact", labelCol="used", maxIter=10)
    Pipeline(stages=[preprocessor, classifier]).save(f"{tmp_path}/plan")
    Pipeline.load(f"{tmp_path}/plan").fit(df).save(f"{tmp_path}/fitted")

    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(df).orderBy("userid")
    actual = to_pandas(
        scored_df.select(
            "used", "prediction", vector_to_array("compact").alias("compact")
        )
    )
    expected = ReferencePreprocessor(features.repeat(copies, axis=0)).compact(features)
    np.testing.assert_allclose(to_matrix(actual.compact), expected, atol=1e-9)
    assert (actual.used == actual.prediction).mean() > 0.95
