"""Query result fixtures shared by several test modules."""

import pandas as pd
import pytest

from tests.support.compare import to_pandas
from vouchercast.queries import preparation, sampling


@pytest.fixture(scope="module")
def halves(spark, data_dir) -> pd.DataFrame:
    return to_pandas(sampling.holdout_split(spark, data_dir))


@pytest.fixture(scope="module")
def prepared(spark, data_dir) -> pd.DataFrame:
    return to_pandas(preparation.prepare_model_inputs(spark, data_dir))
