"""Compare tables as multisets of rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a DataFrame to pandas, converting array values to NumPy arrays."""
    return df.toArrow().to_pandas()


def to_matrix(arrays: pd.Series) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix."""
    return np.stack(arrays.to_list())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns and rows, ignoring row order. The tolerance applies only to floats."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_scalar(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        while pa.types.is_list(actual_col.type):
            lengths = [
                pc.list_value_length(col).to_pylist()
                for col in (actual_col, expected_col)
            ]
            assert lengths[0] == lengths[1], f"the arrays of {name} differ in length"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        expected_col = expected_col.cast(actual_col.type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {[(a, b) for a, b in pairs if a != b][:5]}")


def _to_arrow(data) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else data.to_arrow_table()


def _is_exact_scalar(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))
