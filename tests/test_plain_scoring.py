"""Test input validation for array-backed trees that score directly from feature columns."""

import pytest
from pyspark.errors import PySparkException
from shopsignal.operators.features import build_feature_array


@pytest.mark.parametrize("value", ["double(NULL)", "double('NaN')"])
def test_rejects_null_or_nan_features(spark, value):
    examples_df = spark.range(2).selectExpr(f"if(id = 0, 1D, {value}) AS x")
    with pytest.raises(PySparkException, match="null or NaN"):
        examples_df.select(build_feature_array(examples_df, ["x"])).collect()
