"""The JVM and Python series-name rules give the same column names."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.functions.names import series_column
from gridlens.schema import column_name

NAMES = st.text(
    alphabet=st.sampled_from(list("abcXYZ019 -_/.()'\"`éÄøß&%+") + ["\t", "Σ"]), max_size=24
)


@settings(max_examples=1, deadline=None)
@given(st.lists(NAMES, min_size=200, max_size=200))
def test_jvm_and_python_rules_agree(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    got = [r["c"] for r in df.select(series_column(F.col("name")).alias("c")).collect()]
    assert got == [column_name(n) for n in names]
