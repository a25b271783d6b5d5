"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlens.plans.workspace import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    This cuts the lineage: what follows starts from the written files, so work
    done once is neither repeated nor lost with an executor.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
