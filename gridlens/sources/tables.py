"""Readers for a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (schema from the Parquet footers)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings export ``grid_readings``: zone, datetime and one DOUBLE per measure."""
    return read_table(spark, folder, "grid_readings")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log ``grid_payloads``: one row per landed response file."""
    return read_table(spark, folder, "grid_payloads")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone registry ``grid_zones``."""
    return read_table(spark, folder, "grid_zones")
