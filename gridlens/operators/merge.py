"""Merging new revisions into stored readings, as DataFrame algebra.

These are the logical steps of a load; :mod:`gridlens.sources.readings_table`
applies them to the touched partitions of the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.schema import DATETIME, KEY_COLUMNS, ZONE


def unrevised_rows(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Stored rows whose key no revision carries, unchanged.

    An anti-join on ``(zone, datetime)``: repeated stored rows stay repeated,
    and NULL instants always survive since NULL matches nothing. Spark
    broadcasts the revision keys when they are small and sort-merges otherwise.
    """
    keys = revisions.select(*KEY_COLUMNS)
    return stored.join(keys, list(KEY_COLUMNS), "left_anti")


def append_by_name(target: DataFrame, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bag union matched by name; columns missing on either side read NULL.

    The result has exactly ``columns``, in that order, measures as DOUBLE.
    """
    def aligned(df: DataFrame) -> DataFrame:
        out = []
        for c in columns:
            if c in df.columns:
                out.append(F.col(f"`{c}`"))
            else:
                kind = "string" if c == ZONE else "timestamp" if c == DATETIME else "double"
                out.append(F.lit(None).cast(kind).alias(c))
        return df.select(*out)

    return aligned(target).unionByName(aligned(batch))


def upsert(stored: DataFrame, revisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table after a load: touched keys replaced whole by their revision, the rest kept.

    A measure the revision lacks is NULL in the new row, and a NULL overwrites
    a stored value; nothing is coalesced with the old row.
    """
    return append_by_name(unrevised_rows(stored, revisions), revisions, columns)


def added_columns(stored_columns: Sequence[str], found: Sequence[str]) -> list[str]:
    """Names in ``found`` (in order) that match no stored column."""
    have = set(stored_columns)
    return [c for c in found if c not in have]


def evolve_schema(
    spark: SparkSession, stored: T.StructType, found: Sequence[str]
) -> DataFrame:
    """The measure columns a load adds: name, DOUBLE and 1-based place in the widened table."""
    names = [f.name for f in stored.fields if f.name != "ts__month"]
    new = added_columns(names, found)
    rows = [(c, "DOUBLE", len(names) + i + 1) for i, c in enumerate(new)]
    return spark.createDataFrame(rows, "column_name STRING, column_type STRING, position INT")


def load_summary(stored: DataFrame, revisions: DataFrame, after: DataFrame) -> DataFrame:
    """Per zone of the loaded table: keys written, replaced and added, and rows in total.

    ``rows_replaced`` counts revision keys that had at least one stored row. A
    zone the load didn't touch shows 0 written, replaced and added.
    """
    stored_keys = stored.select(*KEY_COLUMNS).where(F.col(DATETIME).isNotNull()).distinct()
    rev = revisions.select(*KEY_COLUMNS)
    replaced = rev.join(stored_keys, list(KEY_COLUMNS), "left_semi").groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("rows_replaced")
    )
    written = rev.groupBy(ZONE).agg(F.count(F.lit(1)).alias("rows_written"))
    totals = after.groupBy(ZONE).agg(F.count(F.lit(1)).alias("rows_total"))
    zero = F.lit(0).cast("bigint")
    out = totals.join(written, ZONE, "left").join(replaced, ZONE, "left")
    w = F.coalesce(F.col("rows_written"), zero)
    r = F.coalesce(F.col("rows_replaced"), zero)
    return out.select(
        ZONE,
        w.alias("rows_written"),
        r.alias("rows_replaced"),
        (w - r).alias("rows_added"),
        "rows_total",
    )
