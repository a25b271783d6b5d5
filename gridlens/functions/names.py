"""Series name -> column name, as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_column(name: Column) -> Column:
    """The column a feed series is stored in.

    Lower-cases the name, turns each run of characters other than ``a``-``z``
    and ``0``-``9`` into one ``_`` and trims ``_`` from both ends; the same rule
    as :func:`gridlens.schema.column_name`, evaluated inside the JVM.
    """
    collapsed = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, "^_+|_+$", "")
