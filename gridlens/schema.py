"""Names, families and schemas shared by every module."""

from __future__ import annotations

import re

from pyspark.sql import types as T

#: Key columns of the readings table.
ZONE = "zone"
DATETIME = "datetime"
KEY_COLUMNS = (ZONE, DATETIME)

#: Renewable generation columns (the dashboard's renewable family).
RENEWABLE = (
    "solar",
    "wind_onshore",
    "wind_offshore",
    "hydro_run_of_river",
    "hydro_water_reservoir",
    "biomass",
    "geothermal",
)

#: Fossil generation columns (the dashboard's fossil family).
FOSSIL = (
    "fossil_gas",
    "fossil_hard_coal",
    "fossil_oil",
    "fossil_coal_derived_gas",
)

SOLAR = "solar"
GAS = "fossil_gas"
LOAD = "load"
BALANCE = "cross_border_electricity_trading"
PUMPED = "hydro_pumped_storage"
SHARE = "renewable_share_of_generation"

#: Column names a series may not take: they would overwrite the key.
RESERVED_NAMES = ("", ZONE, DATETIME)

#: Default zone clock for hours and weekdays.
DEFAULT_TZ = "Europe/Rome"

#: Labels of the two day types.
WEEKDAY = "Weekday"
WEEKEND = "Weekend"

#: Dashboard periods, in days.
PERIODS = (1, 7, 30, 3650)

#: The feed's response document, with a column that captures unparsable text.
CORRUPT = "_corrupt_record"
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("unix_seconds", T.ArrayType(T.LongType())),
        T.StructField(
            "production_types",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("data", T.ArrayType(T.DoubleType())),
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

#: The same document read loosely: every field kept as its raw JSON text.
#: Used only to explain why a typed read failed.
PAYLOAD_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("unix_seconds", T.StringType()),
        T.StructField(
            "production_types",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("data", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

#: The landing log: one row per landed response file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_NOT_ALNUM = re.compile(r"[^a-z0-9]+")


def column_name(series_name: str) -> str:
    """Column that stores a feed series: lower-cased, non-alphanumeric runs
    made one ``_``, ``_`` trimmed (``Hydro Run-of-River`` -> ``hydro_run_of_river``)."""
    return _NOT_ALNUM.sub("_", series_name.lower()).strip("_")


def measure_columns(schema: T.StructType) -> list[str]:
    """Measure columns of a readings schema, in table order."""
    return [f.name for f in schema.fields if f.name not in KEY_COLUMNS and f.name != "ts__month"]
