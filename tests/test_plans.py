"""Plan properties: pushed filters, pruned partitions, no Python evaluation, zone independence."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens.operators import  profiles
from payload_fixtures import at, row

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 1, tzinfo=UTC)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    rows = [
        (z, dt.datetime(2024, m, d, h, tzinfo=UTC), float(h), float(d), 10.0 + h, 50.0, -3.0 + h)
        for z in ("a", "b") for m in (1, 2) for d in (1, 15) for h in (0, 11, 12, 23)
    ]
    df = spark.createDataFrame(
        rows,
        "zone STRING, datetime TIMESTAMP, solar DOUBLE, fossil_gas DOUBLE, load DOUBLE, "
        "renewable_share_of_generation DOUBLE, cross_border_electricity_trading DOUBLE",
    )
    path = str(tmp_path_factory.mktemp("plans") / "flat")
    df.write.parquet(path)
    return spark.read.parquet(path), df


def test_period_bound_reaches_the_scan(readings):
    r, _ = readings
    text = plan(profiles.solar_vs_load(r, 7, AS_OF))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in text
    assert "ReadSchema: struct<zone:string,datetime:timestamp,solar:double,load:double>" in text
