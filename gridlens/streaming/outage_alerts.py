"""Alerts while a feed is silent, raised although no file of it arrives.

Each active zone keeps three numbers as streaming state: its last sign of life,
and, while it is silent, since when and when the alert was raised. They change when a valid
response lands, and are checked at every tick of a clock, which reaches all
zones of the registry. So a silence shows without any input from its zone, and
even when no feed answers at all.

The stream appends an event when an alert is raised and another when it is
cleared. :func:`read_alerts` puts both into one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.operators.payloads import classify_payloads
from gridlens.schema import ZONE

ALERT_COLUMNS = (ZONE, "raised_at", "silent_since", "cleared_at")
_EVENT = "zone string, raised long, since long, cleared long"
_STATE = "last long, since long, raised long"


def every_minute(spark: SparkSession, delay: str = "1 minute") -> DataFrame:
    """A live clock, ``delay`` behind the time so that files landed by then have been listed."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.where(F.second("timestamp") == 0).select((F.col("timestamp") - F.expr(f"INTERVAL {delay}")).alias("at"))


def _follow(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Take a zone's new responses and ticks in time order; times are microseconds."""
    # Four numbers per response: a zone has as many as it was polled since the last batch.
    rows = np.concatenate([b[["at", "sign", "added", "allowed"]].to_numpy(np.int64) for b in batches])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    last, since, raised = state.get if state.exists else (int(rows[0, 2]), -1, -1)
    known, events = raised, []
    for at, sign, added, allowed in rows.tolist():
        last = max(last, added)
        if raised < 0 and at > last + allowed:
            since, raised = last, last + allowed
        # A listing seen before, or older than the last sign, says nothing new.
        if sign > last:
            last = sign
            if raised >= 0 and at <= last + allowed:
                events.append((key[0], raised, since, at))
                since = raised = -1
    if raised >= 0 and raised != known:
        events.append((key[0], raised, since, None))
    state.update((last, since, raised))
    found = pd.DataFrame(events, columns=["zone", "raised", "since", "cleared"])
    yield found.astype({"raised": "int64", "since": "int64", "cleared": "Int64"})


def outage_events(landed: DataFrame, clock: DataFrame, zones: DataFrame, missed_polls: int = 2) -> DataFrame:
    """Alerts raised and cleared, from a stream of landed responses and one of clock ticks (``at``).

    A zone is silent while more than ``missed_polls`` of its polling intervals
    have passed since the newest fetch of a valid response landed so far, or
    since it was added. Rejected responses are no sign of life. Responses should come in
    landing order from batch to batch; inside a batch any order will do. A tick says
    that all files landed by then have been read.
    """
    registry = zones.where("active").select(
        ZONE, F.unix_micros("added_at").alias("added"),
        (F.col("poll_minutes").cast("long") * missed_polls * 60_000_000).alias("allowed"),
    )
    signs = classify_payloads(landed).where("valid").select(
        ZONE, F.unix_micros("landed_at").alias("at"), F.unix_micros("fetched_at").alias("sign")
    ).join(registry, ZONE)
    # One check per zone and tick: as many rows as the registry has, every minute.
    nothing = F.lit(np.iinfo(np.int64).min).alias("sign")
    checks = clock.select(F.unix_micros("at").alias("at"), nothing).join(registry)
    events = signs.unionByName(checks).groupBy(ZONE).applyInPandasWithState(
        _follow, _EVENT, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    return events.select(
        ZONE, F.timestamp_micros("raised").alias("raised_at"), F.timestamp_micros("since").alias("silent_since"),
        F.timestamp_micros("cleared").alias("cleared_at"),
    )


def start_outage_alerts(
    landed: DataFrame, clock: DataFrame, zones: DataFrame, alerts: str, checkpoint: str,
    missed_polls: int = 2, processing_time: str = "1 minute", available_now: bool = False,
) -> StreamingQuery:
    """Append the events of :func:`outage_events` to the Parquet folder ``alerts``.

    Restart the stream after a change of the registry: zones added since then are
    watched from the next tick on, and state of the others goes on.
    """
    writer = outage_events(landed, clock, zones, missed_polls).writeStream.format("parquet")
    writer = writer.option("path", alerts).option("checkpointLocation", checkpoint).outputMode("append")
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per silence; ``cleared_at`` is null while it lasts."""
    events = spark.read.parquet(alerts)
    return events.groupBy(ZONE, "raised_at", "silent_since").agg(F.max("cleared_at").alias("cleared_at"))
