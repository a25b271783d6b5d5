"""Entry points over a folder of tables: one ``(spark, data_dir)`` function per report.

``data_dir`` holds ``grid_readings.parquet``, ``grid_payloads.parquet`` and
``grid_zones.parquet``. Report parameters take their dashboard defaults:
the 30-day period, the report clock from
:func:`gridlens.functions.time.resolve_as_of` (the snapshot's horizon unless
``gridlens.asOf`` is set), the Europe/Rome clock for hours and weekdays.
Jobs that load data write their tables into a fresh folder under the
session's ``spark.checkpoint.dir`` and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.time import resolve_as_of
from gridlens.operators import feed_history, headlines, merge, payloads, periods, profiles, quality, rollup, series
from gridlens.plans import dashboard
from gridlens.plans.ingest import ingest
from gridlens.plans.workspace import fresh_folder, spread
from gridlens.schema import LANDING_SCHEMA, measure_columns
from gridlens.sources.hourly_table import HourlyTable
from gridlens.sources.readings_table import ReadingsTable, create_table
from gridlens.sources.tables import read_payloads, read_readings, read_zones
from gridlens.streaming.ingest_stream import ANY_AGE, StreamPaths, read_status, start_stream_ingest
from gridlens.streaming.outage_alerts import read_alerts, start_outage_alerts

#: Default dashboard period, in days.
DAYS = 30
#: Default number of rows or hours in top-k reports.
TOP_ROWS = 3
TOP_HOURS = 5
#: Default spacing beyond which consecutive readings count as a gap.
MAX_GAP_MINUTES = 60
#: Default landing delay beyond which a file counts as late.
LATE_MINUTES = 60


def _period(spark: SparkSession, data_dir: str):
    r = read_readings(spark, data_dir)
    return r, resolve_as_of(spark, r, None)


# -- per-reading series --------------------------------------------------------

def trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the last 30 days, whole."""
    r, as_of = _period(spark, data_dir)
    return periods.trailing_days(r, DAYS, as_of)


def zero_solar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 days' readings with solar at zero or missing."""
    r, as_of = _period(spark, data_dir)
    return periods.zero_solar_rows(r, DAYS, as_of)


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable, fossil and import MW per reading of the last 30 days."""
    r, as_of = _period(spark, data_dir)
    return series.generation_mix(r, DAYS, as_of)


def border_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed cross-border balance per reading of the last 30 days."""
    r, as_of = _period(spark, data_dir)
    return series.border_balance(r, DAYS, as_of)


def trade_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade size and direction per reading of the last 30 days."""
    r, as_of = _period(spark, data_dir)
    return series.trade_direction(r, DAYS, as_of)


def local_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall time, hour, weekday and day type of every reading."""
    return series.local_time_rows(read_readings(spark, data_dir))


# -- profiles ------------------------------------------------------------------

def renewable_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feed renewable share by local hour, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return profiles.renewable_share_by_hour(r, DAYS, as_of)


def solar_vs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load and solar by local hour and solar's cover of demand, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return profiles.solar_vs_load(r, DAYS, as_of)


def daytime_solar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar against demand for local hours 10-16 over all history."""
    return profiles.daytime_solar_coverage(read_readings(spark, data_dir))


def load_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand by local hour, weekdays against weekends, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return profiles.load_by_day_type(r, DAYS, as_of)


def night_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gas, renewable, import and pumped MW when solar is zero, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return profiles.night_mix(r, DAYS, as_of)


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last instant and row count per zone."""
    return profiles.data_coverage(read_readings(spark, data_dir))


def cleanest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cleanest local hours per zone over all history."""
    return profiles.cleanest_hours(read_readings(spark, data_dir), TOP_HOURS)


# -- headlines -----------------------------------------------------------------

def period_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share of generation per zone, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.period_renewable_share(r, DAYS, as_of)


def weekend_load_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much less weekends use than weekdays, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.weekend_load_gap(r, DAYS, as_of)


def load_curve_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and weekend load curves side by side, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.load_curve_pivot(r, DAYS, as_of)


def night_mix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The night mix as labelled rows, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.night_mix_long(r, DAYS, as_of)


def cleanest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleanest local hour per zone, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.cleanest_hour(r, DAYS, as_of)


def peak_solar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour 10-16 where solar covers most of demand, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.peak_solar_coverage(r, DAYS, as_of)


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak of the mean demand curve per zone, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.peak_demand(r, DAYS, as_of)


def country_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share of generation per country over the last 30 days."""
    r, as_of = _period(spark, data_dir)
    return headlines.country_renewable_share(r, read_zones(spark, data_dir), DAYS, as_of)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the newest reading's time, share, demand and balance."""
    return headlines.latest_status(read_readings(spark, data_dir))


def status_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the dashboard's top line with trade size and direction."""
    return headlines.status_headline(read_readings(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the three newest readings with all columns."""
    return headlines.latest_rows(read_readings(spark, data_dir), TOP_ROWS)


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table's columns and types in table order."""
    return headlines.describe_readings(spark, read_readings(spark, data_dir))


# -- multi-answer dashboards ----------------------------------------------------

def sustainability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share, cleanest hour and best solar coverage per zone, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return dashboard.sustainability_summary(r, DAYS, as_of)


def consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand peak and weekend gap per zone, last 30 days."""
    r, as_of = _period(spark, data_dir)
    return dashboard.consumption_summary(r, DAYS, as_of)


def profiles_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profiles for the 1, 7, 30 and 3650-day periods."""
    r, as_of = _period(spark, data_dir)
    return dashboard.profiles_all_periods(r, as_of)


def period_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers per zone for the 1, 7, 30 and 3650-day periods."""
    r, as_of = _period(spark, data_dir)
    return dashboard.period_dashboard(r, as_of)


# -- quality -------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by several readings and their number of distinct versions."""
    return quality.duplicate_keys(read_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes of more than an hour in each zone's readings."""
    return quality.reading_gaps(read_readings(spark, data_dir), MAX_GAP_MINUTES)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per zone and measure column."""
    return quality.null_rates(read_readings(spark, data_dir))


def zone_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each active zone's newest reading at the report clock."""
    r, as_of = _period(spark, data_dir)
    return quality.zone_staleness(read_zones(spark, data_dir), r, as_of)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of incomplete history per active zone, to be requested from the feed."""
    r, as_of = _period(spark, data_dir)
    return feed_history.backfill_plan(read_zones(spark, data_dir), r, as_of)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per zone of the readings."""
    return quality.quality_summary(read_readings(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of every measure per zone and UTC hour."""
    return quality.hourly_rollup(read_readings(spark, data_dir))


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values far outside what is usual for their zone, series, hour and type of day."""
    return quality.unusual_readings(read_readings(spark, data_dir))


def frozen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of four or more readings in which a series repeats one value."""
    return quality.frozen_series(read_readings(spark, data_dir))


# -- landed payloads -----------------------------------------------------------

def landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed response file once, body as landed."""
    return payloads.landed_payloads(read_payloads(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid or rejected, with the first broken rule, per landed payload."""
    return payloads.validate_payloads(read_payloads(spark, data_dir))


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payloads per zone and reason."""
    return payloads.rejections_by_reason(payloads.validate_payloads(read_payloads(spark, data_dir)))


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile publication lag per zone."""
    return payloads.feed_lag_percentiles(payloads.classify_payloads(read_payloads(spark, data_dir)))


def payload_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, repeats, rejections and late landings per zone."""
    return payloads.payload_quality_summary(
        payloads.classify_payloads(read_payloads(spark, data_dir)), LATE_MINUTES
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each active zone had no usable response for over two polling intervals, and why."""
    _, as_of = _period(spark, data_dir)
    validation = payloads.validate_payloads(read_payloads(spark, data_dir))
    return feed_history.poll_outages(read_zones(spark, data_dir), validation, as_of)


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and series, how much and how late the feed revises published values."""
    return feed_history.revision_drift(read_payloads(spark, data_dir))


def _decoded(spark: SparkSession, data_dir: str, once: bool = False):
    """Valid payloads decoded into the stored columns plus any new ones.

    ``once`` removes repeated listings first; revisions, the columns found and
    the unrevised rows are the same either way, since a copy of a payload
    decodes to identical rows.
    """
    stored = read_readings(spark, data_dir)
    raw = read_payloads(spark, data_dir)
    classified = payloads.classify_payloads(payloads.landed_payloads(raw) if once else raw)
    found = payloads.discover_columns(classified)
    columns = measure_columns(stored.schema)
    columns += merge.added_columns(columns, found)
    return stored, found, columns, payloads.decode_rows(spread(classified), columns)


def decode_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per timestamp position of each valid payload."""
    return _decoded(spark, data_dir, once=True)[3]


def newest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision per zone and instant across all valid payloads."""
    _, _, columns, decoded = _decoded(spark, data_dir)
    return payloads.newest_revisions(decoded.drop("local_time"), columns)


def unrevised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings whose key no new revision carries."""
    stored, _, columns, decoded = _decoded(spark, data_dir)
    return merge.unrevised_rows(stored, payloads.newest_revisions(decoded, columns))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure columns a load of the landed payloads adds to the stored table.

    Records the widened schema in a fresh table folder seeded with the stored
    table's schema, then lists the added columns with their places.
    """
    stored, found, _, _ = _decoded(spark, data_dir)
    table = ReadingsTable(spark, fresh_folder(spark, "evolve") + "/readings")
    table.create_if_absent(stored.schema)
    before = table.schema()
    table.widen(found)
    return merge.evolve_schema(spark, before, found)


def _load(spark: SparkSession, data_dir: str):
    root = fresh_folder(spark, "ingest")
    return ingest(
        spark,
        read_payloads(spark, data_dir),
        f"{root}/readings",
        f"{root}/quarantine",
        base=read_readings(spark, data_dir),
    )


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load every landed payload into a copy of the stored table; the table after it."""
    return _load(spark, data_dir).table


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the newest revisions of all valid payloads."""
    return _load(spark, data_dir).table


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone counts of a bulk load of every landed payload."""
    return _load(spark, data_dir).summary


def maintain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly rollup after a bulk load, of which it renews only the hours it touches."""
    root = fresh_folder(spark, "rollup")
    table = create_table(spark, f"{root}/readings", read_readings(spark, data_dir))
    # Stored by the hour, it is sorted and rewritten in far fewer rows than there are series.
    hours = HourlyTable(spark, f"{root}/rollup", quality.hourly_values)
    hours.build(table)
    ingest(spark, read_payloads(spark, data_dir), table.path, f"{root}/quarantine", summaries=[hours])
    return rollup.with_values(quality.by_series(hours.read()))


# -- streaming -----------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, reports: bool = False) -> StreamPaths:
    root = fresh_folder(spark, "stream")
    base = read_readings(spark, data_dir)
    paths = StreamPaths(
        table=f"{root}/readings",
        quarantine=f"{root}/quarantine",
        status=f"{root}/status",
        checkpoint=f"{root}/checkpoint",
        reports=f"{root}/reports" if reports else None,
    )
    q = start_stream_ingest(
        spark,
        f"{data_dir}/grid_payload[s].parquet",  # as a pattern, one file and a folder of them read alike
        paths,
        available_now=True,
        base=base,
        as_of=resolve_as_of(spark, base, None) if reports else None,
    )
    q.awaitTermination()
    return paths


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after streaming every landed payload in landing order."""
    return ReadingsTable(spark, _stream(spark, data_dir).table).read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads a streaming load rejected, with reason and body."""
    from gridlens.plans.ingest import read_quarantine

    return read_quarantine(spark, _stream(spark, data_dir).quarantine)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-status table a streaming load keeps current."""
    return read_status(spark, _stream(spark, data_dir).status)


def stream_period_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard of all zones and periods that a streaming load keeps current."""
    return dashboard.read_report(spark, _stream(spark, data_dir, reports=True).reports, "period_dashboard")


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of all silences of active zones, as a stream raises and clears them.

    The landed responses are streamed first; then the clock, which stands still
    meanwhile, moves on to the report clock, and zones silent by then are reported.
    """
    _, as_of = _period(spark, data_dir)
    root = fresh_folder(spark, "alerts")
    tick = spark.range(1).select(F.lit(as_of).alias("at"))
    tick.limit(0).write.parquet(f"{root}/clock")
    for moved in (False, True):
        if moved:
            tick.write.mode("append").parquet(f"{root}/clock")
        landed = spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", ANY_AGE)
        landed = landed.parquet(f"{data_dir}/grid_payload[s].parquet").where(F.col("landed_at") <= F.lit(as_of))
        clock = spark.readStream.schema(tick.schema).parquet(f"{root}/clock")
        start_outage_alerts(
            landed, clock, read_zones(spark, data_dir), f"{root}/events", f"{root}/checkpoint", available_now=True
        ).awaitTermination()
    return read_alerts(spark, f"{root}/events")
