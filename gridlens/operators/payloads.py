"""Landed feed responses: validation, series discovery, wide decoding, revisions.

A response document carries a time axis (``unix_seconds``) and named series
whose ``data`` arrays line up with it by position. Decoding is done row-wise
with higher-order array functions: each payload row is turned into its wide
rows by zipping the time axis with one array per known column and exploding,
so decoding needs no shuffle and never materialises a long (series, value)
form. Only the distinct column names travel to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.names import series_column
from gridlens.functions.time import local_time
from gridlens.schema import (
    CORRUPT,
    DATETIME,
    DEFAULT_TZ,
    PAYLOAD_SCHEMA,
    RESERVED_NAMES,
    ZONE,
)

#: Validation rules in the order they are checked; the first failing one is the reason.
REASONS = (
    "bad_json",
    "missing_field",
    "null_timestamp",
    "timestamp_range",
    "missing_name",
    "reserved_name",
    "non_numeric",
    "length_mismatch",
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
}
#: A body set between these is one element if it is one document and nothing else.
_BEFORE, _AFTER = '{"d": [', "]}"
_ALONE = "d ARRAY<STRUCT<deprecated: STRING>>, _corrupt_record STRING"
#: Signs of a name that is not a string and of a quoted word that would be read as a number.
#: They may stand in fields that do not matter, so bodies with either are looked at more closely.
_NAME_NOT_TEXT = r'"name"\s*:\s*[-0-9tf\[{]'
_QUOTED_NUMBER = r'[\[,]\s*"[+-]?(NaN|INF|Infinity)"\s*[,\]]'
_SERIES_KINDS = "production_types ARRAY<STRUCT<name: VARIANT, data: ARRAY<VARIANT>>>"
#: Epoch seconds of the years 1 to 9999, which timestamps can hold.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_TOP_TEXT = "unix_seconds STRING, production_types STRING, _corrupt_record STRING"
_SERIES_TEXT = "production_types ARRAY<STRUCT<name: STRING, data: STRING>>"

#: Narrow per-payload columns of a classification.
VALIDATION_COLUMNS = ("payload_id", "zone", "fetched_at", "valid", "reason", "n_timestamps")


def landed_payloads(raw: DataFrame) -> DataFrame:
    """Each landed file once: listings with the same ``payload_id`` are identical copies.

    One shuffle by id, with copies in one file removed before it.
    """
    return raw.dropDuplicates(["payload_id"])


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Add ``unix_seconds`` and ``production_types`` decoded from each body.

    Unparsable bodies and fields of the wrong type read as NULL; use
    :func:`classify_payloads` to learn why a payload cannot be loaded.
    """
    p = F.from_json(F.col("body"), PAYLOAD_SCHEMA, _JSON_OPTIONS)
    return raw.withColumn("_doc", p).select(
        *raw.columns,
        F.col("_doc")["unix_seconds"].alias("unix_seconds"),
        F.col("_doc")["production_types"].alias("production_types"),
    )


def epoch_to_local(df: DataFrame, column: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``datetime`` (the instant of epoch seconds in ``column``) and ``local_time``
    (its wall time in ``tz``); the instant itself is never shifted."""
    ts = F.timestamp_seconds(F.col(column))
    return df.withColumn(DATETIME, ts).withColumn("local_time", local_time(ts, tz))


def classify_payloads(raw: DataFrame) -> DataFrame:
    """Parse each listing's body with the feed schema and name the first rule it breaks.

    Adds ``_p`` (the typed document), ``reason`` (NULL when valid), ``valid``
    and ``n_timestamps``. The body is parsed once with the typed schema; only
    bodies whose typed read reported a failure are read a second time,
    loosely, to tell unparsable text from wrong field types and an absent
    ``data`` array from a non-numeric value.
    """
    body = F.col("body")
    typed = F.from_json(body, PAYLOAD_SCHEMA, _JSON_OPTIONS)
    step = raw.withColumn("_p", typed)
    p = F.col("_p")
    failed = p[CORRUPT].isNotNull()
    us, pt = p["unix_seconds"], p["production_types"]
    step = step.withColumn(
        "_top",
        F.when(failed & us.isNull() & pt.isNull(), F.from_json(body, _TOP_TEXT, _JSON_OPTIONS)),
    ).withColumn(
        "_loose",
        F.when(failed & pt.isNotNull(), F.from_json(body, _SERIES_TEXT)["production_types"]),
    ).withColumn(
        "_kinds",
        F.when(
            body.rlike(_NAME_NOT_TEXT) | body.rlike(_QUOTED_NUMBER),
            F.from_json(body, _SERIES_KINDS)["production_types"],
        ),
    )

    loose, kinds = F.col("_loose"), F.col("_kinds")

    def any_kind(test) -> Column:
        return F.coalesce(F.exists(kinds, test), F.lit(False))

    def raw_data(i: Column) -> Column:
        return F.ltrim(F.try_element_at(loose, i + F.lit(1))["data"])

    # Per series: "ok", "missing" (no data array) or "non_numeric"; projected
    # once, as two rules read it.
    step = step.withColumn(
        "_state",
        F.transform(
            pt,
            lambda s, i: F.when(s.isNull(), F.lit("missing"))
            .when(s["data"].isNotNull(), F.lit("ok"))
            .when(loose.isNotNull() & raw_data(i).startswith("["), F.lit("non_numeric"))
            .otherwise(F.lit("missing")),
        ),
    )
    state = F.col("_state")

    # Both fields unreadable after a reported failure: bad JSON unless a loose
    # read finds an object (then the fields merely have the wrong type).
    unreadable = failed & us.isNull() & pt.isNull()
    top = F.col("_top")
    alone = F.from_json(F.concat(F.lit(_BEFORE), body, F.lit(_AFTER)), _ALONE, _JSON_OPTIONS)
    step = step.withColumn("_alone", alone[CORRUPT].isNull() & (F.size(alone["d"]) == 1))
    bad_json = p.isNull() | ~F.coalesce("_alone", F.lit(False)) | (
        unreadable & (top.isNull() | top[CORRUPT].isNotNull())
    )
    missing = us.isNull() | pt.isNull() | F.exists(state, lambda x: x == F.lit("missing"))
    null_ts = F.exists(us, lambda t: t.isNull())
    far = F.exists(us, lambda t: ~t.between(*EPOCH_RANGE))
    no_name = F.exists(pt, lambda s: s["name"].isNull()) | any_kind(
        lambda s: F.schema_of_variant(s["name"]) != "STRING"
    )
    reserved = F.exists(pt, lambda s: series_column(s["name"]).isin(*RESERVED_NAMES))
    non_numeric = F.exists(state, lambda x: x == F.lit("non_numeric")) | any_kind(
        lambda s: F.exists(s["data"], lambda v: F.schema_of_variant(v) == "STRING")
    )
    mismatch = F.exists(pt, lambda s: F.size(s["data"]) != F.size(us))

    reason = F.when(bad_json, F.lit("bad_json"))
    for name, cond in zip(
        REASONS[1:], (missing, null_ts, far, no_name, reserved, non_numeric, mismatch), strict=True
    ):
        reason = reason.when(cond, F.lit(name))

    return (
        step.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("n_timestamps", F.when(us.isNotNull(), F.size(us)))
        .drop("_top", "_loose", "_kinds", "_state", "_alone")
    )


_NAMES_SCHEMA = "production_types ARRAY<STRUCT<name: STRING>>"


def with_document(classified: DataFrame, names_only: bool = False) -> DataFrame:
    """Re-attach the parsed document ``_p`` to classified rows that kept their body.

    ``names_only`` parses just the series names, which is all that series
    discovery needs. Rejected rows get no document.
    """
    schema = _NAMES_SCHEMA if names_only else PAYLOAD_SCHEMA
    doc = F.from_json(F.col("body"), schema, _JSON_OPTIONS if not names_only else {})
    return classified.withColumn("_p", F.when(F.col("valid"), doc))


def validate_payloads(raw: DataFrame) -> DataFrame:
    """One row per distinct payload: valid or not, the reason, and the time-axis length.

    Copies of a listing classify identically, so the narrow classification is
    de-duplicated rather than the multi-kilobyte bodies.
    """
    return classify_payloads(raw).select(*VALIDATION_COLUMNS).dropDuplicates(["payload_id"])


def _named_series(parsed: DataFrame) -> Column:
    """``[col]``: the storage column name of each series of a valid payload;
    NULL for a rejected payload."""
    named = F.transform(F.col("_p")["production_types"], lambda s: series_column(s["name"]))
    return F.when(F.col("valid"), named)


def series_first_seen(classified: DataFrame) -> DataFrame:
    """Each column name of valid payloads with where it first appears.

    Order of first appearance is by ``fetched_at``, then ``payload_id``, then
    place in ``production_types``. Rejected payloads generate no names.
    """
    named = classified.select(
        "fetched_at", "payload_id", F.posexplode(_named_series(classified)).alias("idx", "s")
    )
    first = F.min(F.struct("fetched_at", "payload_id", "idx"))
    return named.groupBy(F.col("s").alias("column_name")).agg(first.alias("first_seen"))


def discover_columns(classified: DataFrame) -> list[str]:
    """Column names found in valid payloads, in order of first appearance.

    Only the distinct names (a few dozen) are collected to the driver.
    """
    rows = series_first_seen(classified).collect()
    rows.sort(key=lambda r: (r["first_seen"]["fetched_at"], r["first_seen"]["payload_id"],
                             r["first_seen"]["idx"]))
    return [r["column_name"] for r in rows]


def decode_rows(
    classified: DataFrame,
    columns: Sequence[str],
    tz: str = DEFAULT_TZ,
    carry: Sequence[str] = ("payload_id", "zone", "fetched_at", "landed_at"),
    with_local_time: bool = True,
    prefix: str = "",
) -> DataFrame:
    """One wide row per time-axis position of each valid payload of ``classified``.

    ``columns`` are the measure columns to fill; a series fills the column of
    its name, the last series wins when several give one name, a column
    absent from a payload is NULL, and ``null``/NaN become NULL. Empty arrays
    give no rows; a time axis without series gives all-NULL rows; rejected
    payloads give none. ``local_time`` (the wall time in ``tz``) is added
    unless ``with_local_time`` is false, as a load does not store it.
    ``prefix`` sets the measures' names apart from those of the other columns.

    Validity gates the generator instead of a filter: a filter on a column
    derived from the parsed document would be pushed below the parse and
    evaluate it once per reference.
    """
    pt = F.col("_p")["production_types"]
    step = classified.select(
        *carry,
        F.when(F.col("valid"), F.col("_p")["unix_seconds"]).alias("_ts"),
        pt.alias("_pt"),
        F.reverse(F.transform(pt, lambda s: series_column(s["name"]))).alias("_rnames"),
    )
    empty = F.array().cast("array<double>")
    arrays = [F.col("_ts")]
    n = F.size(F.col("_pt"))
    for i, c in enumerate(columns):
        # position from the end of the last series stored in ``c`` (0 when absent)
        back = F.array_position(F.col("_rnames"), F.lit(c))
        data = F.when(back > 0, F.element_at(F.col("_pt"), (n - back + F.lit(1)).cast("int"))["data"])
        arrays.append(F.coalesce(data, empty).alias(f"_m{i}"))
    exploded = step.select(*carry, F.posexplode(F.arrays_zip(*arrays)).alias("pos", "_z"))
    ts = F.timestamp_seconds(F.col("_z")["_ts"])
    null = F.lit(None).cast("double")
    wall = [local_time(ts, tz).alias("local_time")] if with_local_time else []
    return exploded.select(
        *carry,
        F.col("pos").cast("int").alias("pos"),
        ts.alias(DATETIME),
        *wall,
        *[F.nanvl(F.col("_z")[f"_m{i}"], null).alias(prefix + c) for i, c in enumerate(columns)],
    )


def newest_revisions(
    decoded: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = ("fetched_at", "payload_id", "pos"),
    prefix: str = "",
    carry: Sequence[str] = ("payload_id", "fetched_at"),
) -> DataFrame:
    """Per ``(zone, datetime)``, the one decoded row a load writes, taken whole.

    The winner has the greatest ``order`` tuple (newest fetch, then payload id,
    then position); it is never merged cell by cell with other revisions.
    One partial aggregate per key: copies of a payload collapse map-side.
    ``prefix`` is that of the decoded measures; ``carry`` names the columns of
    the winner that are returned besides them.
    """
    best = F.max(
        F.struct(
            *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
            *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)],
            *[F.col(f"`{prefix}{c}`").alias(f"_m{i}") for i, c in enumerate(columns)],
        )
    )
    agg = decoded.groupBy(ZONE, DATETIME).agg(best.alias("_b"))
    b = F.col("_b")
    return agg.select(
        ZONE,
        DATETIME,
        *[b[f"_c{i}"].alias(c) for i, c in enumerate(carry)],
        *[b[f"_m{i}"].alias(c) for i, c in enumerate(columns)],
    )


def rejections_by_reason(validation: DataFrame) -> DataFrame:
    """Rejected payloads per zone and reason, with their first and last fetch."""
    rejected = validation.where(F.col("reason").isNotNull())
    return rejected.groupBy(ZONE, "reason").agg(
        F.count_distinct("payload_id").alias("n_payloads"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def feed_lag_percentiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile publication lag per zone, in minutes.

    The lag of a valid payload with a non-empty time axis is its fetch time
    minus its newest instant. Quantiles come from ``percentile_approx``, a
    mergeable sketch (rank error at most ``n / accuracy``) that aggregates
    partially per task, so a zone with most payloads is not one task's work.
    """
    p = F.col("_p")
    usable = F.col("valid") & (F.size(p["unix_seconds"]) > 0)
    lag = (F.unix_micros("fetched_at") / F.lit(1e6) - F.array_max(p["unix_seconds"])) / F.lit(60.0)
    lags = (
        classified.select("payload_id", ZONE, F.when(usable, lag).alias("lag_minutes"))
        .dropDuplicates(["payload_id"])
        .where(F.col("lag_minutes").isNotNull())
    )
    q = F.percentile_approx("lag_minutes", [0.5, 0.95], accuracy)
    agg = lags.groupBy(ZONE).agg(F.count(F.lit(1)).alias("n_payloads"), q.alias("_q"))
    return agg.select(
        ZONE,
        "n_payloads",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p95_minutes"),
    )


def payload_quality_summary(classified: DataFrame, late_minutes: int = 60) -> DataFrame:
    """One line per zone on the landed files: counts, repeats, rejections and late landings."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(60e6)
    per_file = classified.groupBy("payload_id", ZONE).agg(
        F.count(F.lit(1)).alias("_listings"),
        F.max("valid").alias("_valid"),
        F.max(delay).alias("_delay"),
    )
    agg = per_file.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_listings").alias("_rows"),
        F.count_if(F.col("_valid")).alias("n_valid"),
        F.count_if(~F.col("_valid")).alias("n_rejected"),
        F.count_if(F.col("_delay") > F.lit(float(late_minutes))).alias("n_late"),
        F.max("_delay").alias("max_delay_minutes"),
    )
    return agg.select(
        ZONE,
        "n_files",
        (F.col("_rows") - F.col("n_files")).cast("bigint").alias("n_repeats"),
        "n_valid",
        "n_rejected",
        "n_late",
        "max_delay_minutes",
    )
