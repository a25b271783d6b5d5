"""Column expressions used by the operators; all built-in, codegen-friendly."""

from gridlens.functions.measures import (
    family_sum,
    gross_import,
    measure_or_null,
    round_half_up,
    safe_ratio,
)
from gridlens.functions.names import series_column
from gridlens.functions.time import (
    day_type,
    iso_weekday,
    local_hour,
    local_time,
    period_start,
    resolve_as_of,
    utc_month,
)

__all__ = [
    "day_type",
    "family_sum",
    "gross_import",
    "iso_weekday",
    "local_hour",
    "local_time",
    "measure_or_null",
    "period_start",
    "resolve_as_of",
    "round_half_up",
    "safe_ratio",
    "series_column",
    "utc_month",
]
