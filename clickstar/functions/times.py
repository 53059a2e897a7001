"""Event instants and visitor-local calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.columns import UNKNOWN, _as_col, lenient_integral
from clickstar.functions.network import let

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: instants outside the years
# 1-9999 are treated as unreadable.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Visitor wall clock: yyyy-MM-dd H:mm:ss with a one- or two-digit hour.
_LOCAL_TIME = r"^(?!0000)(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):([0-5]\d):([0-5]\d)\z"


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Whole epoch seconds (read leniently, 64-bit) as a TIMESTAMP; NULL outside years 1-9999."""
    return let(lenient_integral(c, "bigint"), lambda secs: F.when(
        secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs)))


def time_key(local_time: Column | str) -> Column:
    """The time dimension key: the raw local-time text, or 'Unknown' when NULL or empty."""
    c = _as_col(local_time)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)


def parse_local_time(text: Column | str) -> Column:
    """A visitor wall clock read strictly as yyyy-MM-dd H:mm:ss, as TIMESTAMP_NTZ.

    Four-digit year, two-digit month, day, minute and second, hour 0-23 in one or two digits and
    a real calendar date; anything else (including 'Unknown') gives NULL.
    """
    c = _as_col(text)

    def build(p: Column) -> Column:
        return F.try_make_timestamp_ntz(*[p[i].cast("int") for i in range(6)])

    # One format check, then one split whose pieces are bound once (see network.let).
    return F.when(c.rlike(_LOCAL_TIME), let(F.split(c, "[- :]"), build))


def calendar_columns(local_ts: Column | str) -> dict[str, Column]:
    """Calendar attributes of a wall-clock time: year, quarter, month, ISO week, day, hour,
    English day name, and a weekend flag that is false when the time is NULL."""
    ts = _as_col(local_ts)
    return {
        "year": F.year(ts),
        "quarter": F.quarter(ts),
        "month": F.month(ts),
        "week": F.weekofyear(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "is_weekend": F.coalesce(F.weekday(ts) >= 5, F.lit(False)),
    }
