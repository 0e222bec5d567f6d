"""Time conventions of the feeds.

All stored times are Seoul wall clock (``TIMESTAMP_NTZ``), so nothing here
depends on the session time zone. Providers use three conventions for hour
24: air and water roll it over to midnight of the next day, solar keeps it on
the same day as ``00:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envmart.functions._cols import col

SEOUL = "Asia/Seoul"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_hour24(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text to a timestamp; ``24:00`` is midnight of the next day.

    NULL stays NULL; any other text that does not fit the pattern raises (ANSI).
    """
    c = col(c)
    is24 = c.endswith(" 24:00")
    text = F.when(is24, F.concat(F.substring(c, 1, 11), F.lit("00:00"))).otherwise(c)
    ts = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm"))
    return F.when(is24, F.timestamp_add("DAY", F.lit(1), ts)).otherwise(ts)


def parse_compact_hour(c: Column | str) -> Column:
    """``yyyyMMddHH`` text to a timestamp; hour 24 is midnight of the next day.

    NULL stays NULL. A malformed date or an hour above 24 raises.
    """
    c = col(c)
    day = F.to_timestamp_ntz(F.substring(c, 1, 8), F.lit("yyyyMMdd"))
    hour = F.substring(c, 9, 2).cast("int")
    ok = (F.length(c) == 10) & (hour >= 0) & (hour <= 24)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        ok, F.timestamp_add("HOUR", hour, day)
    ).otherwise(F.raise_error(F.concat(F.lit("bad yyyyMMddHH value: "), c)).cast("timestamp_ntz"))


def hour_label(c: Column | str) -> Column:
    """Trade hour number to ``HH:00:00``; hour 24 becomes ``00:00:00`` of the same day."""
    c = col(c)
    h = F.pmod(c.cast("int"), F.lit(24))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string("%02d:00:00", h))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text (or number) to a date; an invalid date raises."""
    return F.to_date(col(c).cast("string"), "yyyyMMdd")


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant (``TIMESTAMP``) as UTC wall clock, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), F.expr(_EPOCH_NTZ))


def seoul_wall_clock(ts: Column | str) -> Column:
    """An instant (``TIMESTAMP``) as Seoul wall clock (``TIMESTAMP_NTZ``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(SEOUL), utc_wall_clock(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` (wall clocks), rounded down, possibly negative."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    per_hour = F.lit(3_600_000_000)
    return ((micros - F.pmod(micros, per_hour)) / per_hour).cast("long")


def look_back(c: Column | str, n: int, unit: str) -> Column:
    """``c`` minus ``n`` units; months clamp to the month end."""
    c = col(c)
    unit = unit.upper()
    if unit == "MONTH":
        return F.add_months(c, -n)
    return F.timestamp_add(unit, F.lit(-n), c)



def wall_clock_literal(value):
    """A literal for a value read back from a wall-clock column.

    A naive ``datetime`` becomes a ``TIMESTAMP_NTZ`` literal, so comparing it
    with a wall-clock column involves no time zone; other values pass to
    ``lit`` unchanged.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'")
    return F.lit(value)
