"""Column expressions shared by the operators; all are JVM-side built-ins."""

from __future__ import annotations

from datetime import date, datetime
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def ntz(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal (midnight for a date)."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def on_or_after(ts: str | Column, day: date) -> Column:
    """The date part of ``ts`` is ``day`` or later; NULL fails.

    Written as a bound on the timestamp itself so the scan can skip row groups.
    """
    return F.col(ts) >= ntz(day) if isinstance(ts, str) else ts >= ntz(day)


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, read as UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), col)


def lag_hours(entered_at: str, contacted_at: str) -> Column:
    """Hours from a wall-clock contact time (taken as UTC) to the instant it was entered."""
    micros = F.unix_micros(F.col(entered_at)) - wall_clock_micros(contacted_at)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def code_map(mapping: dict, col: str | Column) -> Column:
    """Look ``col`` up in a literal map; NULL when absent or NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    key = F.col(col) if isinstance(col, str) else col
    return F.when(key.isNotNull(), F.try_element_at(pairs, key))


def first_token(col: str | Column, sep: str = "/") -> Column:
    """Text before the first ``sep``; the whole text when there is none; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(sep), F.lit(1))


def equals_ignoring_case(col: Column, text: str) -> Column:
    """Case-insensitive equality; spaces count and NULL fails."""
    return F.lower(col) == F.lit(text.lower())


def folded(col: str | Column) -> Column:
    """Text in lower case without surrounding white space, to compare what people typed."""
    return F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))


def local_wall_clock(instant_utc: datetime, zone: str) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied) of a UTC instant, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz(instant_utc))


def concat_key(*cols: str) -> Column:
    """Concatenation that is NULL when any part is NULL."""
    return F.concat(*[F.col(c) for c in cols])
