"""Extraction-time texts and run timestamps.

An extraction time is written ``ddMMyy?HHmmss``: day, month, two-digit year in
2000-2099, one separator character of any kind, then hour, minute and second.
Anything else -- another length, a non-digit, or a date or time that does not
exist -- parses to null instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 13 characters: six ASCII digits, any one character, six ASCII digits.
_WELL_FORMED = r"(?s)\A[0-9]{6}.[0-9]{6}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extraction_time_text(c: Column | str) -> Column:
    """Normalised text ``dd/MM/20yy HH:mm:ss...`` of an extraction time; null under 11 characters.

    Built from slices of the raw text; characters from the 12th on are kept as the seconds.
    """
    t = _col(c)
    text = F.concat(
        F.substring(t, 3, 2), F.lit("/"), F.substring(t, 1, 2), F.lit("/20"), F.substring(t, 5, 2),
        F.lit(" "), F.substring(t, 8, 2), F.lit(":"), F.substring(t, 10, 2), F.lit(":"),
        F.substring(t, 12, 1 << 30),
    )
    return F.when(F.length(t) >= 11, text)


def extraction_time(c: Column | str) -> Column:
    """Parsed extraction time as a UTC timestamp, or null when malformed or impossible."""
    t = _col(c)

    def part(pos: int) -> Column:
        return F.substring(t, pos, 2).try_cast("int")

    parsed = F.try_make_timestamp(
        F.lit(2000) + part(5), part(3), part(1), part(8), part(10), part(12), F.lit("UTC")
    )
    # make_timestamp takes second 60 for the next minute.
    return F.when(t.rlike(_WELL_FORMED) & (part(12) < 60), parsed)


def malformed_time_reason(c: Column | str) -> Column:
    """Why a text does not parse: 'null', 'length', 'non_digit' or 'impossible'; null when it parses."""
    t = _col(c)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) != 13, F.lit("length"))
        .when(~t.rlike(_WELL_FORMED), F.lit("non_digit"))
        .when(extraction_time(t).isNull(), F.lit("impossible"))
    )


def _as_datetime(run_ts: dt.datetime | str) -> dt.datetime:
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts.replace(microsecond=0)


def run_timestamp(run_ts: dt.datetime | str) -> Column:
    """The run time as a timestamp literal in whole seconds (naive values are UTC)."""
    value = _as_datetime(run_ts)
    return F.make_timestamp(
        F.lit(value.year), F.lit(value.month), F.lit(value.day),
        F.lit(value.hour), F.lit(value.minute), F.lit(value.second), F.lit("UTC"),
    )


def run_timestamp_text(run_ts: dt.datetime | str) -> Column:
    """The run time as published text, ``yyyy-MM-dd HH:mm:ss``."""
    return F.lit(_as_datetime(run_ts).strftime("%Y-%m-%d %H:%M:%S"))


def run_timestamp_str(run_ts: dt.datetime | str) -> str:
    """The run time as a Python string, ``yyyy-MM-dd HH:mm:ss``."""
    return _as_datetime(run_ts).strftime("%Y-%m-%d %H:%M:%S")


def history_time(c: Column | str) -> Column:
    """A published ``processingDate`` (``yyyy-MM-dd HH:mm:ss`` with 0-3 fraction digits) as a UTC timestamp.

    The text carries no zone; a 'Z' suffix makes the cast independent of the session time zone.
    """
    return F.concat(_col(c), F.lit("Z")).try_cast("timestamp")
