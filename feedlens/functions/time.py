"""Time bucketing in UTC and the corpus' wall-clock date text.

Buckets are computed from microseconds since the epoch, so they are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_to(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts`` (the 1-hour tumbling window)."""
    return F.timestamp_micros(_floor_to(ts, MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date((_floor_to(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY))
                                 .cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23, of an instant."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
            / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_iso_text(ts: Column) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The six fraction digits are omitted when the fraction is zero.
    """
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1_000_000))
    seconds = ((micros - fraction) / F.lit(1_000_000)).cast("long")
    return F.concat(
        _utc_wall_text(seconds),
        F.when(fraction != 0,
               F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))
        .otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def _utc_wall_text(epoch_seconds: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` of epoch seconds, in UTC, from date arithmetic."""
    days = F.floor(epoch_seconds / F.lit(86_400)).cast("int")
    secs = F.pmod(epoch_seconds, F.lit(86_400))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
                    F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss)


# English month abbreviations, in calendar order, as the corpus writes them.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# English weekday abbreviations; the weekday is required but not checked.
WEEKDAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# A time-zone abbreviation: a space followed by three capitals, deleted unapplied.
ZONE_PATTERN = r" [A-Z]{3}"

CORPUS_DATE_PATTERN = (
    r"^(" + "|".join(WEEKDAY_ABBREVIATIONS) + r") ("
    + "|".join(MONTH_ABBREVIATIONS)
    + r") (\d{1,2}) (\d{2}):(\d{2}):([0-5]\d) (\d{4})\z"
)


def corpus_wall_time(date_text: Column) -> Column:
    """Corpus date text such as ``Sun Apr 06 22:19:45 PDT 2025`` as wall time.

    Every space followed by three capitals (the zone) is deleted without being
    applied; the rest must read ``Www Mmm d HH:mm:ss yyyy`` with English
    abbreviations and a day of one or two digits. The weekday is not checked
    against the date. Anything else, or an impossible date, gives null. The
    result is a ``timestamp_ntz`` built from the fields, so no session time
    zone (and no daylight-saving gap) can shift it.
    """
    cleaned = F.regexp_replace(date_text, ZONE_PATTERN, "")
    month_number = F.create_map(*[
        x for i, name in enumerate(MONTH_ABBREVIATIONS)
        for x in (F.lit(name), F.lit(i + 1))
    ])

    def part(i: int) -> Column:
        return F.regexp_extract(cleaned, CORPUS_DATE_PATTERN, i)

    return F.when(
        cleaned.rlike(CORPUS_DATE_PATTERN),
        F.try_make_timestamp_ntz(
            part(7).cast("int"), month_number[part(2)], part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("int"),
        ),
    )
