"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US 12-hour text as market update times are written, e.g. 6/22/2011 4:59:50 AM.
US_12H_FORMAT = "M/d/yyyy h:m:s a"
# Retail invoice time, e.g. 8/1/2023 16:33.
US_24H_MINUTE_FORMAT = "M/d/yyyy H:mm"
# Taxi pick-up and drop-off text.
ISO_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Freshness cutoff of the maintained rules: a date strictly after it is fresh.
FRESHNESS_CUTOFF = "2010-01-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: str | Column) -> Column:
    """Date part of US 12-hour text; text not matching the whole pattern gives NULL."""
    return F.try_to_date(_col(c), US_12H_FORMAT)


def is_fresh(c: str | Column, cutoff: str = FRESHNESS_CUTOFF) -> Column:
    """TRUE when the text parses to a date strictly after ``cutoff``; never NULL."""
    return F.coalesce(parse_us_date(c) > F.lit(cutoff).cast("date"), F.lit(False))


def parse_utc(c: str | Column, fmt: str) -> Column:
    """Parse wall-clock text as a UTC instant, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def epoch_seconds_text(c: str | Column) -> Column:
    """Integer epoch-seconds text as bigint; NULL when it does not parse."""
    return F.trim(_col(c)).try_cast("bigint")
