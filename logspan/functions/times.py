"""Time of day as nanoseconds since midnight, read from and printed as clock text.

Log lines carry a clock time without date or zone, so times are longs rather than
timestamps.  Parsing accepts HH:mm, HH:mm:ss and HH:mm:ss.f with up to nine
fraction digits and nothing around it; anything else is NULL, never an error.
Printing gives the shortest exact clock form: HH:mm, HH:mm:ss, or a fraction of
3, 6 or 9 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid clock text: hour 00-23, minute and second 00-59, 0 to 9 fraction digits.
TIME_OF_DAY_REGEX = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?\z"

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_of_day(token: Column | str) -> Column:
    """bigint nanoseconds since midnight, NULL when ``token`` is not a valid clock time."""
    tok = _col(token)
    hours = F.substring(tok, 1, 2).cast("long")
    minutes = F.substring(tok, 4, 2).cast("long")
    seconds = F.when(F.length(tok) >= 8, F.substring(tok, 7, 2).cast("long")).otherwise(F.lit(0).cast("long"))
    fraction = F.rpad(F.substring(tok, 10, 9), 9, "0").cast("long")
    value = ((hours * 60 + minutes) * 60 + seconds) * NANOS_PER_SECOND + fraction
    return F.when(tok.rlike(TIME_OF_DAY_REGEX), value)


def format_time_of_day(ns: Column | str) -> Column:
    """string: the shortest exact clock text of a time of day in nanoseconds."""
    v = _col(ns)
    secs = F.floor(v / NANOS_PER_SECOND).cast("long")
    frac = F.pmod(v, F.lit(NANOS_PER_SECOND))
    hh_mm = F.format_string("%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60))
    hh_mm_ss = F.format_string("%s:%02d", hh_mm, F.pmod(secs, F.lit(60)))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when((F.pmod(secs, F.lit(60)) == 0) & (frac == 0), hh_mm)
        .when(frac == 0, hh_mm_ss)
        .when(F.pmod(frac, F.lit(1_000_000)) == 0, F.format_string("%s.%03d", hh_mm_ss, (frac / 1_000_000).cast("long")))
        .when(F.pmod(frac, F.lit(1_000)) == 0, F.format_string("%s.%06d", hh_mm_ss, (frac / 1_000).cast("long")))
        .otherwise(F.format_string("%s.%09d", hh_mm_ss, frac))
    )
