"""Timestamp parsing and differences for zoneless event times.

Uploaded times are text.  Three layouts are accepted, after stripping blanks:

* ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits,
* the same with ``T`` between date and time,
* ``M/d/yyyy H:mm`` (month first).

A caller can name further layouts as Spark datetime patterns.  Anything else, and
impossible dates such as 30 February, give null.  Parsing
never raises under ANSI mode and does not depend on the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import strip_blank

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$"
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse text by a Spark datetime pattern without a zone, whatever the session's zone; null if it does not fit."""
    at_utc = F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit(f"{pattern} VV"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(at_utc), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_event_time(col: Column, formats: Sequence[str] = ()) -> Column:
    """Parse upload time text into ``timestamp_ntz``; unreadable text gives null.

    ``formats`` are tried in order on text in none of the usual layouts.

    The text's shape is checked with a regular expression first; a matching
    text is then cast, which is exact, zone-free and returns null for
    impossible dates.  The month-first layout is rewritten into the ISO order
    before the cast.
    """
    text = strip_blank(col)
    iso = text.try_cast("timestamp_ntz")
    us = F.regexp_replace(text, US_PATTERN, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
    plain = F.when(col.rlike(ISO_PATTERN), col.try_cast("timestamp_ntz"))  # most text needs no stripping
    usual = plain.when(text.rlike(ISO_PATTERN), iso).when(text.rlike(US_PATTERN), us)
    if not formats:
        return usual
    others = F.coalesce(*[parse_with_pattern(text, pattern) for pattern in formats])
    return usual.when(~text.rlike(ISO_PATTERN) & ~text.rlike(US_PATTERN), others)


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


US_PER_SEC = 1_000_000.0
US_PER_MIN = 60_000_000.0
US_PER_HOUR = 3_600_000_000.0
