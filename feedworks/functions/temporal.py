"""Date and time parsing and time-zone conversion.

Parsing relies on the session zone being UTC (see ``feedworks.session.use_utc``):
text with ``Z`` or an offset becomes that instant, text without one is read as
a UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import strip_ws

# Accepted timestamp text: yyyy, yyyy-m or yyyy-m-d, the last optionally with
# a space or 'T' and h:m, h:m:s or h:m:s.ffffff, then optionally Z or +-hh:mm.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
    r")?)?$"
)
# Accepted date text: yyyy, yyyy-m, yyyy-m-d, the last optionally followed by
# a space or 'T' and anything.
DATE_TEXT = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_timestamp(c: Column) -> Column:
    """UTC timestamp from text in the standard layouts; anything else is NULL."""
    if_text = strip_ws(c.cast("string"))
    return F.when(if_text.rlike(TIMESTAMP_TEXT), if_text.try_cast("timestamp"))


def text_to_date(c: Column) -> Column:
    """Calendar date at the start of the text, without any zone shift."""
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def has_zone_suffix(c: Column) -> Column:
    """True when trimmed text ends in ``Z`` or an explicit offset."""
    return strip_ws(c).rlike(_ZONE_SUFFIX)


def is_utc_zone(zone: str | None) -> bool:
    """Blank, missing or UTC (any case) zones need no conversion."""
    return zone is None or not zone.strip() or zone.strip().upper() == "UTC"


def wall_time_to_utc(ts: Column, raw: Column, zone: str | None) -> Column:
    """Convert a timestamp parsed from zone-less text from ``zone`` to UTC.

    ``ts`` holds the wall time read as UTC; values whose text carried ``Z`` or
    an offset are already instants and are left alone.  A time skipped by the
    spring change takes the offset in force before it; a repeated autumn time
    takes the earlier (daylight) offset.
    """
    if is_utc_zone(zone):
        return ts
    return F.when(has_zone_suffix(raw), ts).otherwise(F.to_utc_timestamp(ts, zone.strip()))
