"""Time parsing and rendering that never depends on the session time zone.

``date_format`` renders in the session zone, and shifting with ``to_utc_timestamp``
breaks around daylight-saving gaps. Rendering here is done with integer arithmetic on
epoch milliseconds instead, so the same instant always gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
# Instants rendered with a four-digit year: 0001-01-01T00:00:00Z up to 9999-12-31T23:59:59.999Z.
MIN_RENDER_MILLIS = -62_135_596_800_000
MAX_RENDER_MILLIS = 253_402_300_800_000

# Accepted datetime texts: 'yyyy-MM-ddTHH:mm:ss[.fff]Z' and 'yyyy-MM-dd HH:mm:ss[.fff]'.
_ISO_Z = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)Z$"
_SPACED = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)$"
_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def _pad(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def iso_from_millis(millis: Column) -> Column:
    """Epoch milliseconds (BIGINT) as 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC."""
    ms_of_day = F.pmod(millis, F.lit(MILLIS_PER_DAY))
    day = ((millis - ms_of_day) / F.lit(MILLIS_PER_DAY)).cast("int")
    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        _pad(F.floor(ms_of_day / 3_600_000), 2),
        F.lit(":"),
        _pad(F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000), 2),
        F.lit(":"),
        _pad(F.floor(F.pmod(ms_of_day, F.lit(60_000)) / 1_000), 2),
        F.lit("."),
        _pad(F.pmod(ms_of_day, F.lit(1_000)), 3),
        F.lit("Z"),
    )
    in_range = (millis >= F.lit(MIN_RENDER_MILLIS)) & (millis < F.lit(MAX_RENDER_MILLIS))
    return F.when(in_range, text)


def iso_utc(ts: Column) -> Column:
    """A TIMESTAMP rendered as 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC (milliseconds truncated)."""
    return iso_from_millis(F.unix_millis(ts))


def epoch_seconds_to_iso(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE, fraction allowed) as ISO-8601 UTC text with milliseconds.

    Milliseconds are truncated, like ``new Date(s * 1000).toISOString()``.
    """
    millis = F.floor(seconds * F.lit(1000.0))
    safe = F.when(
        (seconds * 1000.0 >= F.lit(float(MIN_RENDER_MILLIS)))
        & (seconds * 1000.0 < F.lit(float(MAX_RENDER_MILLIS))),
        millis,
    )
    return iso_from_millis(safe)


def parse_utc_datetime(text: Column) -> Column:
    """Read 'yyyy-MM-ddTHH:mm:ss[.f]Z' or 'yyyy-MM-dd HH:mm:ss[.f]' as a UTC instant.

    Any other text, and impossible dates, give NULL. The session time zone is never used:
    both forms are rewritten to carry an explicit 'Z' before parsing.
    """
    iso = F.when(text.rlike(_ISO_Z), text).when(
        text.rlike(_SPACED), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    )
    return F.try_to_timestamp(iso, F.lit(_PARSE_PATTERN))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as an instant: with its own zone offset, or as UTC without one.

    A date alone is its first moment. Other text gives NULL.
    """
    timed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(timed.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), timed).otherwise(F.concat(timed, F.lit("Z")))
    return F.when(timed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), zoned.try_cast("timestamp"))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date (INT)."""
    millis = F.unix_millis(ts)
    return ((millis - F.pmod(millis, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")


def utc_date_text(ts: Column) -> Column:
    """The instant's UTC calendar date as 'yyyy-MM-dd'."""
    return F.substring(iso_utc(ts), 1, 10)
