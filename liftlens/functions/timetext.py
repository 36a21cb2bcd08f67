"""Log time text: parsing, validation and canonical formatting.

Ad and answer times arrive as zone-less text ``M/D/YYYY H:M:S``, with or
without zero padding.  They are parsed straight into ``TIMESTAMP_NTZ`` from
their numeric fields, so the result never depends on the session time zone
and daylight-saving gaps cannot shift a value.

Text is *valid* when it is exactly that shape (1-2 digit month, day, hour,
minute and second, 4-digit year, single separators, nothing around it), the
date exists, the hour is 0-23 and minute and second are 0-59.  Invalid text
parses to NULL; :func:`is_bad_time_text` tells it apart from a NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(c) -> Column:
    """Parse log time text into ``TIMESTAMP_NTZ``; NULL for NULL or invalid text.

    The shape is checked with a regular expression; the text is then parsed
    with an explicit ``+00:00`` offset, which yields the instant of that wall
    clock in UTC whatever the session zone, and the instant is turned back
    into the wall clock with integer arithmetic.  Strict parsing rejects
    impossible dates, hour 24 and minute or second 60.
    """
    c = _col(c)
    instant = F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("M/d/yyyy H:m:sXXX"))
    return F.when(c.rlike(LOG_TIME_PATTERN), utc_wall_clock(instant))


def is_bad_time_text(text, parsed=None) -> Column:
    """True when ``text`` is non-NULL but not valid log time text."""
    text = _col(text)
    parsed = parse_log_time(text) if parsed is None else _col(parsed)
    return text.isNotNull() & parsed.isNull()


def format_log_time(ts) -> Column:
    """Write a ``TIMESTAMP_NTZ`` as zero-padded ``MM/dd/yyyy HH:mm:ss`` text."""
    ts = _col(ts)

    def pad(x, n=2):
        return F.lpad(x.cast("string"), n, "0")

    return F.concat(
        pad(F.month(ts)), F.lit("/"), pad(F.dayofmonth(ts)), F.lit("/"), pad(F.year(ts), 4),
        F.lit(" "), pad(F.hour(ts)), F.lit(":"), pad(F.minute(ts)), F.lit(":"),
        pad(F.floor(F.second(ts))),
    )


def utc_wall_clock(instant) -> Column:
    """An instant (``TIMESTAMP``) as the UTC wall clock (``TIMESTAMP_NTZ``), zone-free."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())


def ntz_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))


def minutes_between(start, end) -> Column:
    """Minutes from ``start`` to ``end`` (both NTZ) as a double."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(60_000_000.0)
