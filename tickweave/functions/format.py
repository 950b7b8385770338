"""Output formatting used by the stored record layouts."""

from pyspark.sql import Column, functions as F

# Stored record date text: 12-hour clock without an AM/PM marker, so 13:05
# is written 01:05 and both 00:xx and 12:xx are written 12:xx.
CLOCK12_PATTERN = "yyyy-MM-dd hh:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def clock12_text(ts) -> Column:
    return utc_text(ts, CLOCK12_PATTERN)


def average_text(total, count) -> Column:
    """Mean as plain decimal text, from an exact decimal sum and a count."""
    return (_col(total).cast("decimal(26,8)") / _col(count).cast("decimal(11,0)")).cast("string")
