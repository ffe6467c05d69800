"""Decoders and numeric helpers for values that arrive as strings on the change stream.

Every helper returns a Column, so decoding stays inside whole-stage code
generation. None of them depends on the session time zone: timestamps are
parsed from ISO-8601 text that carries its own ``Z`` offset, dates are taken
from the UTC text, and time buckets are computed on epoch seconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampType

# The moment the dashboards treat as "now" unless a caller passes another one.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

# A decimal number as plain text: optional sign, digits, optional fraction.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# An ISO-8601 UTC instant written with a trailing Z, fraction optional.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text to DECIMAL(precision, scale); '', 'NaN', '12,50' and the like become NULL."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(DecimalType(precision, scale)))


def iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text ending in Z to TIMESTAMP; epoch digits, '' and garbage become NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), c.try_cast(TimestampType()))


def iso_date(c: str | Column) -> Column:
    """UTC calendar date of an ISO-8601 ``...Z`` text, NULL when the text does not decode."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), F.substring(c, 1, 10).try_cast(DateType()))


def as_of_micros(as_of: datetime | str | None) -> int:
    """Epoch microseconds of ``as_of`` (aware datetime, naive UTC datetime or ISO text)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def within_window(ts: str | Column, as_of, seconds: int, strict: bool = False) -> Column:
    """``ts >= as_of - seconds`` (or ``>`` when strict); no upper bound, as the dashboards ask."""
    # The bound folds to a literal, so on a typed snapshot the comparison reaches the Parquet scan.
    bound = F.timestamp_micros(F.lit(as_of_micros(as_of) - seconds * 1_000_000))
    ts = _col(ts)
    return ts > bound if strict else ts >= bound


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the Unix epoch."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half-up (away from zero) and hand it out as DOUBLE."""
    return F.round(_col(c), scale).cast("double")


def mean_half_up(total: str | Column, n: str | Column, scale: int = 2) -> Column:
    """Exact ``total / n`` rounded half-up to ``scale`` decimals, as DOUBLE; NULL when n is 0.

    The quotient is an integer division in units of 10^-scale, so the result
    never depends on how partial sums were split across partitions.
    """
    return mean_half_up_decimal(total, n, scale).cast("double")


def mean_half_up_decimal(total: str | Column, n: str | Column, scale: int = 2) -> Column:
    """As :func:`mean_half_up` but kept as DECIMAL(38, scale)."""
    total, n = _col(total), _col(n).cast("long")
    units = (F.abs(total) * F.lit(10**scale)).cast("long")
    quotient = F.call_function("div", units * 2 + n, n * 2)
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})"))


def clamp(value, default: int, low: int, high: int) -> int:
    """Parse an integer parameter the way the dashboard API does: bad input takes the default,
    out-of-range input is pulled to the nearest bound."""
    try:
        v = int(value)
    except (TypeError, ValueError):
        return default
    return max(low, min(high, v))
