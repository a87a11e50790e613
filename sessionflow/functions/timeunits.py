"""Exact integer arithmetic on epoch milliseconds, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


# End of the year 9999. Event times beyond it are kept, but count as this instant when a session closes.
LAST_MS = 253_402_300_799_999
FIRST_MS = -377_673_580_800_000
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def minus(a: Column, b: Column) -> Column:
    """a - b, held at the ends of the range where it would overflow."""
    return F.coalesce(F.try_subtract(a, b), F.when(a < b, F.lit(LONG_MIN)).when(a >= b, F.lit(LONG_MAX)))


def floor_div(x: Column, n: int) -> Column:
    """floor(x / n) for a long column and a positive integer, without doubles."""
    return F.call_function("div", x, F.lit(n)) - F.when(x % n < 0, 1).otherwise(0)


def ceil_div(x: Column, n: int) -> Column:
    """ceil(x / n) for a long column and a positive integer."""
    return -floor_div(-x, n)


def floor_to(x: Column, n: int) -> Column:
    """x rounded down to a multiple of n (hour or minute starts)."""
    return x - F.pmod(x, F.lit(n))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond column; instants after the year 9999 or before -9999 count as its ends."""
    return F.to_date(F.timestamp_millis(F.greatest(F.least(ms, F.lit(LAST_MS)), F.lit(FIRST_MS))))


def message_ms(ts: Column) -> Column:
    """A message timestamp in whole milliseconds."""
    return F.unix_millis(ts)


def ntz_to_ms(ts: Column) -> Column:
    """A timestamp without time zone read as UTC, in whole milliseconds (truncated)."""
    return floor_div(F.unix_micros(ts.cast("timestamp")), 1000)
