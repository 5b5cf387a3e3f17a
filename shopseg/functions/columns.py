"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Amount of one sold unit: price plus freight, exact to the cent.

    There is no quantity column; a unit repeated in an order is its own row.
    """
    return F.col(price) + F.col(freight) if isinstance(price, str) else price + freight


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    26 hours are one day even when they span two midnights, so this is not
    a plain difference of dates.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    # Calendar days between the dates, minus one when the end's time of day
    # is earlier than the start's: exact for timestamps without a zone,
    # whatever the session time zone (no daylight-saving hour is involved).
    days = F.date_diff(e.cast("date"), s.cast("date")).cast("bigint")
    return days - F.when(_time_of_day(e) < _time_of_day(s), 1).otherwise(0)


def _time_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def mean_tenths_half_even(total: Column, count: Column) -> Column:
    """Mean ``total / count`` in tenths, rounded half to even, exactly.

    The mean of whole scores is a rational number; in decimal arithmetic a
    tie (``x.x5``) is represented exactly, so ``bround`` rounds it to even
    without any binary floating point error.
    """
    scaled = total.cast("decimal(38,0)") * F.lit(10) / count.cast("decimal(38,0)")
    return F.when(count > 0, F.bround(scaled, 0).cast("bigint"))


def mean_tenths_half_up(total_tenths: Column, count: Column) -> Column:
    """Mean of non-negative tenths, rounded half away from zero to a tenth.

    ``div(2t + n, 2n)`` is integer division, so the result is exact.
    """
    num = (total_tenths * 2 + count).cast("bigint")
    den = (count * 2).cast("bigint")
    return F.when(count > 0, _int_div(num, den))


def _int_div(num: Column, den: Column) -> Column:
    """Integer division of two bigint columns (SQL ``div``)."""
    return F.floor(num.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("bigint")


def tenths_to_double(tenths: Column) -> Column:
    return (tenths.cast("double") / F.lit(10.0)).alias("review_score")


_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def parse_split_month(split_date: str, month_end: bool = False) -> datetime:
    """The cutoff instant of a ``YYYY-MM`` split month.

    By default 00:00:00 on the first day of the month; with ``month_end`` the
    last microsecond of the month.  Anything else is an error.
    """
    m = _MONTH.match(split_date or "")
    if not m:
        raise ValueError(f"split_date must look like YYYY-MM, got {split_date!r}")
    year, month = int(m.group(1)), int(m.group(2))
    if not 1 <= month <= 12:
        raise ValueError(f"split_date month out of range: {split_date!r}")
    if not month_end:
        return datetime(year, month, 1)
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    from datetime import timedelta

    return datetime(ny, nm, 1) - timedelta(microseconds=1)


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is zero (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
