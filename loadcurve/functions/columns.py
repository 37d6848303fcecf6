"""Column expressions used inside the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: str | Column) -> Column:
    """Null becomes zero (``zeroifnull``)."""
    return F.coalesce(col_or(c), F.lit(0))


def held_net_revenue(gross, spc, commission, tax) -> Column:
    """Net revenue of a held booking: gross - SPC - commission + YQ tax.

    Each term is read as zero when null, so a missing commission never loses
    the whole booking's revenue.
    """
    zero = F.lit(0).cast(MONEY)
    return (
        F.coalesce(col_or(gross), zero)
        - F.coalesce(col_or(spc), zero)
        - F.coalesce(col_or(commission), zero)
        + F.coalesce(col_or(tax), zero)
    )


def flown_net_revenue(gross, spc, tax) -> Column:
    """Revenue of a flown coupon: gross - SPC + YQ tax, with no null guard.

    A null term makes the coupon's revenue null, so ``sum`` skips it.
    """
    return col_or(gross) - col_or(spc) + col_or(tax)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (days to departure)."""
    return F.datediff(col_or(later), col_or(earlier))


def weekday_sunday_first(d: str | Column) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(col_or(d))


def in_ranges(c: str | Column, ranges: Iterable[tuple[int, int]]) -> Column:
    """True when the value lies in any of the inclusive ranges."""
    c = col_or(c)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | c.between(lo, hi)
    return cond


def trimmed_suffix_ok(c: str | Column) -> Column:
    """Operating suffix empty (possibly padded) or ``Z``."""
    return F.trim(col_or(c)).isin("", "Z")


def whole_passengers(c: str | Column) -> Column:
    """Truncate toward zero to a whole number (10.9 -> 10, -0.7 -> 0)."""
    return col_or(c).cast("long")


def seat_factor(pax: str | Column, capacity: str | Column) -> Column:
    """Passengers over seats rounded half-even to six decimals; null on zero seats."""
    ratio = F.try_divide(col_or(pax).cast("double"), col_or(capacity).cast("double"))
    return F.bround(ratio, 6)


def flight_number_from_list(text: str | Column) -> Column:
    """Flight number from a fare's flight list, e.g. ``ZX0601/QQ123`` -> 601.

    The first entry is the marketing flight: drop the two-letter carrier
    prefix, cut at the first ``/`` and read the digits as an integer.
    """
    first = F.substring_index(col_or(text), "/", 1)
    digits = F.substring(first, 3, 1 << 20)
    return digits.try_cast("int")


def departure_timestamp(d: str | Column, seconds: str | Column) -> Column:
    """Date plus seconds after local midnight, as a timestamp without zone."""
    base = col_or(d).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col_or(seconds), base)
