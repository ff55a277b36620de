"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

GREEN = "Green"
RED = "Red"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, dp: int) -> Column:
    """Round by scaling with 10**dp, rounding half to even, and unscaling.

    This is the binary-scaling rule (not decimal ``bround``): the value is
    multiplied by 10**dp as a double first, as array libraries do.
    """
    scale = float(10**dp)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_significant(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` significant digits (half to even); 0 stays 0."""
    x = col(c)
    exponent = F.floor(F.log10(F.abs(x)))
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - exponent)
    return F.when(x == 0, F.lit(0.0)).otherwise(F.rint(x * scale) / scale)


def clean_ticker(c: str | Column) -> Column:
    """Trim surrounding white space and upper-case a ticker symbol."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def sunday_week(d: str | Column) -> Column:
    """Sunday-first week of the year, 0..53; days before the first Sunday are week 0.

    ``dayofweek`` is 1 for Sunday, so (dayofyear + 7 - dayofweek) / 7 counts the
    Sundays on or before the day. ISO ``weekofyear`` is a different calendar.
    """
    d = col(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def year_week_text(year: str | Column, week: str | Column) -> Column:
    """'YYYY-WW' with the week padded to two digits."""
    return F.concat_ws("-", col(year).cast("string"), F.lpad(col(week).cast("string"), 2, "0"))


def minkowski(diffs: Sequence[Column], p: float | Column) -> Column:
    """(sum |d_i|^p)^(1/p) over the given coordinate differences.

    p = 1 and p = 2 use exact forms (no pow round trip) so that ties between
    equal distances survive in both engines.
    """
    if isinstance(p, (int, float)):
        if p == 1:
            return sum((F.abs(d) for d in diffs), F.lit(0.0))
        if p == 2:
            return F.sqrt(sum((d * d for d in diffs), F.lit(0.0)))
        pp = F.lit(float(p))
    else:
        pp = p
    total = sum((F.pow(F.abs(d), pp) for d in diffs), F.lit(0.0))
    return F.pow(total, F.lit(1.0) / pp)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI mode would raise instead)."""
    return F.try_divide(col(a), col(b))


def sign_int(c: str | Column) -> Column:
    x = col(c)
    return F.when(x > 0, F.lit(1)).when(x < 0, F.lit(-1)).otherwise(F.lit(0))


def in_date_range(start: str, end: str, c: str | Column = "trade_date") -> Column:
    """Predicate keeping dates from ``start`` to ``end``, both inclusive ('yyyy-MM-dd')."""
    return col(c).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def label_code(c: str | Column) -> Column:
    """Alphabetical class code: Green 0, Red 1 (NULL for anything else)."""
    x = col(c)
    return F.when(x == F.lit(GREEN), F.lit(0)).when(x == F.lit(RED), F.lit(1))


def code_label(c: str | Column) -> Column:
    """Inverse of ``label_code``."""
    x = col(c)
    return F.when(x == 0, F.lit(GREEN)).when(x == 1, F.lit(RED))


def minmax_scale(c: str | Column, lo: float, hi: float, over: WindowSpec) -> Column:
    """Rescale to [lo, hi] by the minimum and maximum over the window ``over``; NULL where they are equal."""
    x = col(c)
    low, high = F.min(x).over(over), F.max(x).over(over)
    return F.lit(float(lo)) + F.try_divide(x - low, high - low) * F.lit(float(hi - lo))
