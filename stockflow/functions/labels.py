"""Display labels of the charts and KPI cards.

All rounding is half to even on the binary double value, which is what
``format_number`` does (Java's DecimalFormat with HALF_EVEN).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(x: Column, pattern: str) -> Column:
    # The Python wrapper of format_number accepts only a digit count; the SQL
    # function also takes a DecimalFormat pattern.
    return F.call_function("format_number", x, F.lit(pattern))


def grouped_integer(x: str | Column) -> Column:
    """A number rounded to a whole number with comma separators: 1049 -> '1,049'."""
    return F.format_number(_c(x).cast("double"), 0)


def compact_label(x: str | Column) -> Column:
    """Short chart label: '0' for null or zero, '1.2M', '1.2K', or '999'.

    The unit is chosen on the unrounded magnitude, so 999999 gives '1000.0K'.
    """
    v = _c(x).cast("double")
    a = F.abs(v)
    return (
        F.when(v.isNull() | (v == 0), F.lit("0"))
        .when(a >= 1_000_000, F.concat(_pattern(v / 1_000_000, "0.0"), F.lit("M")))
        .when(a >= 1_000, F.concat(_pattern(v / 1_000, "0.0"), F.lit("K")))
        .otherwise(F.format_number(v, 0))
    )


def money_label(x: str | Column) -> Column:
    """'$' and the whole amount with separators: '$1,235', '$-1,235'."""
    return F.concat(F.lit("$"), F.format_number(_c(x).cast("double"), 0))


def signed_percent_label(x: str | Column) -> Column:
    """A percentage with explicit sign and one decimal: '+12.5%', '-3.0%'."""
    return F.concat(_pattern(_c(x).cast("double"), "+0.0;-0.0"), F.lit("%"))
