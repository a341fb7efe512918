"""Typing of raw CSV text into inventory columns.

Missing-value tokens, empty fields and unreadable text all become NULL, so a
bad field never fails a job or poisons a sum (a NaN would).

Each field costs one regular-expression test for the missing-value check and
at most one for its format. Typing all 15 fields of a line stays a compact
expression, which keeps the generated code small enough for the JVM to
compile.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schema import MISSING_TOKENS, MONEY

# Blank, or a missing-value token, with surrounding white space.
_MISSING_TEXT = r"^\s*(" + "|".join(re.escape(t) for t in MISSING_TOKENS) + r")?\s*$"
_WHITE_SPACE = " \t\n\r\f\v"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(text: str | Column) -> Column:
    """NULL for null, blank or missing-value tokens; the untouched text otherwise."""
    t = _c(text)
    return F.when(~F.coalesce(t.rlike(_MISSING_TEXT), F.lit(True)), t)


def parse_date_text(text: str | Column) -> Column:
    """'yyyy-MM-dd', optionally followed by a space and a time of day, as a DATE.

    Impossible dates ('2024-02-30') and times ('99:99'), and any other text, give NULL.
    """
    t = F.btrim(null_if_missing(text), F.lit(_WHITE_SPACE))
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_integer_text(text: str | Column) -> Column:
    """A whole number, also written with a zero fraction ('12.0'), as BIGINT."""
    t = F.btrim(null_if_missing(text), F.lit(_WHITE_SPACE))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_decimal_text(text: str | Column) -> Column:
    """A decimal number as DECIMAL(18,6); other text gives NULL."""
    t = F.btrim(null_if_missing(text), F.lit(_WHITE_SPACE))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(MONEY))
