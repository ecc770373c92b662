"""Exchange symbol normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import WHITESPACE_CLASS

_LEADING_WS = f"^{WHITESPACE_CLASS}+"
_TRAILING_WS = f"{WHITESPACE_CLASS}+$"


def strip_whitespace(value: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim``
    only removes spaces)."""
    return F.regexp_replace(F.regexp_replace(value, _LEADING_WS, ""), _TRAILING_WS, "")


def normalize_symbol(raw: Column) -> Column:
    """Strip, upper-case, then cut before the first '.', '-' or '/'.

    White space is stripped only before the cut, so 'AB .W' gives 'AB '; '$'
    is not a separator.
    """
    upper = F.upper(strip_whitespace(F.coalesce(raw, F.lit(""))))
    return F.regexp_extract(upper, r"^[^./\-]*", 0)


def is_symbol_shape(symbol: Column) -> Column:
    """One to five characters, all Unicode letters."""
    return F.coalesce(symbol.rlike(r"^\p{L}{1,5}\z"), F.lit(False))
