"""Parsing of coordinate text from locale-formatted files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind at either end.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Digits with an optional sign and at most one point.
PLAIN_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
EXPONENT = r"([eE][+-]?[0-9]+)?"


def parse_decimal_comma(text, exponent: bool = True) -> Column:
    """Turn ``"-33,865"`` (or ``"-33.865"``) into -33.865; junk becomes NULL.

    Surrounding white space is dropped and one decimal comma becomes a point. Only
    plain decimal numbers count, with an exponent if ``exponent`` allows it;
    ``try_cast`` alone would also read ``12f`` and ``0x1p3``.
    """
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.translate(F.regexp_replace(c.cast("string"), OUTER_SPACE, ""), ",", ".")
    number = f"^{PLAIN_NUMBER}{EXPONENT if exponent else ''}$"
    value = F.when(F.regexp_like(cleaned, F.lit(number)), cleaned).try_cast("double")
    # An exponent may be too large.
    return F.when(F.abs(value) < float("inf"), value)
