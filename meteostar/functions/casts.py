"""Typing rules for feed text. Each rule is a Column expression applied to whole tables.

Regular expressions end in \\z, not $, because Java's $ also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteostar.functions.text import col_of

# Plain decimal: optional sign, optional digits, optional point, then at least one digit.
PLAIN_DECIMAL = r"^[-+]?[0-9]*\.?[0-9]+\z"
# Signed integer and bare digits.
SIGNED_INTEGER = r"^[-+]?[0-9]+\z"
DIGITS_ONLY = r"^[0-9]+\z"
# Decimal number with optional fraction and exponent (as Java's parseDouble reads coordinates).
DECIMAL_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
# Floating-point literal as a database float column reads it: decimal number, NaN or infinity.
FLOAT_LITERAL = r"(?i)^[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|nan|inf|infinity)\z"


def _matching(c: Column, pattern: str, to: str) -> Column:
    return F.when(c.rlike(pattern), c.try_cast(to))


def guarded_double(c: str | Column) -> Column:
    """Double when the whole text is a plain decimal (-3.5, +2, .5), else NULL (5., 1e3, NaN)."""
    return _matching(col_of(c), PLAIN_DECIMAL, "double")


def guarded_int(c: str | Column) -> Column:
    """32-bit integer when the text is an optional sign then digits and in range, else NULL."""
    return _matching(col_of(c), SIGNED_INTEGER, "int")


def digits_long(c: str | Column) -> Column:
    """64-bit integer when the text is digits only and in range, else NULL (-1 and 1.76e9 give NULL)."""
    return _matching(col_of(c), DIGITS_ONLY, "bigint")


def decimal_number(c: str | Column) -> Column:
    """Double for a decimal number with optional fraction and exponent, else NULL."""
    return _matching(col_of(c), DECIMAL_NUMBER, "double")


def float_literal(c: str | Column) -> Column:
    """Double for a float literal (decimal, exponent, NaN or infinity in any case), else NULL."""
    return _matching(col_of(c), FLOAT_LITERAL, "double")


def lenient_integer(c: str | Column, to: str = "bigint", default: int = 0) -> Column:
    """Missing text gives the default; a signed integer in range gives its value; anything else NULL."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(default).cast(to)).otherwise(_matching(c, SIGNED_INTEGER, to))


def strict_small_int(c: str | Column) -> tuple[Column, Column]:
    """(value, ok): a signed integer within smallint range, NULL staying NULL; ok is false otherwise."""
    c = col_of(c)
    value = _matching(c, SIGNED_INTEGER, "smallint")
    return value, c.isNull() | value.isNotNull()


def strict_int(c: str | Column) -> tuple[Column, Column]:
    """(value, ok): a signed integer within int range, NULL staying NULL; ok is false otherwise."""
    c = col_of(c)
    value = _matching(c, SIGNED_INTEGER, "int")
    return value, c.isNull() | value.isNotNull()


def strict_float(c: str | Column) -> tuple[Column, Column]:
    """(value, ok): a float literal, NULL staying NULL; ok is false for any other text."""
    c = col_of(c)
    value = float_literal(c)
    return value, c.isNull() | value.isNotNull()


def flag_to_boolean(c: str | Column) -> Column:
    """'1' is true, '0' false, anything else NULL."""
    c = col_of(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def int_flag_to_boolean(c: str | Column) -> Column:
    """1 is true, 0 false, anything else NULL, for a flag already read as an integer."""
    c = col_of(c)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
