"""Fixed-decimal rendering of doubles, rounding the exact binary value half away from zero.

Java's %.Nf rounds the shortest decimal form of a double, so 12.35 (really 12.3499999...) prints as
12.4. Products are taken error-free in double arithmetic (Dekker's two-product: p + err equals the
exact product), so ties are decided exactly without leaving generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteostar.functions.text import col_of

# Veltkamp splitting constant for doubles: 2^27 + 1.
_SPLITTER = 134217729.0
_HIGH = 2.0 ** 62

def _split(v: float) -> tuple[float, float]:
    t = _SPLITTER * v
    hi = t - (t - v)
    return hi, v - hi


def plain_decimal(x: str | Column) -> Column:
    """The shortest text of a double that reads back as it, without an exponent and trailing zeros.

    Values of 1e20 and more, which have no fraction, keep their exponent.
    """
    x = col_of(x).cast("double")
    return F.coalesce(F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", ""), x.cast("string"))


def _whole_text(a: Column) -> Column:
    """All digits of a double without a fraction, below 2^125 (larger ones end in the formatter's zeros)."""
    high = F.floor(a / _HIGH)
    parts = high.try_cast("decimal(19,0)") * F.lit(int(_HIGH)).cast("decimal(19,0)") + (a % _HIGH).try_cast("bigint")
    return F.when(a < _HIGH, a.try_cast("bigint").cast("string")).when(a < _HIGH * 2.0 ** 63, parts.cast("string")).otherwise(
        F.format_string("%.0f", a))


def fixed_decimals(x: str | Column, n: int) -> Column:
    """Text of x with exactly n decimals: no exponent or grouping, minus kept on negative zero.

    The fraction of |x|, which is exact in a double however large x is, is scaled by 10^n with the error-free
    product and rounded by the exact result.
    """
    x = col_of(x).cast("double")
    scale = float(10 ** n)
    sh, sl = _split(scale)
    a = F.abs(x)
    f = a % 1.0
    t = F.lit(_SPLITTER) * f
    hi = t - (t - f)
    lo = f - hi
    p = f * F.lit(scale)
    err = ((hi * F.lit(sh) - p) + hi * F.lit(sl) + lo * F.lit(sh)) + lo * F.lit(sl)
    below = F.floor(p)
    digits = below + F.when(((p - below) - 0.5) + err >= 0, 1).otherwise(0)
    carried = digits == int(scale)
    whole = _whole_text((a - f) + F.when(carried, 1.0).otherwise(0.0))
    sign = F.when(x.cast("string").startswith("-"), "-").otherwise("")
    decimals = F.lpad(F.when(carried, 0).otherwise(digits).cast("string"), n, "0")
    no_number = x.isNull() | F.isnan(x) | (a == float("inf"))
    return F.when(no_number, x.cast("string")).otherwise(F.concat(sign, whole, F.lit("."), decimals))
