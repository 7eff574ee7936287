"""Number parsing with the rules of Python's ``float()``.

Spark's cast accepts spellings that ``float()`` refuses (``1d``, ``1f``) and
refuses some it accepts (``1_000``, ``-nan``), so text is checked against the
float grammar before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions.text import strip_space

_DIGITS = r"[0-9](?:_?[0-9])*"
# Decimal literal of Python's float(): digits with optional single underscores,
# optional fraction, optional exponent.
_DECIMAL = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
_NAN_SPELLINGS = ["nan", "+nan", "-nan"]
_INF_SPELLINGS = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF_SPELLINGS = ["-inf", "-infinity"]


def parse_float(text: Column) -> Column:
    """Double value of ``text`` as ``float(text)`` reads it, else null."""
    s = strip_space(text)
    low = F.lower(s)
    return (
        F.when(low.isin(*_NAN_SPELLINGS), F.lit(float("nan")))
        .when(low.isin(*_INF_SPELLINGS), F.lit(float("inf")))
        .when(low.isin(*_NEG_INF_SPELLINGS), F.lit(float("-inf")))
        .when(s.rlike(_DECIMAL), F.regexp_replace(s, "_", "").try_cast("double"))
    )


def decimal_text(x: Column) -> Column:
    """A double without an exponent and with at least one digit after the point: 60000.0, 100000000000000000000.0.

    The digits are the fewest that read back as the same double.
    """
    large = (F.abs(x) >= 1e16) & (F.abs(x) < 1e38)
    return F.when(large, F.concat(x.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))).otherwise(python_float_text(x))


def python_float_text(x: Column) -> Column:
    """Text of a double as Python's ``repr(float)`` prints it (60000.0, 1e+16, 1e-05, nan, inf).

    Both Spark and Python print the shortest round-trip digits; they differ in
    when they switch to exponent notation (Python: below 1e-4 and from 1e16)
    and in its spelling, which is rebuilt here.
    """
    ax = F.abs(x)
    s = x.cast("string")
    mantissa = F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", "")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exponent).cast("string"),
    )
    plain = F.regexp_replace(x.cast("decimal(38,22)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    positional = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(s.contains("E") & ((ax >= 1e16) | (ax < 1e-4)), scientific)
        .when(s.contains("E"), positional)
        .otherwise(s)
    )
