"""Numeric text: strict parsing, rounding and printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with optional sign, fraction and exponent, surrounded by optional
# whitespace. Anything else (NaN, Infinity, '1.2.3', '-', 'n/a', '1.5d') is not a number.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"\A-?[0-9]+\z"


def finite_double(text: Column) -> Column:
    """The value of ``text`` as a finite double, or null when it is not plain decimal text."""
    value = F.trim(text).try_cast("double")
    # The pattern already excludes NaN and Infinity; huge exponents still overflow to infinity.
    return F.when(F.regexp_like(text, F.lit(_DECIMAL)) & (F.abs(value) < F.lit(float("inf"))),
                  value)


def plain_long(text: Column) -> Column:
    """A 64-bit integer written as plain decimal text with an optional minus sign, else null."""
    return F.when(F.regexp_like(text, F.lit(_INTEGER)), text.try_cast("long"))


def has_text(text: Column) -> Column:
    """True when the field is present and holds something other than whitespace."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\S")), F.lit(False))


def round_half_up(value: Column, places: int = 3) -> Column:
    """Round a double half up at ``places`` decimals of its shortest decimal text.

    Spark's ``round`` on doubles rounds the decimal expansion that prints the double, so
    1.06 x 0.825 (printed 0.8745 but stored just below) gives 0.874, as plain decimal
    arithmetic on the printed product does.
    """
    return F.round(value, places)


def decimal_text(value: Column, places: int = 3) -> Column:
    """Text of a double already rounded to ``places`` decimals: the shortest decimal that reads
    back as the same double, with at least one digit after the point ('2.0', '1.49').

    Such a double is the nearest one to a decimal with at most ``places`` digits after the
    point, and no other decimal that short reads back to it, so that decimal with its
    trailing zeros removed is the shortest text. It is printed from a DECIMAL cast, which
    avoids exponent notation and does not depend on the JVM's double printing.
    """
    fixed = value.try_cast(f"decimal(38,{places})").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ".0")


def floor_div(column: str, divisor: int) -> Column:
    """Exact integer floor division of a whole-number column, down to its smallest value."""
    n, d = f"`{column}`", int(divisor)
    return F.expr(f"CASE WHEN {n} >= 0 THEN {n} div {d} ELSE -(-({n} + 1) div {d}) - 1 END")
