"""Strict text-to-number conversion that never fails a job.

Spark's own casts accept more than a plain integer ('1.5' may become 1 without ANSI mode,
and raise with it). These expressions accept exactly the documented forms and give NULL for
anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import strip_space

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_long(text: Column) -> Column:
    """Optional sign and digits, white space around allowed, fitting 64 bits; else NULL.

    A strict (ANSI) `try_cast` to BIGINT accepts exactly that form and gives NULL for
    decimals, exponents, letters and overflow, so no pattern test is needed.
    """
    return strip_space(text).try_cast("bigint")


def to_double(text: Column, allow_special: bool = True) -> Column:
    """A decimal number (optional sign, point, exponent), white space around allowed.

    With `allow_special`, NaN, Infinity and -Infinity in any letter case are accepted too.
    Anything else gives NULL.
    """
    t = strip_space(text)
    plain = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    if not allow_special:
        return plain
    low = F.lower(t)
    special = (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
    )
    return F.coalesce(plain, special)


def to_field_type(text: Column, double: bool, allow_special: bool = True) -> Column:
    return to_double(text, allow_special) if double else to_long(text)
