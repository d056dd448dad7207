"""JSON message bodies: object detection, field extraction as text, and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.spec import DOUBLE_FIELDS, RECORD_FIELDS


# The text before a JSON number that is a member's or an element's value, and the number. The text
# holds whole strings and no digits outside them. Possessive runs match any length without recursion.
_BEFORE_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)(?=[ \t\r\n]*[,\]}])'


def quoted_numbers(text: Column) -> Column:
    """JSON text with each number written as a string of the same characters."""
    some = text.rlike(r"[:,\[][ \t\r\n]*[0-9\-]")
    return F.when(some, F.regexp_replace(text, f"(?s){_BEFORE_NUMBER}{_NUMBER}", '$1"$2"')).otherwise(text)


def text_fields(text: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """Parse a JSON object, once, into a struct of the named fields as strings plus
    `_is_object`.

    Names match exactly (case-sensitive). A JSON string gives its text unchanged, a number
    its literal text, null or an absent key gives NULL. If the text is not exactly one
    JSON object, every field is NULL and `_is_object` is false.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))
    # as the elements of an array, a second value or text after the object is an error or an element more
    wrapped = F.concat(F.lit("["), quoted_numbers(text), F.lit("]"))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(wrapped, schema, options)
    parsed = F.get(found, F.lit(0))
    ok = F.coalesce((F.size(found) == 1) & parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*$"), F.lit(False))
    return F.when(
        ok, F.struct(*[parsed[f].alias(f) for f in fields], F.lit(True).alias("_is_object"))
    ).otherwise(
        F.struct(*[F.lit(None).cast("string").alias(f) for f in fields], F.lit(False).alias("_is_object"))
    )


def double_text(value: Column) -> Column:
    """The shortest decimal text of a double with at least one digit after the point.

    Values from 1e20 on, or with more than 18 decimals, keep an exponent.
    """
    text = value.cast("string")
    digits = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    same = plain.try_cast("double") == value
    return F.when(text.contains("E") & same, plain).otherwise(text)


def field_text(name: str, value: Column) -> Column:
    """A record field as the text a producer sends: plain decimal for integers."""
    return double_text(value) if name in DOUBLE_FIELDS else value.cast("string")


def record_json(fields: list[str] = RECORD_FIELDS, extra: dict[str, Column] | None = None) -> Column:
    """A JSON object of the named record columns, every value a string, NULL fields left out."""
    parts = [field_text(f, F.col(f)).alias(f) for f in fields]
    if extra:
        parts = [v.alias(k) for k, v in extra.items()] + parts
    return F.to_json(F.struct(*parts))
