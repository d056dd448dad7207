"""Operators on topic messages: decoding, typing, validity and deduplication.

A message frame has the columns a Kafka source delivers (`key`, `value` as bytes, `topic`,
`partition`, `offset`, `timestamp`, `timestampType`). Every operator here is a projection or
filter, except `dedupe_positions`, so the same code serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.casting import to_field_type
from vitalspark.functions.jsonfields import record_json, text_fields
from vitalspark.functions.text import utf8_text
from vitalspark.operators.records import sorted_reasons
from vitalspark.spec import CODE_DOMAINS, DOUBLE_FIELDS, FEATURE_FIELDS, LABEL, RECORD_FIELDS

POSITION = ["topic", "partition", "offset"]


def _text(f: str) -> str:
    return f"_text_{f}"


def with_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Add `value_text`: the body decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return df.withColumn("value_text", utf8_text(F.col(value)))


def with_text_fields(df: DataFrame) -> DataFrame:
    """Add `_is_object` and the 14 record fields as text (`_text_<field>`) from `value_text`."""
    parsed = df.withColumn("_fields", text_fields(F.col("value_text")))
    return parsed.select(
        "*", F.col("_fields._is_object").alias("_is_object"),
        *[F.col(f"_fields.{f}").alias(_text(f)) for f in RECORD_FIELDS],
    ).drop("_fields")


def typed_field(f: str) -> Column:
    """One record field converted from its text without failing: NULL when unparsable."""
    return to_field_type(F.col(_text(f)), f in DOUBLE_FIELDS)


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Add the 14 typed record fields from their text columns."""
    return df.select("*", *[typed_field(f).alias(f) for f in RECORD_FIELDS])


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Body text, text fields and typed fields in one set of projections."""
    return with_typed_fields(with_text_fields(with_text(df, value)))


def text_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns and the 14 fields as strings named by the fields."""
    return df.select(*keep, *[F.col(_text(f)).alias(f) for f in RECORD_FIELDS])


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset). Redelivered copies are identical."""
    return df.dropDuplicates(POSITION)


def message_reasons() -> Column:
    """Why a decoded message cannot become a valid record, sorted.

    'body' alone when the body is NULL or not one JSON object; otherwise per feature field
    'F:missing', 'F:bad', 'oldpeak:nan' (NaN or an infinity) and 'F:range', and for the label
    'output:bad' or 'output:range' when it is present.
    """
    per_field = []
    for f in FEATURE_FIELDS:
        text, value = F.col(_text(f)), F.col(f)
        per_field.append(F.when(text.isNull(), F.lit(f"{f}:missing")))
        per_field.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{f}:bad")))
        if f in DOUBLE_FIELDS:
            infinite = value.isin(float("inf"), float("-inf"))
            per_field.append(F.when(F.isnan(value) | infinite, F.lit(f"{f}:nan")))
        if f in CODE_DOMAINS:
            lo, hi = CODE_DOMAINS[f]
            per_field.append(F.when(value.isNotNull() & ~value.between(lo, hi), F.lit(f"{f}:range")))
    text, value = F.col(_text(LABEL)), F.col(LABEL)
    per_field.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{LABEL}:bad")))
    per_field.append(F.when(value.isNotNull() & ~value.isin(0, 1), F.lit(f"{LABEL}:range")))
    return F.when(~F.col("_is_object"), F.array(F.lit("body"))).otherwise(sorted_reasons(per_field))


def with_reasons(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reasons", message_reasons())


def encode_records(df: DataFrame, key: str = "record_id", with_id: bool = False) -> DataFrame:
    """key and a JSON object text of the 14 record fields as strings, NULL fields left out.

    With `with_id`, the key is also written into the object under `rid`.
    """
    extra = {"rid": F.col(key).cast("string")} if with_id else None
    return df.select(key, record_json(RECORD_FIELDS, extra).alias("json"))
