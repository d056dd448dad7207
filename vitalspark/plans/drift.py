"""Comparison of arriving messages with the records that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import messages as MS
from vitalspark.operators.metrics import score_bucket
from vitalspark.operators.prefix import sums_before
from vitalspark.plans.messages import heart_messages
from vitalspark.plans.records import split_records
from vitalspark.spec import FEATURE_FIELDS, LABEL, RECORD_FIELDS


def _values(df: DataFrame, is_message: int) -> DataFrame:
    """One row per field and row of `df`; NaN counts as missing, like NULL."""
    fields = [
        F.struct(F.lit("label" if f == LABEL else f).alias("field"), F.col(f).cast("double").alias("value"))
        for f in [*FEATURE_FIELDS, LABEL]
    ]
    return df.select(F.inline(F.array(*fields)), F.lit(1 - is_message).alias("r"), F.lit(is_message).alias("m")).select(
        "field", F.when(~F.isnan("value"), F.col("value")).alias("value"), "r", "m"
    )


def distribution_distance(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Per record field: rows and missing values of both sides, and how far their values differ.

    `distance` is the largest difference between the shares of values up to any point (the
    Kolmogorov-Smirnov distance), NULL when a side has no value. Both sides are first counted
    per distinct value, so only these counts are put in order.
    """
    rows = _values(records, 0).unionByName(_values(messages, 1))
    counts = rows.groupBy("field", "value").agg(F.sum("r").alias("r"), F.sum("m").alias("m"))
    missing = F.col("value").isNull()
    totals = counts.groupBy("field").agg(
        F.sum("r").alias("n_records"), F.sum("m").alias("n_messages"),
        F.sum(F.when(missing, F.col("r")).otherwise(0)).alias("records_missing"),
        F.sum(F.when(missing, F.col("m")).otherwise(0)).alias("messages_missing"),
    )
    ranked = sums_before(counts.filter(~missing), ["field"], "value", score_bucket(F.col("value")), ["r", "m"])
    shares = ranked.join(totals, "field").select(
        "field",
        F.try_divide(F.col("r_before") + F.col("r"), F.col("n_records") - F.col("records_missing")).alias("r"),
        F.try_divide(F.col("m_before") + F.col("m"), F.col("n_messages") - F.col("messages_missing")).alias("m"),
    )
    distance = shares.groupBy("field").agg(F.max(F.abs(F.col("r") - F.col("m"))).alias("distance"))
    return totals.join(distance, "field", "left")


def message_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each field of the messages has moved from the training records."""
    records = split_records(spark, tables_dir, RECORD_FIELDS).filter("is_train")
    messages = MS.decode(MS.dedupe_positions(heart_messages(spark, tables_dir)))
    return distribution_distance(records, messages)
