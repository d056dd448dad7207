"""Running sums and maxima over an ordered column, spread over many tasks.

A window ordered over a whole group puts the group in one task. Here the order column is cut
into buckets: a running aggregate inside each (group, bucket) window, plus the aggregate of
all earlier buckets of the group, taken from a small per-bucket table. The small table has at most
one row per group and bucket, and the join that adds it keeps the bucket partitioning of the
large side, so adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_before(
    df: DataFrame,
    by: list[str],
    order: str,
    bucket: Column,
    values: list[str],
) -> DataFrame:
    """Add `<v>_before`: the sum of `v` over rows of the same group with a smaller `order`.

    `order` must be distinct within a group and `bucket` non-decreasing in `order`.
    """
    df = df.withColumn("_bucket", bucket)
    totals = df.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values],
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_inside_{v}") for v in values]
    )
    out = df.join(offsets, [*by, "_bucket"])
    for v in values:
        out = out.withColumn(f"{v}_before", F.col(f"_offset_{v}") + F.col(f"_inside_{v}"))
    return out.drop("_bucket", *[f"_offset_{v}" for v in values], *[f"_inside_{v}" for v in values])


def score_bucket(score: Column) -> Column:
    """Buckets that get narrower toward 0 and toward 1, where the scores of a rare class crowd.

    Each is a small relative step of the distance to the nearer end, down to 1e-12, and beyond
    the ends they widen again. Every step of the formula keeps the order of its input, so the
    bucket never decreases in the score. Only buckets that hold a score cost a row.
    """

    def steps(x: Column) -> Column:
        return F.signum(x) * F.log1p(F.least(F.abs(x), F.lit(1e200)) * 1e12) * 2000

    upper = steps(F.lit(0.5)) * 2 - steps(F.lit(1.0) - score)
    return F.floor(F.when(score <= 0.5, steps(score)).otherwise(upper))


def max_before(df: DataFrame, by: list[str], order: str, bucket: Column, value: str) -> DataFrame:
    """Add `<value>_max_before`: the largest `value` over rows of the same group with a
    smaller `order` (NULL for the first row), by the same bucket scheme as `sums_before`.

    `order` must be distinct within a group and `bucket` non-decreasing in `order`.
    """
    df = df.withColumn("_bucket", bucket)
    tops = df.groupBy(*by, "_bucket").agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*by, "_bucket", F.max("_top").over(earlier).alias("_offset_max"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.select("*", F.max(value).over(inside).alias("_inside_max"))
    out = df.join(offsets, [*by, "_bucket"])
    best = F.greatest(F.col("_offset_max"), F.col("_inside_max"))
    return out.withColumn(f"{value}_max_before", best).drop("_bucket", "_offset_max", "_inside_max")
