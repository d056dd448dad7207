"""Operators on labelled record tables: identity, splits, validity, missing values, repeats.

A record table has a key (`record_id` by default), the 13 feature fields and the label
`output`. Exact repeats of a record share its key; `distinct_records` keeps one row per key.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.hashing import split_bucket
from vitalspark.functions.text import strip_space
from vitalspark.session import materialize
from vitalspark.spec import (
    CODE_DOMAINS,
    CODE_FIELDS,
    DOUBLE_FIELDS,
    FEATURE_FIELDS,
    LABEL,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
    SPLIT_SEED,
    TRAIN_PERCENT,
)


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per key. Rows sharing a key are exact copies, so any one may be kept."""
    return df.dropDuplicates([key])


def rename_label(df: DataFrame, target: str = LABEL, label: str = "label") -> DataFrame:
    """Rename the target column to `label`, keeping every other column and row."""
    return df.withColumnRenamed(target, label)


def with_keyed_split(
    df: DataFrame, key: str = "record_id", seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `bucket` (0-99, from md5 of '<seed>:<key>') and `is_train` (bucket < train_percent)."""
    bucket = split_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < train_percent)


def with_random_split(df: DataFrame, train_weight: float = 0.75, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `is_train`, drawn independently per row with probability `train_weight`.

    One pass and no sort; the draw is repeatable for the same input partitioning, which is
    the same guarantee a seeded `randomSplit` gives.
    """
    return df.withColumn("is_train", F.rand(seed) < train_weight)


def present(c: str) -> Column:
    """Non-NULL and, for double fields, not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if c in DOUBLE_FIELDS else col.isNotNull()


def in_domain(c: str) -> Column:
    lo, hi = CODE_DOMAINS[c]
    return F.col(c).between(lo, hi)


def usable_numeric(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows a numeric-only model can use: label 0/1 and the five numerics present."""
    cond = F.col(label).isin(0, 1)
    for c in NUMERIC_FIELDS:
        cond = cond & present(c)
    return df.filter(cond)


def is_usable_full(label: str = LABEL) -> Column:
    """Whether a full model can use a row: label 0/1, all 13 fields present, codes within domain."""
    cond = F.col(label).isin(0, 1)
    for c in FEATURE_FIELDS:
        cond = cond & present(c)
    for c in CODE_FIELDS:
        cond = cond & in_domain(c)
    return cond


def usable_full(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows a full model can use."""
    return df.filter(is_usable_full(label))


def complete(df: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Rows with every listed field present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in fields:
        cond = cond & present(c)
    return df.filter(cond)


def sorted_reasons(candidates: list[Column]) -> Column:
    """Distinct non-NULL reason strings, sorted ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*candidates))))


def record_reasons() -> Column:
    """Why a record cannot be used: 'F:null', 'oldpeak:nan', 'F:range', 'output:range'."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in FEATURE_FIELDS]
    reasons += [F.when(F.isnan(F.col(c)), F.lit(f"{c}:nan")) for c in FEATURE_FIELDS if c in DOUBLE_FIELDS]
    reasons += [F.when(F.col(c).isNotNull() & ~in_domain(c), F.lit(f"{c}:range")) for c in CODE_FIELDS]
    reasons.append(F.when(F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(0, 1), F.lit(f"{LABEL}:range")))
    return sorted_reasons(reasons)


def validate(df: DataFrame, key: str = "record_id") -> DataFrame:
    """key, is_valid and the sorted reasons of each record; valid records have none."""
    return df.select(key, record_reasons().alias("reasons")).select(
        key, (F.size("reasons") == 0).alias("is_valid"), "reasons"
    )


def fit_imputer(train: DataFrame) -> "tuple":
    """Fit fill values on training rows: means for numerics, most frequent code for codes.

    Returns the two fitted MLlib imputer models (numeric, codes). NULL and NaN are missing.
    """
    numeric = Imputer(strategy="mean", inputCols=NUMERIC_FIELDS, outputCols=[f"_fill_{c}" for c in NUMERIC_FIELDS])
    codes = Imputer(strategy="mode", inputCols=CODE_FIELDS, outputCols=[f"_fill_{c}" for c in CODE_FIELDS])
    cast = train.select(
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS],
        *[F.col(c).cast("double").alias(c) for c in CODE_FIELDS],
    )
    return numeric.fit(cast), codes.fit(cast)


def fill_values(models: tuple) -> tuple[dict, dict]:
    """The fitted means of numeric fields and most frequent codes of code fields."""
    numeric, codes = models
    return numeric.surrogateDF.first().asDict(), codes.surrogateDF.first().asDict()


def impute(df: DataFrame, models: tuple, keep: list[str]) -> DataFrame:
    """Fill missing feature values with fitted values; numerics become DOUBLE, codes stay BIGINT."""
    means, modes = fill_values(models)
    out = [F.col(c) for c in keep]
    for c in FEATURE_FIELDS:
        v = F.col(c).cast("double")
        if c in NUMERIC_FIELDS:
            missing = v.isNull() | F.isnan(v)
            out.append(F.when(missing, F.lit(means[c])).otherwise(v).alias(c))
        else:
            fill = modes[c]
            fill_col = F.lit(None).cast("bigint") if fill is None else F.lit(int(fill)).cast("bigint")
            out.append(F.coalesce(F.col(c), fill_col).alias(c))
    return df.select(*out, F.col(LABEL).alias("label"))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per value of the label, NULL and odd values forming their own groups."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def normalized_site(site: Column) -> Column:
    return F.lower(strip_space(site))


def site_codes(sites: DataFrame, column: str, folder: str) -> DataFrame:
    """The distinct non-NULL names in `column` with their 0-based place in ascending text order.

    Names are sorted in ranges, one for each task, and a range starts where those before it end.
    They are written to `folder`, so that the ranges stay as they are.
    """
    names = sites.select(column).where(F.col(column).isNotNull()).distinct()
    names = names.repartitionByRange(column).sortWithinPartitions(column)
    # the number of a row is its range, shifted, plus its place in the range
    ranked = materialize(names.withColumn("_number", F.monotonically_increasing_id()), folder)
    ranked = ranked.withColumn("_range", F.shiftright("_number", 33))
    ranges = ranked.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_number").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranked.join(ranges, "_range").select(column, (F.col("_number") + F.col("_shift")).cast("double").alias("site_index"))


def equal_fields() -> list[Column]:
    """Grouping keys that treat records with all 14 fields equal as one (NULL = NULL, NaN = NaN)."""
    return [F.col(c) for c in RECORD_FIELDS]


def repeated_groups(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Groups of two or more distinct records with identical fields and label.

    The aggregation is partial: each task first reduces its rows per group, so a group holding
    a large share of all rows does not land whole on one task before combining.
    """
    return (
        df.groupBy(*equal_fields())
        .agg(
            F.min(key).alias("first_record_id"),
            F.count(F.lit(1)).alias("n_records"),
            F.sort_array(F.collect_list(key)).alias("record_ids"),
        )
        .filter(F.col("n_records") >= 2)
        .select("first_record_id", "n_records", "record_ids")
    )


def leaking_groups(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Groups of identical records with members on both sides of the split."""
    return (
        df.groupBy(*equal_fields())
        .agg(
            F.min(key).alias("first_record_id"),
            F.count_if(F.col("is_train")).alias("n_train"),
            F.count_if(~F.col("is_train")).alias("n_test"),
        )
        .filter((F.col("n_train") > 0) & (F.col("n_test") > 0))
        .select("first_record_id", "n_train", "n_test")
    )
