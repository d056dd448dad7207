"""Jobs over the labelled record table `heart_records`: identity, splits, quality, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import records as R
from vitalspark.operators.rows import rows_where
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table
from vitalspark.spec import CODE_DOMAINS, RECORD_FIELDS


def heart_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heart_records")


def split_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id with the keyed split (`bucket`, `is_train`)."""
    df = heart_records(spark, tables_dir)
    if columns is not None:
        df = df.select("record_id", *columns)
    return R.with_keyed_split(R.distinct_records(df))


def rename_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record row, repeats included, with the target column named `label`."""
    return R.rename_label(heart_records(spark, tables_dir))


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, bucket and is_train for each distinct record (seed 42, 75% train)."""
    ids = heart_records(spark, tables_dir).select("record_id").distinct()
    return R.with_keyed_split(ids).select("record_id", "bucket", "is_train")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id and a seeded random train flag per row, about 75% train."""
    return R.with_random_split(heart_records(spark, tables_dir).select("record_id")).select("record_id", "is_train")


def validate_records(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per record: is_valid and every reason it cannot be used; invalid ones are quarantined."""
    records = R.distinct_records(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))
    checked = records.select("*", R.record_reasons().alias("reasons"))
    target = quarantine_dir or f"{run_folder(spark, 'validate_records')}/quarantine"
    rows_where(checked, F.size("reasons") > 0).write.mode("overwrite").parquet(target)
    return checked.select("record_id", (F.size("reasons") == 0).alias("is_valid"), "reasons")


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with all 14 fields present (NaN counts as missing), one per record_id."""
    # Repeats are exact copies, so incomplete rows can go first, while the table is read.
    return R.distinct_records(R.complete(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS)))


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing features from training records: means for numerics, modes for codes."""
    records = materialize(split_records(spark, tables_dir, RECORD_FIELDS), f"{run_folder(spark, 'impute_missing')}/prepared")
    models = R.fit_imputer(records.filter("is_train"))
    return R.impute(records, models, ["record_id", "is_train"])


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per label value."""
    return R.class_balance(R.distinct_records(heart_records(spark, tables_dir).select("record_id", "output")))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site_norm (trimmed, lower case) and its 0-based alphabetical code per record."""
    raw = heart_records(spark, tables_dir).select("record_id", R.normalized_site(F.col("site")).alias("site_norm"))
    # The distinct site names do not depend on repeats, so the codes come from the raw rows and
    # only the output is reduced to one row per record.
    codes = R.site_codes(raw, "site_norm", f"{run_folder(spark, 'index_categories')}/codes")
    return R.distinct_records(raw).join(codes, "site_norm", "left").select("record_id", "site_norm", "site_index")


def find_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct records with identical measurements and label."""
    records = R.distinct_records(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))
    return R.repeated_groups(records)


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical records with members on both sides of the keyed split."""
    return R.leaking_groups(split_records(spark, tables_dir, RECORD_FIELDS))




def site_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collecting site (trimmed, lower case; NULL its own group): distinct records, how
    many cannot be used and why that share is, unlabelled and positive counts.

    One partial aggregation by site, so the largest site does not reach one task whole.
    """
    records = R.distinct_records(heart_records(spark, tables_dir).select("record_id", "site", *RECORD_FIELDS))
    checked = records.select(
        R.normalized_site(F.col("site")).alias("site_norm"), R.record_reasons().alias("reasons"), "output"
    )
    out = checked.groupBy("site_norm").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("reasons") > 0).alias("n_invalid"),
        F.count_if(F.col("output").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("output") == 1).alias("n_positive"),
    )
    return out.select(
        "site_norm", "n_records", "n_invalid",
        (F.col("n_invalid") / F.col("n_records")).alias("invalid_share"), "n_unlabelled", "n_positive",
    )


def site_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised collecting site and validation reason: distinct records with that
    reason, to see which field each site gets wrong. A record counts once per reason."""
    records = R.distinct_records(heart_records(spark, tables_dir).select("record_id", "site", *RECORD_FIELDS))
    reasons = records.select(
        R.normalized_site(F.col("site")).alias("site_norm"), F.explode(R.record_reasons()).alias("reason")
    )
    return reasons.groupBy("site_norm", "reason").agg(F.count(F.lit(1)).alias("n_records"))


# DuckDB statements over the same tables, stating what the jobs above return.
_FIELDS = ", ".join(RECORD_FIELDS)
_ONE_PER_RECORD = "(SELECT DISTINCT ON (record_id) * FROM heart_records)"
_BUCKET = "CAST(CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)"
_CODE_DOMAINS_SQL = CODE_DOMAINS

KEYED_SPLIT_SQL = f"""
SELECT record_id, {_BUCKET} AS bucket, {_BUCKET} < 75 AS is_train
FROM (SELECT DISTINCT record_id FROM heart_records)
"""

CLASS_BALANCE_SQL = f"SELECT output AS label, count(*) AS n FROM {_ONE_PER_RECORD} GROUP BY output"

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT record_id, {_FIELDS} FROM {_ONE_PER_RECORD}
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in RECORD_FIELDS)} AND NOT isnan(oldpeak)
"""

_REASONS = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN '{c}:null' END" for c in RECORD_FIELDS if c != "output"]
    + ["CASE WHEN isnan(oldpeak) THEN 'oldpeak:nan' END"]
    + [f"CASE WHEN {c} NOT BETWEEN {lo} AND {hi} THEN '{c}:range' END" for c, (lo, hi) in _CODE_DOMAINS_SQL.items()]
    + ["CASE WHEN output NOT IN (0, 1) THEN 'output:range' END"]
)

VALIDATE_RECORDS_SQL = f"""
SELECT record_id, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT record_id, list_sort(list_distinct(list_filter([{_REASONS}], lambda x: x IS NOT NULL))) AS reasons
  FROM {_ONE_PER_RECORD})
"""

INDEX_CATEGORIES_SQL = f"""
WITH r AS (SELECT record_id, lower(trim(site)) AS site_norm FROM {_ONE_PER_RECORD}),
s AS (SELECT site_norm, CAST(row_number() OVER (ORDER BY site_norm) - 1 AS DOUBLE) AS site_index
      FROM (SELECT DISTINCT site_norm FROM r WHERE site_norm IS NOT NULL))
SELECT record_id, r.site_norm, s.site_index FROM r LEFT JOIN s USING (site_norm)
"""

FIND_REPEATED_RECORDS_SQL = f"""
SELECT min(record_id) AS first_record_id, count(*) AS n_records, list_sort(list(record_id)) AS record_ids
FROM {_ONE_PER_RECORD} GROUP BY {_FIELDS} HAVING count(*) >= 2
"""

SPLIT_LEAKAGE_CHECK_SQL = f"""
SELECT min(record_id) AS first_record_id, count_if({_BUCKET} < 75) AS n_train, count_if({_BUCKET} >= 75) AS n_test
FROM {_ONE_PER_RECORD} GROUP BY {_FIELDS} HAVING count_if({_BUCKET} < 75) > 0 AND count_if({_BUCKET} >= 75) > 0
"""

_NUMERICS = ["age", "trtbps", "chol", "thalachh", "oldpeak"]
_CODES = list(_CODE_DOMAINS_SQL)
_MEANS = ", ".join(f"avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END) AS m_{c}" for c in _NUMERICS)
_MODES = ", ".join(
    f"(SELECT {c} FROM s WHERE is_train AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS m_{c}"
    for c in _CODES
)
_FILLED = ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN m_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
    if c in _NUMERICS else f"coalesce({c}, m_{c}) AS {c}"
    for c in RECORD_FIELDS if c != "output"
)

IMPUTE_MISSING_SQL = f"""
WITH s AS (SELECT *, {_BUCKET} < 75 AS is_train FROM {_ONE_PER_RECORD}),
means AS (SELECT {_MEANS} FROM s WHERE is_train),
modes AS (SELECT {_MODES})
SELECT record_id, is_train, {_FILLED}, output AS label FROM s, means, modes
"""

SITE_QUALITY_REPORT_SQL = f"""
SELECT lower(trim(site)) AS site_norm, count(*) AS n_records,
       count_if(len(list_filter([{_REASONS}], lambda x: x IS NOT NULL)) > 0) AS n_invalid,
       count_if(len(list_filter([{_REASONS}], lambda x: x IS NOT NULL)) > 0) / count(*) AS invalid_share,
       count_if(output IS NULL) AS n_unlabelled, count_if(output = 1) AS n_positive
FROM {_ONE_PER_RECORD} GROUP BY lower(trim(site))
"""

RENAME_LABEL_SQL = "SELECT * EXCLUDE (output), output AS label FROM heart_records"

SITE_REASON_COUNTS_SQL = f"""
SELECT site_norm, reason, count(*) AS n_records FROM (
  SELECT lower(trim(site)) AS site_norm,
         unnest(list_distinct(list_filter([{_REASONS}], lambda x: x IS NOT NULL))) AS reason
  FROM {_ONE_PER_RECORD})
GROUP BY site_norm, reason
"""
