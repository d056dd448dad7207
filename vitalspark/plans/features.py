"""Feature jobs: the numeric and full feature vectors, their fitted statistics and layout.

Feature statistics are learned on the usable training rows of the keyed split and applied
to all usable rows. Numeric-only jobs use the rows a numeric model can use; full-vector jobs
use the rows a full model can use, minus test rows with a code the training rows never
reached.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators import features as FT
from vitalspark.operators import records as R
from vitalspark.plans.records import heart_records
from vitalspark.session import materialize, run_folder
from vitalspark.spec import CODE_DOMAINS, DEFAULT_SPEC, NUMERIC_FIELDS, NUMERIC_SPEC, RECORD_FIELDS


def numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the numeric model with the keyed split."""
    # Repeats are exact copies, so unusable rows can go first, while the table is read.
    rows = R.usable_numeric(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))
    return R.with_keyed_split(R.distinct_records(rows))


def full_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the full model with the keyed split."""
    rows = R.usable_full(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))
    return R.with_keyed_split(R.distinct_records(rows))


def assemble_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five numeric fields of each complete record as one array, values unchanged."""
    records = R.distinct_records(heart_records(spark, tables_dir).select("record_id", *NUMERIC_FIELDS))
    assembler = VectorAssembler(inputCols=NUMERIC_FIELDS, outputCol="_v", handleInvalid="skip")
    return assembler.transform(records).select("record_id", FT.as_array("_v").alias("features"))


def minmax_scale_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numerics rescaled by the min and max of usable training rows, not clipped."""
    rows = materialize(numeric_rows(spark, tables_dir), f"{run_folder(spark, 'minmax_scale_numeric')}/prepared")
    model = FT.fit_features(rows.filter("is_train"), NUMERIC_SPEC)
    return model.transform(rows).select("record_id", "is_train", FT.as_array(FT.FEATURES).alias("scaled"))


def _full(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fitted feature stages and the rows they can encode."""
    rows = materialize(full_rows(spark, tables_dir), f"{run_folder(spark, 'full_features')}/prepared")
    model = FT.fit_features(rows.filter("is_train"), DEFAULT_SPEC)
    return model, FT.within_levels(rows, FT.feature_stats(model))


def _fitted(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The feature stages alone. Repeated records change no range or level, so all rows may stay."""
    rows = R.usable_full(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))
    return FT.fit_features(R.with_keyed_split(rows).filter("is_train"), DEFAULT_SPEC)


def one_hot_encode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept record and code field with its drop-last one-hot vector."""
    model, kept = _full(spark, tables_dir)
    return FT.one_hot_rows(model.transform(kept), "record_id")


def assemble_full_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot code blocks followed by the scaled numerics, per kept record."""
    model, kept = _full(spark, tables_dir)
    return model.transform(kept).select("record_id", "is_train", FT.as_array(FT.FEATURES).alias("features"))


def fit_feature_stats(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scaling range per numeric field and level count per code field, saved as a stage."""
    model = _fitted(spark, tables_dir)
    stats = FT.feature_stats(model)
    model.write().overwrite().save(model_dir or f"{run_folder(spark, 'fit_feature_stats')}/features")
    rows = [(f, "numeric", lo, hi, None) for f, lo, hi in zip(stats.numeric, stats.lo, stats.hi)]
    rows += [(f, "code", None, None, n) for f, n in zip(stats.categorical, stats.levels)]
    return spark.createDataFrame(rows, "field string, role string, min double, max double, levels bigint")


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot of the full vector with its field, code and name."""
    stats = FT.feature_stats(_fitted(spark, tables_dir))
    return spark.createDataFrame(FT.layout_rows(stats), "slot int, field string, code bigint, name string")




# DuckDB statements over the same tables, stating what the jobs above return.
_CODES = list(DEFAULT_SPEC.categorical)
_BUCKET = "CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100"
_DOMAINS = CODE_DOMAINS
_PRESENT_NUMERIC = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FIELDS) + " AND NOT isnan(oldpeak)"
_PRESENT_ALL = " AND ".join(f"{c} IS NOT NULL" for c in RECORD_FIELDS if c != "output") + " AND NOT isnan(oldpeak)"
_IN_DOMAIN = " AND ".join(f"{c} BETWEEN {lo} AND {hi}" for c, (lo, hi) in _DOMAINS.items())
_ONE = "(SELECT DISTINCT ON (record_id) * FROM heart_records)"


def _scaled_list(stats: str) -> str:
    parts = [
        f"CASE WHEN {stats}.hi_{c} = {stats}.lo_{c} THEN 0.5 "
        f"ELSE (CAST({c} AS DOUBLE) - {stats}.lo_{c}) / ({stats}.hi_{c} - {stats}.lo_{c}) END"
        for c in NUMERIC_FIELDS
    ]
    return "[" + ", ".join(parts) + "]"


_RANGES = ", ".join(f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CAST(max({c}) AS DOUBLE) AS hi_{c}" for c in NUMERIC_FIELDS)
_LEVELS = ", ".join(f"max({c}) + 1 AS n_{c}" for c in _CODES)
_BELOW_LEVELS = " AND ".join(f"{c} < n_{c}" for c in _CODES)

_FULL_ROWS = f"""
u AS (SELECT *, {_BUCKET} < 75 AS is_train FROM {_ONE} WHERE output IN (0, 1) AND {_PRESENT_ALL} AND {_IN_DOMAIN}),
st AS (SELECT {_RANGES}, {_LEVELS} FROM u WHERE is_train),
k AS (SELECT u.*, st.* FROM u, st WHERE {_BELOW_LEVELS})
"""


def _onehot(c: str) -> str:
    return f"list_transform(range(n_{c} - 1), lambda i: CASE WHEN {c} = i THEN 1.0 ELSE 0.0 END)"


MINMAX_SCALE_NUMERIC_SQL = f"""
WITH u AS (SELECT *, {_BUCKET} < 75 AS is_train FROM {_ONE} WHERE output IN (0, 1) AND {_PRESENT_NUMERIC}),
st AS (SELECT {_RANGES} FROM u WHERE is_train)
SELECT record_id, is_train, {_scaled_list("st")} AS scaled FROM u, st
"""

ASSEMBLE_NUMERIC_FEATURES_SQL = f"""
SELECT record_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_FIELDS)}] AS features
FROM {_ONE} WHERE {_PRESENT_NUMERIC}
"""

ONE_HOT_ENCODE_CODES_SQL = f"""
WITH {_FULL_ROWS}
SELECT record_id, unnest([{", ".join(repr(c) for c in _CODES)}]) AS field,
       unnest([{", ".join(_onehot(c) for c in _CODES)}]) AS vector
FROM k
"""

ASSEMBLE_FULL_FEATURES_SQL = f"""
WITH {_FULL_ROWS}
SELECT record_id, is_train, flatten([{", ".join(_onehot(c) for c in _CODES)}, {_scaled_list("k")}]) AS features
FROM k
"""

FIT_FEATURE_STATS_SQL = f"""
WITH {_FULL_ROWS}
SELECT unnest([{", ".join(repr(c) for c in NUMERIC_FIELDS + _CODES)}]) AS field,
       unnest([{", ".join(["'numeric'"] * len(NUMERIC_FIELDS) + ["'code'"] * len(_CODES))}]) AS role,
       unnest([{", ".join([f"lo_{c}" for c in NUMERIC_FIELDS] + ["NULL"] * len(_CODES))}]) AS min,
       unnest([{", ".join([f"hi_{c}" for c in NUMERIC_FIELDS] + ["NULL"] * len(_CODES))}]) AS max,
       unnest([{", ".join(["NULL"] * len(NUMERIC_FIELDS) + [f"CAST(n_{c} AS BIGINT)" for c in _CODES])}]) AS levels
FROM st
"""

FEATURE_LAYOUT_SQL = f"""
WITH {_FULL_ROWS},
slots AS (
  SELECT unnest([{", ".join(f"{i}" for i in range(len(_CODES) + len(NUMERIC_FIELDS)))}]) AS pos,
         unnest([{", ".join(repr(c) for c in _CODES + NUMERIC_FIELDS)}]) AS field,
         unnest([{", ".join([f"range(n_{c} - 1)" for c in _CODES] + ["[NULL]"] * len(NUMERIC_FIELDS))}]) AS codes
  FROM st
), each AS (SELECT pos, field, unnest(codes) AS code FROM slots)
SELECT CAST(row_number() OVER (ORDER BY pos, code) - 1 AS INTEGER) AS slot, field, CAST(code AS BIGINT) AS code,
       CASE WHEN code IS NULL THEN field ELSE field || '=' || CAST(code AS VARCHAR) END AS name
FROM each
"""
