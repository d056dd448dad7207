"""Batch jobs that apply the saved logistic scorers (`scorer_models`, `scorer_slots`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import metrics as M
from vitalspark.operators import records as R
from vitalspark.operators import scorers as S
from vitalspark.plans.records import heart_records
from vitalspark.sources.tables import read_table
from vitalspark.spec import FEATURE_FIELDS, RECORD_FIELDS


def scorers(spark: SparkSession, tables_dir: str) -> list[S.Scorer]:
    """Every saved scorer, read once."""
    return S.load_scorers(read_table(spark, tables_dir, "scorer_models"), read_table(spark, tables_dir, "scorer_slots"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(heart_records(spark, tables_dir).select("record_id", *RECORD_FIELDS))


def _scored(spark: SparkSession, tables_dir: str, chosen: list[S.Scorer], records: DataFrame | None = None) -> DataFrame:
    records = (records if records is not None else _records(spark, tables_dir)).withColumnRenamed("output", "label")
    return S.score_with(records, chosen, ["record_id", "label", *FEATURE_FIELDS]).select(
        "model_id", "record_id", "label", "score", "prediction"
    )


def batch_score_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every scorable record under every scorer."""
    return _scored(spark, tables_dir, scorers(spark, tables_dir))


def preview_scored(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first `n` records by record_id as scored by the default numeric scorer."""
    chosen = S.default_scorer(scorers(spark, tables_dir))
    return (
        _scored(spark, tables_dir, [chosen])
        .orderBy("record_id")
        .limit(n)
        .select("record_id", "label", "score", "prediction")
    )


def score_and_evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorer: confusion counts, accuracy and exact AUC on labelled held-out records."""
    # Select the labelled held-out records first, so only they are scored.
    records = R.with_keyed_split(_records(spark, tables_dir))
    held_out = records.filter(~F.col("is_train") & F.col("output").isin(0, 1))
    scored = _scored(spark, tables_dir, scorers(spark, tables_dir), held_out)
    report = M.evaluate(scored, ["model_id"], keep_empty=False)
    return report.select("model_id", "n", "tp", "fp", "tn", "fn", "accuracy", "auc")


# DuckDB statements over the same tables, stating what the jobs above return.
_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_FIELDS)

BATCH_SCORE_LOGREG_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_id) record_id, output AS label, {_AS_DOUBLE} FROM heart_records),
long AS (SELECT record_id, label, unnest([{", ".join(repr(f) for f in FEATURE_FIELDS)}]) AS source,
                 unnest([{", ".join(FEATURE_FIELDS)}]) AS v FROM r),
x AS (
  SELECT s.model_id, long.record_id, long.label, s.weight, v,
         CASE WHEN s.code IS NOT NULL THEN CASE WHEN v = s.code THEN 1.0 ELSE 0.0 END
              WHEN s.hi = s.lo THEN 0.5 ELSE (v - s.lo) / (s.hi - s.lo) END AS x,
         v IS NOT NULL AND NOT isnan(v) AND (s.code IS NULL OR (v >= 0 AND v <= s.levels - 1)) AS ok
  FROM long JOIN (SELECT DISTINCT * FROM scorer_slots) s ON s.source = long.source
), m AS (
  SELECT x.model_id, record_id, any_value(label) AS label, bool_and(coalesce(ok, false)) AS ok,
         CASE WHEN count(x) = count(*)
              THEN 1 / (1 + exp(-(any_value(sm.intercept) + sum(weight * x)))) END AS score,
         any_value(sm.threshold) AS threshold
  FROM x JOIN scorer_models sm ON sm.model_id = x.model_id GROUP BY x.model_id, record_id
)
SELECT model_id, record_id, label, score, CAST(CASE WHEN score > threshold THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM m WHERE ok
"""

SCORE_AND_EVALUATE_HOLDOUT_SQL = f"""
WITH b AS ({BATCH_SCORE_LOGREG_SQL}),
t AS (SELECT * FROM b WHERE label IN (0, 1)
      AND CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 75),
c AS (SELECT model_id, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM t
      WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY model_id, score),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT model_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
      FROM w GROUP BY model_id),
k AS (SELECT model_id, count(*) AS n,
             count_if(label = 1 AND prediction = 1.0) AS tp, count_if(label = 0 AND prediction = 1.0) AS fp,
             count_if(label = 0 AND prediction = 0.0) AS tn, count_if(label = 1 AND prediction = 0.0) AS fn
      FROM t GROUP BY model_id)
SELECT model_id, n, tp, fp, tn, fn, (tp + tn) / n AS accuracy, auc FROM k LEFT JOIN a USING (model_id)
"""

PREVIEW_SCORED_SQL = f"""
SELECT record_id, label, score, prediction FROM ({BATCH_SCORE_LOGREG_SQL})
WHERE model_id = (SELECT min(model_id) FROM scorer_models WHERE kind = 'logreg_numeric')
ORDER BY record_id LIMIT 20
"""
