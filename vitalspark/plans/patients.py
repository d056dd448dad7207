"""Jobs that follow up patients: by their scored records over time, and by incomplete messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.operators import messages as MS
from vitalspark.operators import records as R
from vitalspark.operators import scorers as S
from vitalspark.operators.rows import rows_where
from vitalspark.plans.messages import heart_messages
from vitalspark.plans.records import heart_records, split_records
from vitalspark.plans.scoring import BATCH_SCORE_LOGREG_SQL, scorers
from vitalspark.session import materialize, run_folder
from vitalspark.spec import FEATURE_FIELDS, LABEL, RECORD_FIELDS

VISIT = ["recorded_at", "record_id", "score", "prediction"]


def latest_patient_risk(spark: SparkSession, tables_dir: str, scorer: S.Scorer | None = None) -> DataFrame:
    """Each patient's latest score, the one before it, and the number of scored records.

    Records without a time come before all others, equal times in order of record_id. Every
    task keeps the last two records of a patient before rows move, so a patient with very many
    records does not fill one task.
    """
    chosen = scorer or S.default_scorer(scorers(spark, tables_dir))
    records = R.distinct_records(
        heart_records(spark, tables_dir).select("record_id", "patient_id", "recorded_at", *FEATURE_FIELDS)
    )
    scored = S.score_with(records, [chosen], ["patient_id", "record_id", "recorded_at", *FEATURE_FIELDS])
    scored = materialize(scored.select("patient_id", *VISIT), f"{run_folder(spark, 'latest_patient_risk')}/scored")
    latest_first = Window.partitionBy("patient_id").orderBy(F.desc_nulls_last("recorded_at"), F.desc("record_id"))
    last_two = scored.withColumn("_back", F.row_number().over(latest_first)).filter(F.col("_back") <= 2)
    visits = last_two.groupBy("patient_id").agg(
        F.max(F.when(F.col("_back") == 1, F.struct(*VISIT))).alias("_last"),
        F.max(F.when(F.col("_back") == 2, F.col("score"))).alias("previous_score"),
    )
    counts = scored.groupBy(F.col("patient_id").alias("_patient")).agg(F.count(F.lit(1)).alias("n_scored"))
    return visits.join(counts, F.col("patient_id").eqNullSafe(F.col("_patient"))).select(
        "patient_id", "n_scored", "_last.record_id", "_last.recorded_at", "_last.score", "_last.prediction",
        "previous_score",
    )


def score_incomplete_messages(spark: SparkSession, tables_dir: str, scorer: S.Scorer | None = None) -> DataFrame:
    """Scores of messages that lack some of a scorer's fields, with the gaps filled from training records.

    `filled` names the fields that were missing or that the scorer cannot use. Messages without any
    usable field are left out, as are complete ones, which the scoring jobs already cover.
    """
    chosen = scorer or S.default_scorer(scorers(spark, tables_dir), "logreg_full")
    base = run_folder(spark, "score_incomplete_messages")
    train = materialize(split_records(spark, tables_dir, RECORD_FIELDS).filter("is_train"), f"{base}/train")
    means, modes = R.fill_values(R.fit_imputer(train))
    fill = {f: F.lit(v).cast("double") for f, v in {**means, **modes}.items()}
    usable = S.usable_fields(chosen)
    filled = F.array_compact(F.array(*[F.when(~ok, F.lit(f)) for f, ok in usable.items()]))
    decoded = MS.decode(MS.dedupe_positions(heart_messages(spark, tables_dir)))
    rows = decoded.select(*MS.POSITION, F.col(LABEL).alias("label"), *FEATURE_FIELDS, filled.alias("filled"))
    rows = rows_where(rows, F.size("filled").between(1, len(usable) - 1))
    values = [F.when(F.array_contains("filled", f), fill[f]).otherwise(F.col(f).cast("double")).alias(f) for f in FEATURE_FIELDS]
    keep = [*MS.POSITION, "label", "filled"]
    return S.score_with(rows.select(*keep, *values), [chosen], [*keep, *FEATURE_FIELDS]).select(*keep, "score", "prediction")


# DuckDB statement over the same tables, stating what the job above returns.
LATEST_PATIENT_RISK_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_id) record_id, patient_id, recorded_at FROM heart_records),
s AS (SELECT patient_id, record_id, recorded_at, score, prediction,
             row_number() OVER latest_first AS back, lead(score) OVER latest_first AS previous_score,
             count(*) OVER (PARTITION BY patient_id) AS n_scored
      FROM ({BATCH_SCORE_LOGREG_SQL}) JOIN r USING (record_id)
      WHERE model_id = (SELECT min(model_id) FROM scorer_models WHERE kind = 'logreg_numeric')
      WINDOW latest_first AS (PARTITION BY patient_id ORDER BY recorded_at DESC NULLS LAST, record_id DESC))
SELECT patient_id, n_scored, record_id, recorded_at, score, prediction, previous_score FROM s WHERE back = 1
"""
