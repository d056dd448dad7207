"""Evaluation of logged predictions (the `prediction_log` table).

The log holds, per model family and split side, the true label, the class probabilities and
the predicted class of each scored record. These jobs turn it into the figures that the
training scripts print: accuracy, confusion counts, derived rates, and ROC AUC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.vectors import positive_score as score_of
from vitalspark.operators import metrics as M
from vitalspark.sources.tables import read_table

GROUP = ["model_name", "split"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def _scored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).select(
        *GROUP, "label", "prediction", score_of(F.col("probability")).alias("score")
    )


def select_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, true label, class probabilities and predicted class of each logged prediction."""
    return _log(spark, tables_dir).select("prediction_id", "label", "probability", "prediction")


def positive_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class-1 probability of each logged prediction."""
    return _log(spark, tables_dir).select("prediction_id", score_of(F.col("probability")).alias("score"))


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prediction, label) as doubles, the input of multiclass metrics; NULL pairs dropped."""
    return (
        _log(spark, tables_dir)
        .filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
        .select("prediction_id", "prediction", F.col("label").cast("double").alias("label"))
    )


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_counts(_log(spark, tables_dir), GROUP)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of predictions equal to the label, per model and split."""
    return _counts(spark, tables_dir).select(*GROUP, "n", M.accuracy().alias("accuracy"))


def crosstab_label_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-by-prediction counts, one row per model, split and true label."""
    return M.crosstab(_log(spark, tables_dir), GROUP)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, tn, fn for the positive class 1, per model and split."""
    return _counts(spark, tables_dir).select(*GROUP, "tp", "fp", "tn", "fn")


def sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir).select(*GROUP, M.sensitivity().alias("sensitivity"))


def specificity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir).select(*GROUP, M.specificity().alias("specificity"))


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir).select(*GROUP, M.precision().alias("precision"))


def f1_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir).select(*GROUP, M.f1_positive().alias("f1"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the class-1 probability per model and split."""
    return M.roc_auc(_scored_log(spark, tables_dir), GROUP)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC with the distinct scores grouped into at most 1,000 runs per model and split."""
    return M.roc_auc_binned(_scored_log(spark, tables_dir), GROUP)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure in one row per model and split: counts, rates and AUC."""
    report = M.evaluate(_scored_log(spark, tables_dir), GROUP)
    return report.select(
        *GROUP, "n", "tp", "fp", "tn", "fn",
        "accuracy", "sensitivity", "specificity", "precision", "f1", "auc",
    )


def compare_models_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model families on their test predictions, ranked by AUC (1 = best)."""
    log = _scored_log(spark, tables_dir).filter(F.col("split") == "test")
    report = M.evaluate(log, ["model_name"])
    # One row per model: the ranking window runs over the small aggregated table.
    rank = F.when(F.col("auc").isNotNull(), F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())))
    return report.select("model_name", "n", "accuracy", "f1", "auc", rank.cast("int").alias("auc_rank"))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, split and tenth of the class-1 score range ([0, 0.1), ..., [0.9, 1.0]):
    rows, mean score and observed positive rate, to check that scores read as probabilities.

    Rows need label 0 or 1 and a real score; scores outside [0, 1] join the end bins.
    """
    log = _scored_log(spark, tables_dir)
    rows = log.filter(F.col("label").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score"))
    decile = F.least(F.greatest(F.floor(F.col("score") * 10), F.lit(0)), F.lit(9)).cast("int")
    return rows.groupBy(*GROUP, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("positive_rate")
    )


# DuckDB statements over the same tables, stating what the jobs above return.
_VALID = "label IN (0, 1) AND prediction IN (0.0, 1.0)"

CONFUSION_COUNTS_SQL = f"""
SELECT model_name, split,
       CAST(count_if({_VALID}) AS BIGINT) AS n,
       CAST(count_if({_VALID} AND label = 1 AND prediction = 1.0) AS BIGINT) AS tp,
       CAST(count_if({_VALID} AND label = 0 AND prediction = 1.0) AS BIGINT) AS fp,
       CAST(count_if({_VALID} AND label = 0 AND prediction = 0.0) AS BIGINT) AS tn,
       CAST(count_if({_VALID} AND label = 1 AND prediction = 0.0) AS BIGINT) AS fn
FROM prediction_log GROUP BY model_name, split
"""

ACCURACY_SQL = f"""
SELECT model_name, split, n, (tp + tn) / n AS accuracy
FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0
"""

CONFUSION_MATRIX_SQL = f"SELECT model_name, split, tp, fp, tn, fn FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0"

SENSITIVITY_SQL = f"""
SELECT model_name, split, tp / nullif(tp + fn, 0) AS sensitivity FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0
"""

SPECIFICITY_SQL = f"""
SELECT model_name, split, tn / nullif(tn + fp, 0) AS specificity FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0
"""

PRECISION_SQL = f"""
SELECT model_name, split, tp / nullif(tp + fp, 0) AS precision FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0
"""

F1_POSITIVE_SQL = f"""
SELECT model_name, split, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM ({CONFUSION_COUNTS_SQL}) WHERE n > 0
"""

CROSSTAB_SQL = f"""
SELECT model_name, split, label,
       CAST(count_if(prediction = 0.0) AS BIGINT) AS pred_0,
       CAST(count_if(prediction = 1.0) AS BIGINT) AS pred_1
FROM prediction_log WHERE {_VALID} GROUP BY model_name, split, label
"""

ROC_AUC_SQL = """
WITH r AS (
  SELECT model_name, split, label, probability[2] AS s FROM prediction_log
  WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])
), c AS (
  SELECT model_name, split, s, count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM r GROUP BY model_name, split, s
), w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, split ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
)
SELECT model_name, split, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM w GROUP BY model_name, split
"""

EVALUATION_REPORT_SQL = f"""
SELECT c.model_name, c.split, n, tp, fp, tn, fn,
       (tp + tn) / nullif(n, 0) AS accuracy,
       tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS precision,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       a.auc
FROM ({CONFUSION_COUNTS_SQL}) c LEFT JOIN ({ROC_AUC_SQL}) a USING (model_name, split)
"""

CALIBRATION_BY_DECILE_SQL = """
SELECT model_name, split, CAST(least(greatest(floor(probability[2] * 10), 0), 9) AS INTEGER) AS decile,
       count(*) AS n, avg(probability[2]) AS mean_score, avg(label) AS positive_rate
FROM prediction_log
WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])
GROUP BY ALL
"""

SELECT_PREDICTIONS_SQL = "SELECT prediction_id, label, probability, prediction FROM prediction_log"

POSITIVE_SCORE_SQL = "SELECT prediction_id, probability[2] AS score FROM prediction_log"

PREDICTION_PAIRS_SQL = """
SELECT prediction_id, prediction, CAST(label AS DOUBLE) AS label FROM prediction_log
WHERE label IS NOT NULL AND prediction IS NOT NULL
"""

COMPARE_MODELS_REPORT_SQL = f"""
WITH t AS (SELECT * FROM prediction_log WHERE split = 'test'),
c AS (
  SELECT model_name,
         CAST(count_if({_VALID}) AS BIGINT) AS n,
         count_if({_VALID} AND label = 1 AND prediction = 1.0) AS tp,
         count_if({_VALID} AND label = 0 AND prediction = 1.0) AS fp,
         count_if({_VALID} AND label = 0 AND prediction = 0.0) AS tn,
         count_if({_VALID} AND label = 1 AND prediction = 0.0) AS fn
  FROM t GROUP BY model_name
), s AS (
  SELECT model_name, probability[2] AS s, label FROM t
  WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])
), k AS (
  SELECT model_name, s, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s GROUP BY model_name, s
), w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM k
), a AS (
  SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM w GROUP BY model_name
), r AS (SELECT c.*, a.auc FROM c LEFT JOIN a USING (model_name))
SELECT model_name, n, (tp + tn) / nullif(n, 0) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, auc,
       CASE WHEN auc IS NOT NULL THEN CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) END AS auc_rank
FROM r
"""
