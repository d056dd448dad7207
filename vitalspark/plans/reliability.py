"""How far logged model scores can be relied on: alarms, probabilities and groups of patients."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.vectors import positive_score
from vitalspark.operators.prefix import score_bucket, sums_before
from vitalspark.operators.records import distinct_records
from vitalspark.plans.records import heart_records
from vitalspark.session import run_folder
from vitalspark.sources.tables import read_table
from vitalspark.spec import CODE_FIELDS

# Positives of the training side that an alarm must catch, in per cent.
CAUGHT_PERCENT = 95

TRAITS = sorted(["age_decade", *CODE_FIELDS])


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions that have a score."""
    log = read_table(spark, tables_dir, "prediction_log").withColumn("score", positive_score(F.col("probability")))
    return log.select("prediction_id", "model_name", "split", "label", "score").where("score IS NOT NULL AND NOT isnan(score)")


def alarm_thresholds(scores: DataFrame, caught_percent: int = CAUGHT_PERCENT) -> DataFrame:
    """For each model the highest of its scores from which alarms catch enough positives."""
    counts = scores.groupBy("model_name", "score").agg(F.count_if(F.col("label") == 1).alias("pos"))
    missed = sums_before(counts, ["model_name"], "score", score_bucket(F.col("score")), ["pos"])
    totals = counts.groupBy("model_name").agg(F.sum("pos").alias("total")).where("total > 0")
    enough = 100 * (F.col("total") - F.col("pos_before")) >= caught_percent * F.col("total")
    return missed.join(totals, "model_name").where(enough).groupBy("model_name").agg(F.max("score").alias("threshold"))


def choose_alarm_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score from which each model should raise an alarm, and what that gives on each split.

    It is chosen on training predictions alone, so that the test side shows how well it carries over.
    """
    scores = _scores(spark, tables_dir).where(F.col("label").isin(0, 1))
    chosen = alarm_thresholds(scores.where("split = 'train'"))
    positive, alarm = F.col("label") == 1, F.col("score") >= F.col("threshold")
    out = scores.join(chosen, "model_name").groupBy("model_name", "split", "threshold").agg(
        F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"),
        F.count_if(positive & alarm).alias("caught"), F.count_if(~positive & ~alarm).alias("spared"),
    )
    return out.select(
        "model_name", "split", "threshold", "n_pos", "n_neg",
        F.try_divide("caught", "n_pos").alias("sensitivity"), F.try_divide("spared", "n_neg").alias("specificity"),
    )


def calibrate_scores(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each finite score beside the probability that its model's training predictions give it.

    The correction of a model is an isotonic regression, saved to `model_dir/<model name>` for use
    on new scores. Models without labelled training predictions are left out.
    """
    scores = _scores(spark, tables_dir).where(F.abs("score") < float("inf"))
    labelled = scores.where((F.col("split") == "train") & F.col("label").isin(0, 1))
    # predictions with one score act as one, with their number as its weight
    points = labelled.groupBy("model_name", "score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    folder = model_dir or f"{run_folder(spark, 'calibrate_scores')}/corrections"
    regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="calibrated")
    out = scores.limit(0).withColumn("calibrated", F.lit(0.0))
    for name in [r.model_name for r in points.select("model_name").distinct().collect()]:
        of_model = F.col("model_name") == name
        regression.fit(points.where(of_model)).write().overwrite().save(f"{folder}/{name}")
        out = out.unionByName(IsotonicRegressionModel.load(f"{folder}/{name}").transform(scores.where(of_model)))
    return out.select("prediction_id", "model_name", "score", "calibrated")


def patient_group_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each model for patients who share one trait or two, beside its overall accuracy.

    Predictions are first counted by all traits together. What is then regrouped for each choice of
    traits grows with the different patients that exist and not with the predictions.
    """
    decade = (F.floor(F.col("age") / 10) * 10).alias("age_decade")
    records = distinct_records(heart_records(spark, tables_dir).select("record_id", decade, *CODE_FIELDS))
    log = read_table(spark, tables_dir, "prediction_log").where(
        (F.col("split") == "test") & F.col("label").isin(0, 1) & F.col("prediction").isin(0.0, 1.0)
    )
    right, positive = F.col("prediction") == F.col("label"), F.col("label") == 1
    sums = ["n", "right", "positives", "caught"]
    counts = log.select("record_id", "model_name", "label", "prediction").join(records, "record_id").groupBy("model_name", *TRAITS).agg(
        F.count("*").alias("n"), F.count_if(right).alias("right"),
        F.count_if(positive).alias("positives"), F.count_if(positive & right).alias("caught"),
    )
    none = F.lit(None)
    kind = "struct<trait_1: string, value_1: bigint, trait_2: string, value_2: bigint>"
    groups = [F.struct(F.lit(a), F.col(a), none, none).cast(kind) for a in TRAITS]
    groups += [F.struct(F.lit(a), F.col(a), F.lit(b), F.col(b)).cast(kind) for a, b in combinations(TRAITS, 2)]
    overall = counts.groupBy("model_name").agg((F.sum("right") / F.sum("n")).alias("model_accuracy"))
    by = ["model_name", "trait_1", "value_1", "trait_2", "value_2"]
    out = counts.select("model_name", *sums, F.inline(F.array(*groups))).groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums])
    return out.join(overall, "model_name").select(
        *by, "n", (F.col("right") / F.col("n")).alias("accuracy"), F.try_divide("caught", "positives").alias("sensitivity"), "model_accuracy"
    )


# DuckDB statements over the same tables, stating what the jobs above return.
CHOOSE_ALARM_THRESHOLD_SQL = """
WITH r AS (SELECT model_name, split, label, probability[2] AS score FROM prediction_log
           WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])),
c AS (SELECT model_name, score, sum(count_if(label = 1)) OVER (PARTITION BY model_name ORDER BY score DESC) AS caught,
             sum(count_if(label = 1)) OVER (PARTITION BY model_name) AS total
      FROM r WHERE split = 'train' GROUP BY model_name, score),
t AS (SELECT model_name, max(score) AS threshold FROM c WHERE total > 0 AND 20 * caught >= 19 * total GROUP BY model_name)
SELECT model_name, split, threshold, count_if(label = 1) AS n_pos, count_if(label = 0) AS n_neg,
       count_if(label = 1 AND score >= threshold) / nullif(count_if(label = 1), 0) AS sensitivity,
       count_if(label = 0 AND score < threshold) / nullif(count_if(label = 0), 0) AS specificity
FROM r JOIN t USING (model_name) GROUP BY model_name, split, threshold
"""

_GROUPS = " UNION ALL ".join(
    [f"SELECT *, '{a}' AS trait_1, {a} AS value_1, NULL AS trait_2, NULL AS value_2 FROM p" for a in TRAITS]
    + [f"SELECT *, '{a}', {a}, '{b}', {b} FROM p" for a, b in combinations(TRAITS, 2)]
)

PATIENT_GROUP_ACCURACY_SQL = f"""
WITH p AS (SELECT model_name, label, prediction, CAST(floor(age / 10) * 10 AS BIGINT) AS age_decade, {", ".join(CODE_FIELDS)}
           FROM prediction_log l JOIN (SELECT DISTINCT ON (record_id) * FROM heart_records) r USING (record_id)
           WHERE split = 'test' AND label IN (0, 1) AND prediction IN (0, 1)),
m AS (SELECT model_name, avg(CAST(label = prediction AS INTEGER)) AS model_accuracy FROM p GROUP BY model_name)
SELECT model_name, trait_1, value_1, trait_2, value_2, count(*) AS n, avg(CAST(label = prediction AS INTEGER)) AS accuracy,
       count_if(label = 1 AND prediction = 1) / nullif(count_if(label = 1), 0) AS sensitivity, any_value(model_accuracy) AS model_accuracy
FROM ({_GROUPS}) JOIN m USING (model_name) GROUP BY ALL
"""
