"""Training jobs: fit feature stages and a classifier on the keyed training side, score the
held-out side, report the metrics and save the fitted pipeline.

All jobs take one row per record_id. The numeric job uses the five scaled numerics; the
full jobs use the one-hot codes followed by the scaled numerics. Each returns the held-out
predictions (record_id, label, score, prediction); the report and the model are written
under the run folder, or under `out_dir` when given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import features as FT
from vitalspark.operators import metrics as M
from vitalspark.operators import models as MD
from vitalspark.operators import scorers as S
from vitalspark.plans.features import full_rows, numeric_rows
from vitalspark.plans.scoring import scorers
from vitalspark.session import materialize, run_folder
from vitalspark.spec import DEFAULT_SPEC, NUMERIC_SPEC

KEEP = ["record_id", "label"]
FULL_NAMES = {"logreg": "logreg_full", "random_forest": "random_forest", "mlp": "mlp"}


@dataclass
class Trained:
    """A saved pipeline with its held-out predictions and where it was saved.

    `fitted` is the pipeline as training left it; `model`, its saved copy, does the scoring.
    """

    name: str
    fitted: PipelineModel
    model: PipelineModel
    test: DataFrame
    train: DataFrame
    path: str
    rows: DataFrame


def report(trained: Trained) -> DataFrame:
    """Train accuracy and every held-out figure of one trained model, one row per split."""
    both = trained.train.withColumn("split", F.lit("train")).unionByName(
        trained.test.withColumn("split", F.lit("test"))
    )
    return M.evaluate(both, ["split"]).withColumn("model_name", F.lit(trained.name))


def _saved_with_report(
    name: str, fitted: PipelineModel, path: str, rows: DataFrame, test: DataFrame, train: DataFrame
) -> Trained:
    """Save a fitted pipeline, score both sides with the saved copy and write the report."""
    model, argmax = MD.saved(fitted, path), name == FULL_NAMES["mlp"]
    trained = Trained(
        name, fitted, model, MD.score(model, test, KEEP, argmax), MD.score(model, train, KEEP, argmax), path, rows
    )
    report(trained).write.mode("overwrite").parquet(f"{path}-report")
    return trained


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("output", "label")


def fit_numeric_logreg(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> Trained:
    base = out_dir or run_folder(spark, "train_numeric_logreg")
    rows = materialize(_labelled(numeric_rows(spark, tables_dir)), f"{base}/prepared")
    train, test = rows.filter("is_train"), rows.filter(~F.col("is_train"))
    features = FT.fit_features(train, NUMERIC_SPEC)
    model = MD.fit_on_features(features, train, ["logreg"])["logreg"]
    return _saved_with_report("logreg_numeric", model, f"{base}/logreg_numeric", rows, test, train)


def fit_full_models(
    spark: SparkSession, tables_dir: str, kinds: list[str], out_dir: str | None = None, job: str = "train_full"
) -> dict[str, Trained]:
    """Fit the feature stages once and every requested classifier on the same train rows."""
    base = out_dir or run_folder(spark, job)
    rows = materialize(_labelled(full_rows(spark, tables_dir)), f"{base}/prepared")
    train = rows.filter("is_train")
    features = FT.fit_features(train, DEFAULT_SPEC)
    stats = FT.feature_stats(features)
    kept = FT.within_levels(rows, stats)
    test = kept.filter(~F.col("is_train"))
    fitted = MD.fit_on_features(features, train, kinds)
    return {
        kind: _saved_with_report(FULL_NAMES[kind], model, f"{base}/{FULL_NAMES[kind]}", rows, test, train)
        for kind, model in fitted.items()
    }


def train_numeric_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on the five scaled numerics; held-out predictions."""
    return fit_numeric_logreg(spark, tables_dir).test


def train_full_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on one-hot codes plus scaled numerics; held-out predictions."""
    return fit_full_models(spark, tables_dir, ["logreg"], job="train_full_logreg")["logreg"].test


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 20-tree random forest on the full feature vector; held-out predictions."""
    return fit_full_models(spark, tables_dir, ["random_forest"], job="train_random_forest")["random_forest"].test


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 15-10 hidden-unit network on the full feature vector; held-out predictions."""
    return fit_full_models(spark, tables_dir, ["mlp"], job="train_mlp")["mlp"].test


def train_and_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three model families on one split: held-out n, accuracy and exact AUC each."""
    trained = fit_full_models(spark, tables_dir, list(MD.KINDS), job="train_and_compare_models")
    tests = None
    for t in trained.values():
        part = t.test.withColumn("model_name", F.lit(t.name))
        tests = part if tests is None else tests.unionByName(part)
    return M.evaluate(tests, ["model_name"]).select("model_name", F.col("n").alias("n_test"), "accuracy", "auc")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score held-out rows with a fitted full logistic model and with its saved-and-loaded copy."""
    trained = fit_full_models(spark, tables_dir, ["logreg"], job="model_roundtrip")["logreg"]
    loaded = trained.model
    test = FT.within_levels(trained.rows, FT.feature_stats(loaded)).filter(~F.col("is_train"))
    inputs = ["record_id", *DEFAULT_SPEC.features]
    fitted = MD.score(trained.fitted, test, inputs).withColumnsRenamed(
        {"score": "score_fitted", "prediction": "prediction_fitted"}
    )
    # The loaded copy scores the same rows in the same pass: no join is needed.
    both = MD.score(loaded, fitted, [*inputs, "score_fitted", "prediction_fitted"])
    return both.select(
        "record_id", "score_fitted", F.col("score").alias("score_loaded"),
        "prediction_fitted", F.col("prediction").alias("prediction_loaded"),
    )


def evaluate_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trained model and every saved scorer, evaluated on the same held-out records.

    The records are those that the trained models can encode and that every scorer gives a
    score; a scorer that scores none of them is left out. One row per model.
    """
    base = run_folder(spark, "evaluate_saved_models")
    full = fit_full_models(spark, tables_dir, list(MD.KINDS), f"{base}/full")
    trained = [fit_numeric_logreg(spark, tables_dir, f"{base}/numeric"), *full.values()]
    stats = FT.feature_stats(full["logreg"].model)
    candidates = FT.within_levels(full["logreg"].rows, stats).filter(~F.col("is_train"))
    scored = S.score_with(candidates, scorers(spark, tables_dir), KEEP).filter(F.col("score").isNotNull())
    scored = materialize(scored, f"{base}/scored")
    used = scored.select("model_id").distinct().count()
    if used:
        common = scored.groupBy("record_id").count().filter(F.col("count") == used)
        candidates = candidates.join(common, "record_id", "left_semi")
        scored = scored.join(common, "record_id", "left_semi")
    candidates = materialize(candidates, f"{base}/records")
    scored = scored.withColumn("model", F.col("model_id").cast("string")).drop("model_id")
    for t in trained:
        own = MD.score(t.model, candidates, KEEP, argmax=t.name == FULL_NAMES["mlp"])
        scored = scored.unionByName(own.withColumn("model", F.lit(t.name)))
    return M.evaluate(scored, ["model"]).select(
        "model", "n", "tp", "fp", "tn", "fn", "accuracy", "sensitivity", "specificity", "precision", "f1", "auc"
    )
