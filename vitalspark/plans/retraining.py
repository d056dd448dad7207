"""Jobs that look for a better model: other settings, or more labelled data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import features as FT
from vitalspark.operators import messages as MS
from vitalspark.operators import metrics as M
from vitalspark.operators import models as MD
from vitalspark.operators import records as R
from vitalspark.operators.rows import rows_where
from vitalspark.plans.features import full_rows, numeric_rows
from vitalspark.plans.files import ingest_record_files
from vitalspark.plans.messages import heart_messages
from vitalspark.plans.records import index_categories
from vitalspark.session import materialize, run_folder
from vitalspark.spec import FEATURE_FIELDS, LABEL, NUMERIC_SPEC, RECORD_FIELDS

# In order of preference: of settings with equal accuracy, the first one wins.
SETTINGS = [(10, 0.01), (10, 0.1), (1, 0.01), (1, 0.1)]
FOLDS = 3
SITE_FOLDS = 5
SOURCES = ["records", "lines", "messages"]


def _accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    right = (F.col("prediction") == F.col("label")).cast("double")
    return MD.score(model, rows, ["label"]).agg(F.avg(right)).first()[0]


def tune_numeric_logreg(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cross-validated accuracy of each iteration limit and penalty of the numeric model.

    Folds are runs of 25 buckets of the training side, so test records take no part in the
    choice. The best settings are fitted again on the whole training side, measured on the
    test side and saved to `model_dir`. Features are fitted once for each fold.
    """
    base = run_folder(spark, "tune_numeric_logreg")
    rows = numeric_rows(spark, tables_dir).withColumnRenamed(LABEL, "label")
    rows = materialize(rows.withColumn("fold", F.floor(F.col("bucket") / 25).cast("int")), f"{base}/prepared")
    train, test = rows.filter("is_train"), rows.filter("NOT is_train")
    named = {f"logreg-{n}-{penalty}": {"maxIter": n, "regParam": penalty} for n, penalty in SETTINGS}

    def fitted(part: DataFrame, settings: dict[str, dict], folder: str) -> dict[str, PipelineModel]:
        features = FT.fit_features(part, NUMERIC_SPEC)
        models = MD.fit_settings(features, part, settings)
        return {name: MD.saved(model, f"{folder}/{name}") for name, model in models.items()}

    found: dict[str, list[float]] = {name: [] for name in named}
    for fold in range(FOLDS):
        models = fitted(train.filter(F.col("fold") != fold), named, f"{base}/fold-{fold}")
        for name, model in models.items():
            found[name].append(_accuracy(model, train.filter(F.col("fold") == fold)) or 0.0)
    means = {name: sum(values) / FOLDS for name, values in found.items()}
    best = max(means, key=means.get)
    model = fitted(train, {best: named[best]}, f"{base}/best")[best]
    MD.save(model, model_dir or f"{base}/chosen")
    n_train, n_test, accuracy = train.count(), test.count(), _accuracy(model, test)
    out = [
        (n, penalty, n_train, n_test, means[name], name == best, accuracy if name == best else None)
        for (n, penalty), name in zip(SETTINGS, named, strict=True)
    ]
    return spark.createDataFrame(
        out, "max_iter int, reg_param double, n_train bigint, n_test bigint, cv_accuracy double, "
        "is_best boolean, test_accuracy double",
    )


def validate_on_unseen_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the full logistic model does on the records of each site when no record of that site taught it.

    Sites are dealt into SITE_FOLDS groups in alphabetical order, and each group is scored by a model
    trained on all others.
    """
    base = run_folder(spark, "validate_on_unseen_sites")
    sites = index_categories(spark, tables_dir).where("site_norm IS NOT NULL")
    fold = (F.col("site_index") % SITE_FOLDS).cast("int").alias("fold")
    rows = full_rows(spark, tables_dir).withColumnRenamed(LABEL, "label").join(sites.select("record_id", F.col("site_norm").alias("site"), fold), "record_id")
    rows = materialize(rows, f"{base}/prepared")
    counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    keep = ["site", "fold", "n_train", "label"]
    scored = rows.limit(0).select("site", "fold", F.lit(0).cast("long").alias("n_train"), "label", F.lit(0.0).alias("score"), F.lit(0.0).alias("prediction"))
    for k in range(SITE_FOLDS):
        taught = {label: sum(n for (f, y), n in counts.items() if f != k and y == label) for label in (0, 1)}
        if not all(taught.values()):
            continue
        train = rows.where(F.col("fold") != k)
        features = FT.fit_features(train)
        model = MD.saved(MD.fit_on_features(features, train, ["logreg"])["logreg"], f"{base}/fold-{k}")
        test = FT.within_levels(rows.where(F.col("fold") == k), FT.feature_stats(model))
        scored = scored.unionByName(MD.score(model, test.withColumn("n_train", F.lit(sum(taught.values())).cast("long")), keep))
    return M.evaluate(scored, ["site", "fold", "n_train"]).select("site", "fold", "n_train", F.col("n").alias("n_test"), "accuracy", "auc")


def added_rows(spark: SparkSession, tables_dir: str, test: DataFrame) -> DataFrame:
    """Labelled rows of uploaded files and messages that a full model can train on.

    A row equal to a test row in every feature and the label is left out, or the model would be
    tested on what it has learned.
    """
    lines = ingest_record_files(spark, tables_dir).select(F.lit("lines").alias("source"), *RECORD_FIELDS)
    messages = MS.decode(MS.dedupe_positions(heart_messages(spark, tables_dir)))
    usable = R.is_usable_full() & (F.abs("oldpeak") < float("inf"))
    # each message is parsed once and not again for each condition
    messages = rows_where(messages.select(F.lit("messages").alias("source"), *RECORD_FIELDS), usable)
    rows = lines.filter(usable).unionByName(messages).withColumnRenamed(LABEL, "label")
    same = [*FEATURE_FIELDS, "label"]
    return rows.join(test.select(same).distinct(), same, "left_anti").select("source", *same)


def retrain_on_all_labels(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The full logistic model trained on records alone and on all labelled data.

    Both are measured on the same held-out records; the more accurate one is saved to
    `model_dir`, and on a tie the one that has seen all data.
    """
    base = run_folder(spark, "retrain_on_all_labels")
    rows = materialize(full_rows(spark, tables_dir).withColumnRenamed(LABEL, "label"), f"{base}/prepared")
    records = rows.filter("is_train").select(F.lit("records").alias("source"), *FEATURE_FIELDS, "label")
    features = {"records": FT.fit_features(records)}
    test = FT.within_levels(rows.filter("NOT is_train"), FT.feature_stats(features["records"]))
    added = materialize(added_rows(spark, tables_dir, test), f"{base}/added")
    train = {"records": records, "all": records.unionByName(added)}
    features["all"] = FT.fit_features(train["all"])
    models = {
        name: MD.saved(MD.fit_on_features(features[name], train[name], ["logreg"])["logreg"], f"{base}/{name}")
        for name in train
    }

    scored = [MD.score(model, test, ["label"]).withColumn("model", F.lit(name)) for name, model in models.items()]
    found = {r.model: r for r in M.evaluate(scored[0].unionByName(scored[1]), ["model"]).collect()}
    accuracy = {name: found[name].accuracy if name in found else None for name in models}
    best = "records" if (accuracy["records"] or 0) > (accuracy["all"] or 0) else "all"
    MD.save(models[best], model_dir or f"{base}/best")

    n = {r.source: r["count"] for r in train["all"].groupBy("source").count().collect()}
    out = [
        (name, *(n.get(s, 0) if name == "all" or s == "records" else 0 for s in SOURCES),
         found[name].n if name in found else 0, accuracy[name], found[name].auc if name in found else None, name == best)
        for name in models
    ]
    return spark.createDataFrame(
        out, "model string, n_records bigint, n_lines bigint, n_messages bigint, n_test bigint, "
        "accuracy double, auc double, is_saved boolean",
    )
