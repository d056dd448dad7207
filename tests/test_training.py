import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from vitalspark.operators import features as FT
from vitalspark.operators import metrics as M
from vitalspark.operators import models as MD
from vitalspark.plans import features as PF
from vitalspark.plans import training as T
from vitalspark.spec import NUMERIC_SPEC


def _accuracy(df):
    return M.with_rates(M.confusion_counts(df, [])).first().accuracy


@pytest.fixture(scope="module")
def full(spark, sf01, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("models"))
    return T.fit_full_models(spark, sf01, ["logreg", "random_forest", "mlp"], out_dir=out), out


def test_numeric_logreg(spark, sf01, tmp_path):
    trained = T.fit_numeric_logreg(spark, sf01, out_dir=str(tmp_path))
    test = trained.test.cache()
    assert _accuracy(test) >= 0.60
    assert test.filter((F.col("score") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    ids = test.select("record_id")
    assert ids.count() == ids.distinct().count()
    assert ids.join(PF.numeric_rows(spark, sf01).filter("is_train"), "record_id").count() == 0
    reloaded = PipelineModel.load(trained.path)
    lr = [s for s in reloaded.stages if isinstance(s, LogisticRegressionModel)][0]
    assert lr.getRegParam() == 0.01 and lr.getMaxIter() == 10


def test_logreg_probability_matches_coefficients(spark, sf01, full):
    trained = full[0]["logreg"]
    lr = trained.model.stages[-1]
    encoded = trained.model.transform(T._labelled(PF.full_rows(spark, sf01)).filter(~F.col("is_train")).limit(50))
    w, b = lr.coefficients.toArray(), lr.intercept
    for r in encoded.select("features", "probability").collect():
        margin = float(sum(wi * xi for wi, xi in zip(w, r.features.toArray()))) + b
        assert abs(1 / (1 + math.exp(-margin)) - r.probability[1]) < 1e-9


@pytest.mark.parametrize("kind,floor", [("logreg", 0.68), ("random_forest", 0.66), ("mlp", 0.64)])
def test_full_models_meet_floors(full, kind, floor):
    test = full[0][kind].test
    assert _accuracy(test) >= floor
    assert test.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_models_share_rows_and_width(spark, sf01, full):
    counts = {k: t.test.count() for k, t in full[0].items()}
    assert len(set(counts.values())) == 1
    mlp = full[0]["mlp"].model.stages[-1]
    assert mlp.getLayers()[0] == PF.feature_layout(spark, sf01).count()


def test_saved_models_and_reports(spark, full):
    trained, out = full
    for t in trained.values():
        PipelineModel.load(t.path)
        report = spark.read.parquet(f"{t.path}-report")
        assert {r.split for r in report.collect()} == {"train", "test"}


def test_roundtrip_scores_exactly(spark, sf01):
    got = T.model_roundtrip(spark, sf01)
    assert got.count() > 0
    assert got.filter((F.col("score_fitted") != F.col("score_loaded"))
                      | (F.col("prediction_fitted") != F.col("prediction_loaded"))).count() == 0


def test_overwrite_replaces_model(spark, sf01, full, tmp_path):
    trained = full[0]
    path = str(tmp_path / "m")
    trained["logreg"].model.write().overwrite().save(path)
    trained["random_forest"].model.write().overwrite().save(path)
    assert type(PipelineModel.load(path).stages[-1]).__name__ == "RandomForestClassificationModel"


def test_metrics_agree_with_mllib_evaluators(spark, full):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    test = full[0]["logreg"].test.cache()
    ours = M.evaluate(test, []).first()
    as_ml = test.select(
        F.col("label").cast("double").alias("label"), "prediction",
        array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("rawPrediction"),
    )
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(as_ml)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(as_ml)
    f1 = MulticlassClassificationEvaluator(metricName="fMeasureByLabel", metricLabel=1.0).evaluate(as_ml)
    assert abs(ours.auc - auc) < 1e-9
    assert abs(ours.accuracy - accuracy) < 1e-12
    assert abs(ours.f1 - f1) < 1e-12


def test_mlp_fits_narrower_vector_when_top_code_is_missing(spark):
    from vitalspark.operators import features as FT
    from vitalspark.operators import models as MD
    from vitalspark.spec import TableSpec

    # Made-up rows for the test: code 2 of `c` never occurs in training.
    rows = [(i % 2, float(i % 7), float(i % 2)) for i in range(200)]
    train = spark.createDataFrame(rows, "c bigint, x double, label double")
    spec = TableSpec(numeric=["x"], categorical=["c"])
    features = FT.fit_features(train, spec)
    stats = FT.feature_stats(features, spec)
    assert stats.width == 2
    model = MD.fit_on_features(features, train, ["mlp"])["mlp"]
    assert model.stages[-1].getLayers()[0] == 2
    test = spark.createDataFrame([(0, 3.0), (1, 5.0), (2, 1.0)], "c bigint, x double")
    scored = MD.score(model, FT.within_levels(test, stats), ["c"], argmax=True).collect()
    assert sorted(r.c for r in scored) == [0, 1]


def test_exported_scorer_reproduces_pipeline(spark, sf01, full):
    from vitalspark.operators import scorers as S

    trained = full[0]["logreg"]
    models, slots = S.export_logistic(spark, trained.model, 1, "logreg_full")
    assert slots.count() == PF.feature_layout(spark, sf01).count()
    scorer = S.load_scorers(models, slots)
    test = trained.rows.filter(~F.col("is_train"))
    from vitalspark.operators.features import feature_stats, within_levels

    test = within_levels(test, feature_stats(trained.model))
    from vitalspark.spec import FEATURE_FIELDS

    via_tables = {r.record_id: r for r in S.score_with(test, scorer, ["record_id", *FEATURE_FIELDS]).collect()}
    via_model = {r.record_id: r for r in trained.test.collect()}
    assert via_tables.keys() == via_model.keys()
    for k, r in via_model.items():
        assert abs(via_tables[k].score - r.score) < 1e-9
        assert via_tables[k].prediction == r.prediction


def test_saved_models_are_evaluated_on_the_same_records(spark, data_root):
    from vitalspark.plans import training as T

    rows = {r.model: r for r in T.evaluate_saved_models(spark, f"{data_root}/sf0.01").collect()}
    assert {"logreg_numeric", "logreg_full", "random_forest", "mlp"} < rows.keys()
    assert len({(r.n, r.tp + r.fn) for r in rows.values()}) == 1
    assert all(r.n == r.tp + r.fp + r.tn + r.fn for r in rows.values())


def test_classifiers_get_rows_in_equal_shares(spark):
    row = [F.col("id").cast("double").alias(c) for c in NUMERIC_SPEC.numeric] + [(F.col("id") % 2).alias("label")]
    few, many = (spark.range(0, n, 1, parts).select(*row) for n, parts in ((40, 3), (4_000, 1)))
    train = few.unionByName(many)
    with MD._encoded(FT.fit_features(train, NUMERIC_SPEC), train, "label") as rows:
        shares = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 4_040
    assert max(shares) <= 2 * 4_040 / spark.sparkContext.defaultParallelism
