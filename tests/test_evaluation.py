import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from vitalspark.operators import metrics as M
from vitalspark.plans import evaluation as E

CASES = [
    (E.accuracy, E.ACCURACY_SQL),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.sensitivity, E.SENSITIVITY_SQL),
    (E.specificity, E.SPECIFICITY_SQL),
    (E.precision, E.PRECISION_SQL),
    (E.f1_positive, E.F1_POSITIVE_SQL),
    (E.crosstab_label_prediction, E.CROSSTAB_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.evaluation_report, E.EVALUATION_REPORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)


def test_binned_auc_close_to_exact(spark, sf01):
    exact = {(r.model_name, r.split): r for r in E.roc_auc(spark, sf01).collect()}
    binned = E.roc_auc_binned(spark, sf01).collect()
    assert len(binned) == len(exact)
    for r in binned:
        e = exact[(r.model_name, r.split)]
        assert (r.n_pos, r.n_neg) == (e.n_pos, e.n_neg)
        assert abs(r.auc_binned - e.auc) <= 0.005


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_edge_cases(spark):
    rows = [
        ("a", 0.3, 1), ("a", 0.3, 0), ("a", 0.9, 1), ("a", 0.1, 0), ("a", 0.3, 1), ("a", None, 1),
        ("a", float("nan"), 0), ("a", 0.5, 7),
        ("tied", 0.4, 1), ("tied", 0.4, 0), ("tied", 0.4, 0),
        ("one_class", 0.2, 1), ("one_class", 0.8, 1),
        ("outside", -2.0, 0), ("outside", 3.0, 1), ("outside", 5.0, 0), ("outside", 0.5, 1),
    ]
    df = spark.createDataFrame(rows, "g string, score double, label bigint")
    got = {r.g: r.auc for r in M.roc_auc(df, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        clean = [(s, y) for gg, s, y in rows if gg == g and s is not None and s == s and y in (0, 1)]
        want = brute_auc(clean)
        assert (got[g] is None) == (want is None)
        if want is not None:
            assert abs(got[g] - want) < 1e-12
    assert got["tied"] == 0.5


def test_confusion_counts_sum_and_nulls(spark):
    rows = [("m", 1, 1.0), ("m", 0, 1.0), ("m", 1, None), ("m", None, 0.0), ("z", 0, 0.0)]
    df = spark.createDataFrame(rows, "g string, label bigint, prediction double")
    out = {r.g: r for r in M.with_rates(M.confusion_counts(df, ["g"])).collect()}
    assert out["m"].n == 2 and out["m"].tp + out["m"].fp + out["m"].tn + out["m"].fn == 2
    assert out["z"].precision is None and out["z"].sensitivity is None and out["z"].specificity == 1.0


def test_positive_score_and_pairs(spark, sf01):
    got = E.positive_score(spark, sf01)
    assert got.count() == spark.read.parquet(f"{sf01}/prediction_log.parquet").count()
    df = spark.createDataFrame([([0.2, 0.8],), ([0.5],), (None,)], "probability array<double>")
    from vitalspark.functions.vectors import positive_score

    assert [r[0] for r in df.select(positive_score(F.col("probability"))).collect()] == [0.8, None, None]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_calibration_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(E.calibration_by_decile(spark, folder), folder, E.CALIBRATION_BY_DECILE_SQL)


def test_max_before_matches_brute_force(spark):
    from vitalspark.operators.prefix import max_before

    rows = [("a", i, float((i * 37) % 11)) for i in range(300)] + [("b", 5, 1.0), ("b", 9, None), ("b", 12, 0.5)]
    df = spark.createDataFrame(rows, "g string, o bigint, v double")
    got = {(r.g, r.o): r.v_max_before for r in max_before(df, ["g"], "o", F.floor(F.col("o") / 16), "v").collect()}
    for g, o, _ in rows:
        prior = [v for gg, oo, v in rows if gg == g and oo < o and v is not None]
        assert got[(g, o)] == (max(prior) if prior else None)


def test_binned_auc_close_to_mllib_binned(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    log = spark.read.parquet(f"{sf01}/prediction_log.parquet").filter(
        F.col("label").isin(0, 1) & F.col("probability")[1].isNotNull() & ~F.isnan(F.col("probability")[1])
    )
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=1000)
    for r in E.roc_auc_binned(spark, sf01).collect():
        group = log.filter((F.col("model_name") == r.model_name) & (F.col("split") == r.split)).select(
            F.col("label").cast("double").alias("label"), array_to_vector("probability").alias("rawPrediction")
        )
        assert abs(evaluator.evaluate(group) - r.auc_binned) <= 0.005


def test_crowded_scores_spread_over_buckets_and_stay_exact(spark):
    from vitalspark.operators import metrics as M
    from vitalspark.operators.prefix import score_bucket

    for score in ("id * id / 1e9", "1 - id * id / 1e9", "id * 37.0 - 9000"):
        rows = spark.range(900).selectExpr("'m' AS model", "CAST(hash(id) % 3 = 0 AS int) AS label", f"CAST({score} AS double) AS score")
        by_score = sorted((r.score, r.label) for r in rows.collect())
        positives = [i for i, (_, label) in enumerate(by_score) if label]
        below = sum(i - k for k, i in enumerate(positives))
        auc = M.roc_auc(rows, ["model"]).first().auc
        assert abs(auc - below / (len(positives) * (900 - len(positives)))) < 1e-12
        buckets = [r[0] for r in rows.orderBy("score").select(score_bucket(rows.score)).collect()]
        assert buckets == sorted(buckets) and len(set(buckets)) > 300
