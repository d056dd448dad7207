import math

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from vitalspark.operators import messages as MS
from vitalspark.operators import scorers as S
from vitalspark.operators.records import site_codes
from vitalspark.plans import reliability as R
from vitalspark.plans.files import check_csv_headers
from vitalspark.plans.patients import score_incomplete_messages
from vitalspark.plans.records import impute_missing
from vitalspark.plans.retraining import validate_on_unseen_sites
from vitalspark.plans.scoring import scorers
from vitalspark.plans.streams import stream_score_messages, train_replay_and_score


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(R.choose_alarm_threshold, R.CHOOSE_ALARM_THRESHOLD_SQL), (R.patient_group_accuracy, R.PATIENT_GROUP_ACCURACY_SQL)])
def test_matches_sql(spark, data_root, tables, job, sql):
    assert_same(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


def pooled(scores, labels):
    """The best non-decreasing fit, by joining neighbours as long as one lies below the one before."""
    pools = []
    for x, y in sorted(zip(scores, labels, strict=True)):
        pools.append([x, x, y, 1] if not pools or pools[-1][1] != x else [*pools.pop()[:2], None, None])
        if pools[-1][3] is None:
            same = [b for a, b in zip(scores, labels, strict=True) if a == x]
            pools[-1][2:] = [sum(same), len(same)]
    out = []
    for pool in pools:
        out.append(pool)
        while len(out) > 1 and out[-2][2] * out[-1][3] >= out[-1][2] * out[-2][3]:
            _, last, total, n = out.pop()
            out[-1] = [out[-1][0], last, out[-1][2] + total, out[-1][3] + n]
    return [p for a, b, total, n in out for p in ((a, total / n), (b, total / n))]


def test_calibration_is_the_best_rising_fit(spark, sf001, tmp_path):
    got = R.calibrate_scores(spark, sf001, str(tmp_path)).collect()
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet").collect()
    by_id = {r.prediction_id: r for r in log}
    assert len(got) == sum(r.probability is not None and math.isfinite(r.probability[1]) for r in log)
    for name in {r.model_name for r in log}:
        train = [r for r in log if r.model_name == name and r.split == "train" and r.label in (0, 1) and r.probability]
        points = pooled([r.probability[1] for r in train], [r.label for r in train])
        mine = [r for r in got if r.model_name == name]
        want = np.interp([r.score for r in mine], *zip(*points, strict=True))
        assert np.allclose([r.calibrated for r in mine], want)
        assert by_id[mine[0].prediction_id].probability[1] == mine[0].score
        IsotonicRegressionModel.load(str(tmp_path / name))


def test_incomplete_messages_are_filled_from_training_records(spark, sf01):
    scorer = S.default_scorer(scorers(spark, sf01), "logreg_full")
    got = score_incomplete_messages(spark, sf01)
    assert got.join(stream_score_messages(spark, sf01, scorer), MS.POSITION).count() == 0
    fills = impute_missing(spark, sf01)
    records = spark.read.parquet(f"{sf01}/heart_records.parquet").where("age IS NULL").select("record_id")
    age = fills.join(records, "record_id").first().age
    decoded = MS.decode(MS.dedupe_positions(spark.read.parquet(f"{sf01}/heart_messages.parquet")))
    one = got.where(F.col("filled") == F.array(F.lit("age"))).join(decoded.drop("label", "age"), MS.POSITION).withColumn("age", F.lit(age))
    again = S.score_with(one.withColumnRenamed("score", "given"), [scorer], ["given"]).collect()
    assert again and all(r.given == pytest.approx(r.score) for r in again)


def test_whole_loop_scores_each_line_once(spark, sf001, tmp_path):
    for _ in range(2):
        got = train_replay_and_score(spark, sf001, str(tmp_path))
    keys = got.select("file_name", "line_no")
    assert 0 < keys.count() == keys.distinct().count()
    good = check_csv_headers(spark, sf001).where("status = 'ok'")
    labelled = got.join(good, "file_name").where("label IN (0, 1)")
    assert labelled.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] > 0.55


def test_unseen_sites(spark, sf01):
    rows = validate_on_unseen_sites(spark, sf01).collect()
    n = sum(r.n_test for r in rows)
    assert len({r.site for r in rows}) == len(rows) and {r.fold for r in rows} == set(range(5))
    assert sum(r.accuracy * r.n_test for r in rows) / n >= 0.68
    assert all(r.n_train + r.n_test <= n * 1.01 for r in rows)


def test_codes_follow_the_order_of_names_over_many_ranges(spark, tmp_path):
    names = spark.range(5000).select(F.sha1(F.col("id").cast("string")).alias("site"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = site_codes(names.union(names).union(spark.createDataFrame([(None,)], "site string")), "site", str(tmp_path / "codes"))
        assert [r.site_index for r in got.orderBy("site").collect()] == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_row_is_made_ready_once_for_all_scorers(spark, sf001):
    from vitalspark.plans.scoring import batch_score_logreg

    plan = batch_score_logreg(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("cast(age") == 1


def test_added_messages_are_parsed_once(spark, sf001):
    from vitalspark.plans.features import full_rows
    from vitalspark.plans.retraining import added_rows

    test = full_rows(spark, sf001).withColumnRenamed("output", "label")
    plan = added_rows(spark, sf001, test)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())
