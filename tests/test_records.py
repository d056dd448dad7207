import hashlib

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from vitalspark.operators import records as R
from vitalspark.plans import records as PR
from vitalspark.plans import scoring as PS

CASES = [
    (PR.keyed_split, PR.KEYED_SPLIT_SQL),
    (PR.class_balance, PR.CLASS_BALANCE_SQL),
    (PR.drop_incomplete_rows, PR.DROP_INCOMPLETE_ROWS_SQL),
    (PR.validate_records, PR.VALIDATE_RECORDS_SQL),
    (PR.index_categories, PR.INDEX_CATEGORIES_SQL),
    (PR.find_repeated_records, PR.FIND_REPEATED_RECORDS_SQL),
    (PR.split_leakage_check, PR.SPLIT_LEAKAGE_CHECK_SQL),
    (PR.impute_missing, PR.IMPUTE_MISSING_SQL),
    (PS.batch_score_logreg, PS.BATCH_SCORE_LOGREG_SQL),
    (PS.score_and_evaluate_holdout, PS.SCORE_AND_EVALUATE_HOLDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_split_bucket_matches_python_md5(spark):
    ids = [0, 1, 42, 7300000002920, -5]
    df = spark.createDataFrame([(i,) for i in ids], "record_id bigint")
    got = {r.record_id: r.bucket for r in R.with_keyed_split(df).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100


def test_keyed_split_ignores_partitioning(spark, sf01):
    one = PR.keyed_split(spark, sf01)
    spread = R.with_keyed_split(
        spark.read.parquet(f"{sf01}/heart_records.parquet").select("record_id").repartition(4).distinct()
    ).select("record_id", "bucket", "is_train")
    assert one.exceptAll(spread).count() == 0 and spread.exceptAll(one).count() == 0


def test_random_split_share(spark, sf01):
    got = PR.random_split(spark, sf01)
    n = got.count()
    share = got.filter("is_train").count() / n
    assert abs(share - 0.75) <= 4 * (0.1875 / n) ** 0.5
    assert n == spark.read.parquet(f"{sf01}/heart_records.parquet").count()


def test_rename_label_keeps_rows_and_order(spark, sf01):
    src = spark.read.parquet(f"{sf01}/heart_records.parquet")
    got = PR.rename_label(spark, sf01)
    assert got.columns == [c if c != "output" else "label" for c in src.columns]
    assert got.count() == src.count()


def test_validate_edge_rows(spark):
    cols = "record_id bigint, " + ", ".join(f"{c} {'double' if c == 'oldpeak' else 'bigint'}" for c in R.RECORD_FIELDS)
    # Made-up records for the test, one valid and two broken on purpose.
    good = [58, 1, 2, 114, 169, 0, 1, 103, 0, 0.1, 1, 2, 2, 0]
    rows = [
        (1, *good),
        (2, *good[:2], 4, *good[3:9], float("nan"), *good[10:12], 7, None),
        (3, None, *good[1:13], 5),
    ]
    got = {r.record_id: list(r.reasons) for r in R.validate(spark.createDataFrame(rows, cols)).collect()}
    assert got[1] == []
    assert got[2] == ["cp:range", "oldpeak:nan", "thall:range"]
    assert got[3] == ["age:null", "output:range"]


def test_mode_imputation_takes_smallest_on_tie(spark):
    cols = ", ".join(f"{c} double" for c in R.NUMERIC_FIELDS + R.CODE_FIELDS)
    base = [1.0] * 5
    rows = [tuple(base + [c] * 8) for c in (2.0, 2.0, 1.0, 1.0, 3.0)]
    numeric, codes = R.fit_imputer(spark.createDataFrame(rows, cols))
    assert codes.surrogateDF.first()["sex"] == 1.0


def test_thousands_of_slots_are_scored_in_one_pass(spark, sf001):
    from dataclasses import replace

    from vitalspark.operators import scorers as S

    saved = PS.scorers(spark, sf001)
    many = [replace(s, model_id=1000 * i + n) for i in range(100) for n, s in enumerate(saved)]
    assert sum(len(s.slots) for s in many) > 2000
    records = spark.read.parquet(f"{sf001}/heart_records.parquet").dropDuplicates(["record_id"])
    got = S.score_with(records, many, ["record_id"])
    # The copies of a scorer agree with each other and with the scorer alone.
    totals = {r.model_id: (r.n, r.total) for r in got.groupBy("model_id").agg(
        F.count("*").alias("n"), F.round(F.sum("score"), 6).alias("total")).collect()}
    for n, scorer in enumerate(saved):
        alone = S.score_with(records, [scorer], ["record_id"]).agg(F.count("*"), F.round(F.sum("score"), 6)).first()
        assert {totals.get(1000 * i + n, (0, None)) for i in range(100)} == {tuple(alone)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_site_quality_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(PR.site_quality_report(spark, folder), folder, PR.SITE_QUALITY_REPORT_SQL)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in (PS.batch_score_logreg, PS.score_and_evaluate_holdout)],
                         ids=["batch_score_logreg", "score_and_evaluate_holdout"])
def test_scorers_on_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_command_line_lists_and_runs_jobs(spark, sf001, tmp_path, capsys):
    from vitalspark import cli

    names = cli.jobs()
    assert {"evaluation_report", "train_mlp", "stream_score_messages", "ingest_record_files"} <= set(names)
    out = str(tmp_path / "balance")
    cli.main(["class_balance", sf001, "--out", out])
    assert spark.read.parquet(out).count() >= 2
