import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from vitalspark.operators import features as FT
from vitalspark.plans import features as PF
from vitalspark.spec import TableSpec

CASES = [
    (PF.assemble_numeric_features, PF.ASSEMBLE_NUMERIC_FEATURES_SQL),
    (PF.minmax_scale_numeric, PF.MINMAX_SCALE_NUMERIC_SQL),
    (PF.one_hot_encode_codes, PF.ONE_HOT_ENCODE_CODES_SQL),
    (PF.assemble_full_features, PF.ASSEMBLE_FULL_FEATURES_SQL),
    (PF.fit_feature_stats, PF.FIT_FEATURE_STATS_SQL),
    (PF.feature_layout, PF.FEATURE_LAYOUT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)


def test_layout_width_equals_vector_width(spark, sf01):
    width = PF.assemble_full_features(spark, sf01).select(F.size("features").alias("w")).distinct().collect()
    assert [r.w for r in width] == [PF.feature_layout(spark, sf01).count()] == [22]


def test_scaling_is_not_clipped_and_constant_gives_half(spark):
    train = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "a double, b double")
    spec = TableSpec(numeric=["a", "b"], categorical=[])
    model = FT.fit_features(train, spec)
    test = spark.createDataFrame([(20.0, 5.0), (-5.0, 7.0)], "a double, b double")
    got = [r.v for r in model.transform(test).select(FT.as_array("features").alias("v")).collect()]
    assert got == [[2.0, 0.5], [-0.5, 0.5]]


def test_one_hot_drops_top_level(spark):
    train = spark.createDataFrame([(1, 0.0), (3, 1.0)], "c bigint, x double")
    spec = TableSpec(numeric=["x"], categorical=["c"])
    model = FT.fit_features(train, spec)
    stats = FT.feature_stats(model, spec)
    assert stats.levels == [4] and stats.width == 4
    test = spark.createDataFrame([(0, 0.0), (1, 0.0), (3, 0.0), (4, 0.0)], "c bigint, x double")
    kept = FT.within_levels(test, stats)
    got = [r.v[:3] for r in model.transform(kept).orderBy("c").select(FT.as_array("features").alias("v")).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]


def test_missing_top_code_narrows_vector(spark):
    train = spark.createDataFrame([(0, 1.0), (1, 2.0)], "c bigint, x double")
    spec = TableSpec(numeric=["x"], categorical=["c"])
    stats = FT.feature_stats(FT.fit_features(train, spec), spec)
    assert stats.width == 2 and [r[3] for r in FT.layout_rows(stats)] == ["c=0", "x"]
