from collections import Counter

from pyspark.sql import functions as F

from vitalspark.llm import shards
from vitalspark.llm.shards import Shard, cluster, grown, number_slots, place, shard_of


def test_shares_and_growth(spark):
    tree = cluster(3, 2, 2)
    rows = spark.range(24_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), grown(tree)).alias("b")).collect()
    counts = Counter(r.a for r in rows)
    assert sorted(counts) == list(range(12)) and all(abs(n - 2000) < 250 for n in counts.values())
    moved = [r for r in rows if r.a != r.b]
    assert {r.b for r in moved} == {12} and abs(len(moved) - 24_000 / 13) < 250


def test_weights_move_rows_of_changed_subtrees_only(spark):
    tree = cluster(3, 2, 2)
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in tree]
    rows = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    region = {s.shard: s.region for s in tree}
    assert {region[r.b] for r in rows if r.a != r.b} == {1}
    assert abs(sum(r.b == 5 for r in rows) - 20_000 * 3 / 14) < 400
    empty = [Shard(0, 0, 0), Shard(0, 0, 1, 0.0)]
    assert {r[0] for r in spark.range(50).select(shard_of(F.col("id"), empty)).collect()} == {0}


def test_slots_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLOT_ROWS", 30)
    rows = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("doc_id"), F.lit("x").alias("slot_name"), F.lit(1).alias("shard"))
    got = number_slots(place(rows.union(rows.limit(3).withColumn("doc_id", F.lit(None).cast("long"))), cluster(2, 1, 2)), "doc_id").collect()
    assert len(got) == 2003
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_no_rows(spark):
    assert number_slots(place(spark.range(0).withColumnRenamed("id", "doc_id"), cluster(1, 1, 1)), "doc_id").count() == 0


def test_slots_with_clashing_names(spark):
    names = ["s", "p", "before", "slot", "_part", "part", "key", "row", "start", "of", "n"]
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 9, F.col("id") % 3).alias("shard"), *(F.lit(c).alias(c) for c in names))
    got = number_slots(rows, "doc_id")
    assert got.columns == [*(c for c in rows.columns if c != "slot"), "slot"]
    found = got.collect()
    assert all(r[c] == c for r in found for c in names if c != "slot")
    for shard in (None, 0, 1, 2):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) >= 10
