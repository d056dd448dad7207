import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitalspark.operators import messages as MS
from vitalspark.operators import scorers as S
from vitalspark.plans import streams as ST
from vitalspark.sources.topic import Topic
from vitalspark.streaming.ledger import latest


@pytest.fixture
def cut_topic(spark, sf001, tmp_path):
    """The recorded messages cut into eight files, written a few at a time."""
    src = spark.read.parquet(f"{sf001}/heart_messages.parquet").withColumn("_part", F.pmod(F.col("offset"), 8))
    folder = str(tmp_path / "topic")

    def write(parts):
        src.filter(F.col("_part").isin(parts)).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return Topic("cardio-intake", path=folder, max_files_per_trigger=1), write


def _resumed(job, spark, sf001, cut_topic, tmp_path):
    topic, write = cut_topic
    state = str(tmp_path / "state")
    for parts in ([0, 1], [2, 3], [4], [5, 6, 7]):
        write(parts)
        out = job(spark, sf001, topic=topic, state_dir=state)
    return out


@pytest.mark.parametrize(
    "job", [ST.stream_running_confusion, ST.stream_class_balance, ST.stream_quarantine_counts, ST.stream_archive_messages]
)
def test_result_does_not_depend_on_batches(spark, sf001, cut_topic, tmp_path, job):
    whole = job(spark, sf001)
    assert rows_of(_resumed(job, spark, sf001, cut_topic, tmp_path)) == rows_of(whole)


def _parses(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("from_json(")


def test_class_balance_counts_positions_once(spark, sf01):
    got = ST.stream_class_balance(spark, sf01)
    distinct = spark.read.parquet(f"{sf01}/heart_messages.parquet").select(*MS.POSITION).distinct().count()
    assert got.agg(F.sum("n")).first()[0] == distinct


def test_read_topic_keeps_every_delivery(spark, sf01):
    got = ST.read_message_topic(spark, sf01)
    src = spark.read.parquet(f"{sf01}/heart_messages.parquet")
    assert got.count() == src.count()
    assert got.columns == ["topic", "partition", "offset", "timestamp", "key_text", "value_text"]


def test_archive_is_partitioned_by_day(spark, sf001, tmp_path):
    state = str(tmp_path / "archive")
    got = ST.stream_archive_messages(spark, sf001, state_dir=state)
    assert got.filter(F.col("day") != F.to_date("timestamp")).count() == 0
    assert any(name.startswith("day=") for name in os.listdir(f"{state}/archive/messages/batch=0"))


def test_kept_state_follows_gaps_and_not_messages(spark, sf001, tmp_path):
    """Messages in order of their offsets leave one range for each topic partition, late ones included."""
    src = spark.read.parquet(f"{sf001}/heart_messages.parquet")
    topic = Topic("cardio-intake", path=str(tmp_path / "ordered"), max_files_per_trigger=1)
    state = str(tmp_path / "state")
    half = src.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for part in (F.col("offset") <= half, F.col("offset") > half, F.col("offset") == half):
        src.filter(part).coalesce(1).write.mode("append").parquet(topic.path)
        got = ST.stream_archive_messages(spark, sf001, topic=topic, state_dir=state)
    assert rows_of(got) == rows_of(ST.stream_archive_messages(spark, sf001))
    seen = latest(spark, f"{state}/archive/seen")
    gaps = src.select(*MS.POSITION).distinct().groupBy("topic", "partition").agg(
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"))
    assert seen.count() <= gaps.agg(F.sum("missing") + F.count("*")).first()[0]
    assert seen.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == src.select(*MS.POSITION).distinct().count()


def test_archive_writes_a_file_for_each_day(spark, sf01, tmp_path):
    got = ST.stream_archive_messages(spark, sf01, state_dir=str(tmp_path))
    files = got.select("day", F.col("_metadata.file_path").alias("f")).distinct()
    assert files.count() == got.select("day").distinct().count()


def test_messages_without_position_all_stay(spark):
    from vitalspark.streaming.ledger import merged, offset_ranges, unseen

    rows = [("t", 0, n, n) for n in (5000, 1, 2, 3, 9, 3, 4095, 4096)] + [("t", None, None, 0)] * 2
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value int")
    seen = merged(offset_ranges(messages))
    assert rows_of(seen) == [("t", 0, 1, 3), ("t", 0, 4095, 4096), ("t", 0, 5000, 5000), ("t", 0, 9, 9)]
    assert unseen(messages, None).count() == 9
    assert rows_of(unseen(messages, seen.where("first < 4095")).select("offset")) == [(4095,), (4096,), (5000,), (None,), (None,)]


def test_unlabelled_messages_are_scored_with_null_label(spark, sf01):
    got = ST.stream_score_messages(spark, sf01)
    assert got.filter(F.col("label").isNull()).count() > 0


def test_topic_view_resumes_from_checkpoint(spark, sf001, cut_topic, tmp_path):
    got = _resumed(ST.read_message_topic, spark, sf001, cut_topic, tmp_path)
    src = spark.read.parquet(f"{sf001}/heart_messages.parquet")
    assert got.count() == src.count()
    want = src.select("topic", "partition", "offset").groupBy("topic", "partition", "offset").count()
    have = got.select("topic", "partition", "offset").groupBy("topic", "partition", "offset").count()
    assert rows_of(have) == rows_of(want)
