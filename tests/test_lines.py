import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_decoding as ref
from vitalspark.plans import files as PF


@pytest.fixture(scope="module")
def files(sf01):
    by_file = defaultdict(dict)
    for r in pq.read_table(f"{sf01}/record_lines.parquet").to_pylist():
        by_file[r["file_name"]][r["line_no"]] = ref.clean_line(r["line"], r["line_no"])
    return by_file


def _status(header):
    names = [n.lower() for n in header.split(",")]
    if names == ref.FIELDS:
        return "ok"
    return "reordered" if sorted(names) == sorted(ref.FIELDS) else "mismatch"


def test_check_csv_headers(spark, sf01, files):
    got = {r.file_name: (r.header, r.status, r.n_data_lines) for r in PF.check_csv_headers(spark, sf01).collect()}
    want = {f: (lines[1], _status(lines[1]), len(lines) - 1) for f, lines in files.items()}
    assert got == want
    assert {s for _, s, _ in want.values()} >= {"ok", "reordered"}


def test_csv_scan_strings(spark, sf01, files):
    got = sorted(tuple(r) for r in PF.csv_scan_strings(spark, sf01).collect())
    want = []
    for f, lines in files.items():
        names = lines[1].split(",")
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            for i, (n, v) in enumerate(zip(names, ref.split_csv(line))):
                want.append((f, no, i, n, v))
    assert got == sorted(want)


def test_csv_scan_typed(spark, sf01, files):
    got = {(r.file_name, r.line_no): tuple(r[c] for c in ref.FIELDS) for r in PF.csv_scan_typed(spark, sf01).collect()}
    want = {}
    for f, lines in files.items():
        if _status(lines[1]) != "ok":
            continue
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            fields = ref.split_csv(line)
            want[(f, no)] = tuple(
                ref.typed(c, fields[i] if i < len(fields) else None, special=False) for i, c in enumerate(ref.FIELDS)
            )
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def _good(fields):
    if len(fields) != 14:
        return None
    out = []
    for c, v in zip(ref.FIELDS, fields):
        v = v.strip(ref.SPACE)
        t = ref.typed(c, v, special=False)
        if v != "" and t is None:
            return None
        out.append(t if v != "" else None)
    return tuple(out)


def test_ingest_record_files(spark, sf01, files):
    got = {(r.file_name, r.line_no): tuple(r[c] for c in ref.FIELDS) for r in PF.ingest_record_files(spark, sf01).collect()}
    want = {}
    for f, lines in files.items():
        if _status(lines[1]) != "ok":
            continue
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            row = _good(ref.split_csv(line))
            if row is not None:
                want[(f, no)] = row
    assert got == want


def test_ingest_replaces_earlier_load_of_same_files(spark, sf01, tmp_path):
    out = str(tmp_path / "load")
    lines = PF.cleaned_lines(spark, sf01)
    first = PF.load_record_files(lines, out).count()
    again = PF.load_record_files(lines, out).count()
    assert first == again


HEADER = ",".join(ref.FIELDS)
GOOD = "57,1,2,130,250,0,1,150,0,1.5,1,0,2,1"


def _load(spark, out, **files):
    """Load invented uploads; an underscore before a name lets it start with a digit."""
    rows = [(f.lstrip("_"), i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    return PF.load_record_files(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), out)


def test_reload_replaces_files_without_good_lines_or_header(spark, tmp_path):
    out = str(tmp_path / "loads")
    first = _load(spark, out, _007=[HEADER, GOOD], b=[HEADER, GOOD, GOOD], c=[HEADER, GOOD])
    assert sorted((r.file_name, r.line_no) for r in first.collect()) == [("007", 2), ("b", 2), ("b", 3), ("c", 2)]
    assert _load(spark, out, b=[HEADER, "broken"], c=["other,header", GOOD]).count() == 0
    assert [r.file_name for r in PF.current_records(spark, out).collect()] == ["007"]
    assert [(r.file_name, r.text, r.reasons) for r in PF.quarantined_lines(spark, out).collect()] == [("b", "broken", ["fields:1"])]
    assert [r.file_name for r in PF.rejected_files(spark, out).collect()] == ["c"]


def test_load_without_any_good_line(spark, tmp_path):
    out = str(tmp_path / "loads")
    assert _load(spark, out, a=["other,header", GOOD]).count() == 0
    assert PF.current_records(spark, out).columns == ["file_name", "line_no", *ref.FIELDS]


def test_replay_messages(spark, sf01, files, tmp_path):
    got = {(r.file_name, r.line_no): json.loads(r.value) for r in
           PF.replay_records_to_topic(spark, sf01, state_dir=str(tmp_path / "replay")).collect()}
    want = {}
    for f, lines in files.items():
        names = lines[1].split(",")
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            want[(f, no)] = dict(zip(names, ref.split_csv(line)))
    assert got == want
    sent = spark.read.parquet(str(tmp_path / "replay" / "topic"))
    assert sent.count() == len(want)


def test_replay_sends_each_line_once_after_restart(spark, sf01, tmp_path):
    state = str(tmp_path / "again")
    PF.replay_records_to_topic(spark, sf01, state_dir=state)
    PF.replay_records_to_topic(spark, sf01, state_dir=state)
    sent = spark.read.parquet(f"{state}/topic")
    staged = spark.read.parquet(f"{state}/staged")
    assert sent.count() == staged.count()


def test_replay_at_a_limited_rate(spark, sf001, tmp_path):
    import time

    state = str(tmp_path / "paced")
    start = time.time()
    sent = PF.replay_records_to_topic(spark, sf001, state_dir=state, rate=250, seconds_per_trigger=1.0)
    elapsed = time.time() - start
    n = sent.count()
    assert elapsed >= n / 250 - 1
    assert max(_sent_by_trigger(spark, f"{state}/topic")) <= 250
    assert spark.read.parquet(f"{state}/topic").count() == n


def _sent_by_trigger(spark, topic_dir):
    """Messages that each trigger added to a topic folder, from the sink's own log."""
    counts = []
    for name in os.listdir(f"{topic_dir}/_spark_metadata"):
        if name.isdigit():
            with open(f"{topic_dir}/_spark_metadata/{name}") as log:
                paths = [json.loads(line)["path"] for line in log.read().splitlines()[1:]]
            counts.append(spark.read.parquet(*paths).count() if paths else 0)
    return counts


def test_a_paced_send_reaches_its_rate(spark, tmp_path):
    from vitalspark.sources.topic import Topic
    from vitalspark.streaming.outbox import publish

    # messages of different lengths, so that files with equally many differ in size
    rows = spark.range(0, 75_000, 1, 1).selectExpr("concat(id, repeat(uuid(), cast(id / 25000 as int))) AS value")
    topic = Topic("t", path=str(tmp_path / "topic"))
    assert publish(rows, topic, str(tmp_path / "out"), rate=25_000) == 75_000
    assert [n for n in _sent_by_trigger(spark, topic.path) if n] == [25_000] * 3


def test_small_files_beside_a_full_one_leave_together(spark, tmp_path):
    from vitalspark.sources.topic import Topic
    from vitalspark.streaming.outbox import publish

    rows = spark.range(9_400).selectExpr("uuid() AS value")
    staged = str(tmp_path / "out" / "staged")
    rows.limit(9_000).coalesce(1).write.parquet(staged)
    rows.limit(400).repartition(100).write.mode("append").parquet(staged)
    topic = Topic("t", path=str(tmp_path / "topic"))
    assert publish(rows, topic, str(tmp_path / "out"), rate=10_000) == 9_400
    sent = [n for n in _sent_by_trigger(spark, topic.path) if n]
    assert len(sent) < 10 and max(sent) <= 10_000 and sum(sent) == 9_400


def test_a_repeated_header_name_keeps_its_last_field(spark):
    from vitalspark.operators.lines import message_json

    rows = spark.createDataFrame(
        [(1, ["a", "b", "a", "c"], ["1", "2", "3", "4"]), (2, ["a", "b", "a", "c"], ["1", "2"]),
         (3, ["a", "b"], ["1", "2", "3"]), (4, ["a", "a"], [""])],
        "id int, names array<string>, fields array<string>",
    )
    got = {r.id: json.loads(r.value) for r in rows.select("id", message_json(F.col("names"), F.col("fields")).alias("value")).collect()}
    assert got == {1: {"b": "2", "a": "3", "c": "4"}, 2: {"a": "1", "b": "2"}, 3: {"a": "1", "b": "2"}, 4: {"a": ""}}


def test_many_small_files_leave_together(spark, tmp_path):
    from vitalspark.sources.topic import Topic
    from vitalspark.streaming.outbox import publish

    rows = spark.range(400).selectExpr("cast(id as string) AS value")
    topic = Topic("t", path=str(tmp_path / "topic"))
    rows.repartition(100).write.parquet(str(tmp_path / "out" / "staged"))
    for _ in range(2):
        assert publish(rows, topic, str(tmp_path / "out"), rate=100_000) == 400
    assert sorted(_sent_by_trigger(spark, topic.path))[-1] == 400
    assert spark.read.parquet(topic.path).count() == 400


def test_score_record_files_matches_python_scoring(spark, sf01, tmp_path):
    models = pq.read_table(f"{sf01}/scorer_models.parquet").to_pylist()
    chosen = min((m for m in models if m["kind"] == "logreg_numeric"), key=lambda m: m["model_id"])
    slots = sorted((s for s in pq.read_table(f"{sf01}/scorer_slots.parquet").to_pylist()
                    if s["model_id"] == chosen["model_id"]), key=lambda s: s["slot"])
    loaded = {(r.file_name, r.line_no): r for r in PF.ingest_record_files(spark, sf01, out_dir=str(tmp_path / "a")).collect()}
    got = {(r.file_name, r.line_no): r for r in PF.score_record_files(spark, sf01, out_dir=str(tmp_path / "b")).collect()}
    import math

    want = {}
    for key, r in loaded.items():
        values = [r[s["source"]] for s in slots]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            continue
        if any(s["code"] is not None and not 0 <= r[s["source"]] <= s["levels"] - 1 for s in slots):
            continue
        margin = chosen["intercept"]
        for s, v in zip(slots, values):
            if s["code"] is not None:
                x = 1.0 if v == s["code"] else 0.0
            else:
                x = 0.5 if s["hi"] == s["lo"] else (v - s["lo"]) / (s["hi"] - s["lo"])
            margin += s["weight"] * x
        want[key] = 1 / (1 + math.exp(-margin))
    assert got.keys() == want.keys()
    for key, score in want.items():
        assert abs(got[key].score - score) < 1e-12
        assert got[key].prediction == (1.0 if score > chosen["threshold"] else 0.0)
        assert got[key].label == loaded[key].output
