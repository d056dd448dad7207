import base64
import glob
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from vitalspark.llm import web_archive
from vitalspark.llm.web_archive import capture_histories, merge_runs, order, url_key, write_archive

HTML = [None, "", "a", "a", "é\r\n\r\nWARC/1.1\r\n", "x\r", "x\r\n", "x\r\n\r\n", "\x00", "a" * 300_000, "a" * 300_000, None]


def pages(spark):
    """Invented pages: equal, empty and long payloads, some that hold line ends or look like records."""
    urls = ["http://www.a.example/x?q=1#f", "https://b.a.example:81", None, "http://[bad", "http://a.example/x y"]
    rows = [(i, urls[i % 5], h, f"2026-01-{28 - i:02d} 10:00:00", "z") for i, h in enumerate(HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, at string, digest string")


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "RUN_CAPTURES", 3)
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 4)
    write_archive(pages(spark).repartition(3), str(tmp_path / "w"), captured_at=F.col("at").cast("timestamp"), smallest_revisit=1)
    got = capture_histories(spark, str(tmp_path / "w")).collect()
    assert [order(tuple(r)) for r in got] == sorted(order(tuple(r)) for r in got)
    last = {h: i for i, h in enumerate(HTML)}
    for r in got:
        payload = (HTML[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to == (last[HTML[r.page_id]] if payload and last[HTML[r.page_id]] != r.page_id else None)
        assert r.record_type == ("revisit" if r.refers_to is not None else "response")
        assert r.captured_at == f"2026-01-{28 - r.page_id:02d}T10:00:00Z"
    assert sorted(r.page_id for r in got) == list(range(len(HTML)))


def test_archives_are_valid(spark, tmp_path):
    """Walk the files by their lengths alone."""
    write_archive(pages(spark), str(tmp_path / "w"))
    seen = 0
    for name in glob.glob(str(tmp_path / "w" / "*.gz")):
        data = gzip.open(name).read()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
            assert data[size : size + 4] == b"\r\n\r\n"
            data, seen = data[size + 4 :], seen + 1
    assert seen == len(HTML)


def test_no_pages(spark, tmp_path):
    write_archive(pages(spark).limit(0), str(tmp_path / "w"))
    assert capture_histories(spark, str(tmp_path / "w")).count() == 0


def test_merge_runs():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(8))) for _ in range(k)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_url_key():
    assert url_key("https://www.News.example.com:8080/a/b?x=1#top") == "com,example,news:8080)/a/b?x=1"
    assert url_key("http://example.com") == "com,example)/"
