"""Web archives (WARC 1.1) with one payload each, and capture histories merged from their indexes."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

LINE = "\r\n"
RECORD_ID = "urn:page:"
RUN_CAPTURES = 20_000
RANGE_CAPTURES = 100_000
CAPTURE = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
NAMES = [c.split()[0] for c in CAPTURE.split(", ")]


def base32(hex_digest: Column) -> Column:
    """Upper-case base32 of a SHA-1 given as 40 hex digits: each 5 hex digits are 4 base32 digits."""
    digits = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", *,
                  captured_at: Column | None = None, smallest_revisit: int = 0) -> None:
    """Write one WARC record for each page, as gzip-compressed archives in `folder`.

    Of pages with equal payloads of at least `smallest_revisit` bytes, the one with the largest id
    is written as a response with the payload, the others as revisits that refer to it. The payload
    is the html in UTF-8, empty for null. `captured_at` is the time of capture, now by default.
    White space and control characters of a URL are percent-encoded; a null URL or id leaves its
    header out, and a page without an id is always a response.
    """
    rows = pages.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{url_column}`").alias("url"),
                        F.coalesce(F.col(f"`{html_column}`"), F.lit("")).alias("html"),
                        F.coalesce(captured_at if captured_at is not None else F.current_timestamp(), F.current_timestamp()).alias("at"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    first = (rows.select("id", "digest", "size").where(F.col("size") >= smallest_revisit).groupBy("digest").agg(F.max("id").alias("first")))
    rows = rows.join(materialize(first, run_folder(pages.sparkSession, "payloads")), "digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("first"), F.lit(False))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    optional = lambda name, value: F.coalesce(header(name, value), F.lit(""))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.col(c).cast("string"), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                     header("Content-Length", F.col("size").cast("string")), F.lit(LINE), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        optional("WARC-Record-ID", urn("id")), optional("WARC-Target-URI", url),
        header("WARC-Date", F.concat(F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("Z"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit(profile)), header("WARC-Refers-To", urn("first")))).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        header("Content-Length", F.octet_length("block").cast("string")), F.lit(LINE), F.col("block"), F.lit(LINE))
    # the writer ends each record with the second of its two closing line ends
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", LINE).option("compression", "gzip").text(folder)


def read_records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records, as headers and block, of archives given as lines without their CRLF."""
    for line in lines:
        if line != b"WARC/1.1":
            continue
        headers = {}
        for line in lines:
            if not line:
                break
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        size, parts, held = int(headers["Content-Length"]), [], -2
        while held < size:
            parts.append(next(lines))
            held += len(parts[-1]) + 2
        yield headers, b"\r\n".join(parts)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts in reverse, then port, path and query, without scheme, www. and fragment."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    return f"{host}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(headers[name].strip("<>").removeprefix(RECORD_ID)) if name in headers else None
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload of record {headers.get('WARC-Record-ID')}")
    url = headers.get("WARC-Target-URI")
    return url_key(url), headers["WARC-Date"], number("WARC-Record-ID"), url, size, digest, headers["WARC-Type"], number("WARC-Refers-To")


def order(capture: tuple) -> tuple:
    """URL key, time of capture, record."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of a task's archives, as sorted runs of at most RUN_CAPTURES."""
    lines = (line for batch in batches for line in batch["value"].to_pylist())
    run, captures = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32, []

    def sorted_run() -> pa.RecordBatch:
        captures.sort(key=order)
        columns = [list(c) for c in zip(*captures, strict=True)]
        return pa.record_batch([pa.array([run] * len(captures), pa.int64()), pa.array(range(len(captures)), pa.int64()),
                                *(pa.array(c, pa.int64() if f"{n} long" in CAPTURE else pa.string()) for n, c in zip(NAMES, columns, strict=True))],
                               names=["run", "place", *NAMES])

    for headers, block in read_records(lines):
        captures.append(_capture(headers, block))
        if len(captures) == RUN_CAPTURES:
            yield sorted_run()
            run, captures = run + 1, []
    if captures:
        yield sorted_run()


def merge_runs(sorted_runs: list[list], key: Callable) -> Iterator:
    """Merge sorted lists with a tree of losers: each step replays only the matches of the last winner."""
    runs = [iter(r) for r in sorted_runs]
    k = len(runs)
    heads = [next(r, None) for r in runs]
    keys = [(h is None, key(h) if h is not None else (), i) for i, h in enumerate(heads)]
    losers, winners = [0] * k, [*([0] * k), *range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = next(runs[winner], None)
        keys[winner] = (head is None, key(head) if head is not None else (), winner)
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into one range of keys."""
    runs: dict[int, list[tuple[int, tuple]]] = {}
    schema = None
    for batch in batches:
        schema = batch.select(NAMES).schema
        columns = [c.to_pylist() for c in batch.select(["run", "place", *NAMES]).columns]
        for run, place, *capture in zip(*columns, strict=True):
            runs.setdefault(run, []).append((place, tuple(capture)))
    if schema is not None:
        in_order = [[capture for _, capture in sorted(part, key=lambda x: x[0])] for part in runs.values()]
        columns = zip(*merge_runs(in_order, order), strict=True)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of `folder`, ordered by URL key, time and record.

    Reading tasks sort the captures they meet into runs. Ranges of the whole key, of about
    RANGE_CAPTURES each, so that one URL can fill many, are then merged from the runs. Payloads are
    checked against their digests; a revisit gives size and digest of the payload it refers to.
    """
    lines = spark.read.option("lineSep", LINE).schema("value string").text(folder).select(F.col("value").cast("binary"))
    index = materialize(lines.mapInArrow(_runs, f"run long, place long, {CAPTURE}"), run_folder(spark, "captures"))
    ranges = max(1, math.ceil(index.count() / RANGE_CAPTURES))
    return index.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merged, CAPTURE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and give the captures that the archives hold."""
    folder = run_folder(spark, "archives")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return capture_histories(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key", "captured_at")
