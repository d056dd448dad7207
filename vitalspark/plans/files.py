"""Jobs over uploaded CSV files held line by line (`record_lines`)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.text import csv_fields
from vitalspark.operators import lines as L
from vitalspark.operators import scorers as S
from vitalspark.operators.rows import rows_where
from vitalspark.plans.scoring import scorers
from vitalspark.session import run_folder
from vitalspark.sources.tables import read_table
from vitalspark.sources.topic import Topic
from vitalspark.spec import FEATURE_FIELDS, RECORD_FIELDS, RECORD_SCHEMA
from vitalspark.streaming.outbox import publish

TOPIC = "cardio-intake"

# Messages a second that a replay sends unless told otherwise.
REPLAY_RATE = 20_000.0

LOADED_LINES = T.StructType(
    [T.StructField(L.FILE, T.StringType()), T.StructField(L.LINE_NO, T.LongType()), *RECORD_SCHEMA,
     T.StructField("text", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
     T.StructField("load", T.StringType()), T.StructField("good", T.BooleanType())]
)


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean(read_table(spark, tables_dir, "record_lines"))


def check_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header, status ('ok', 'reordered', 'mismatch') and data line count."""
    return L.check_headers(cleaned_lines(spark, tables_dir))


def csv_scan_typed(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Typed rows of files with a conforming header, fields bound by position.

    Files failing the header check give no rows and are listed in `rejected_dir`.
    """
    lines = cleaned_lines(spark, tables_dir)
    head = L.headers(lines)
    rejected = head.filter(F.col("status") != "ok").select(L.FILE, "header", "status")
    rejected.write.mode("overwrite").parquet(rejected_dir or f"{run_folder(spark, 'csv_scan_typed')}/rejected")
    return L.scan_typed(L.accepted(L.data_lines(lines), head))


def csv_scan_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every data line as text, named by its file's own header."""
    lines = cleaned_lines(spark, tables_dir)
    return L.scan_strings(L.with_header(L.data_lines(lines), L.headers(lines).select(L.FILE, "names")))


def load_record_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Add a load of uploaded files to the records table in `out_dir`, and return its good rows.

    A load only appends: its parsed lines to `out_dir/lines`, good and bad ones in folders of
    their own, then its files with header and status to `out_dir/files`, which makes the load
    count. `current_records`, `quarantined_lines` and `rejected_files` show each file as its
    latest load left it, so a file loaded again replaces all its earlier rows, even when it
    has no good line left or its header is rejected. `lines` has file_name, line_no and line.
    """
    if "text" not in lines.columns:
        lines = L.clean(lines)
    load = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    head = L.headers(lines)
    parsed = L.line_fields(L.accepted(L.data_lines(lines), head), trim=True).withColumn(
        "reasons", L.line_problems(F.col("fields"))
    )
    good = F.size("reasons") == 0
    rows = parsed.select(
        L.FILE, L.LINE_NO, *L.typed_fields(F.col("fields")),
        F.when(~good, F.col("text")).alias("text"), "reasons", good.alias("good"),
    )
    rows.write.partitionBy("good").parquet(f"{out_dir}/lines/load={load}")
    head.select(L.FILE, "header", "status").write.parquet(f"{out_dir}/files/load={load}")
    return _loaded_lines(lines.sparkSession, out_dir).where(F.col("good") & (F.col("load") == load)).select(
        L.FILE, L.LINE_NO, *RECORD_FIELDS
    )


def _loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LOADED_LINES).parquet(f"{out_dir}/lines")


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """file_name, load, header and status of the latest load of each file."""
    files = spark.read.schema("file_name string, header string, status string, load string").parquet(f"{out_dir}/files")
    return files.groupBy(L.FILE).agg(F.max(F.struct("load", "header", "status")).alias("_last")).select(L.FILE, "_last.*")


def _current_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _loaded_lines(spark, out_dir).join(loaded_files(spark, out_dir), [L.FILE, "load"], "left_semi")


def current_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed records of all files loaded into `out_dir`, each as last loaded."""
    return _current_lines(spark, out_dir).where("good").select(L.FILE, L.LINE_NO, *RECORD_FIELDS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """File, line number, text and reasons of malformed lines, each file as last loaded."""
    return _current_lines(spark, out_dir).where("NOT good").select(L.FILE, L.LINE_NO, "text", "reasons")


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files whose latest load had a header that differs from the declared one."""
    return loaded_files(spark, out_dir).where("status != 'ok'").select(L.FILE, "header", "status")


def ingest_record_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the good lines of conforming files, loaded into a table."""
    return load_record_files(cleaned_lines(spark, tables_dir), out_dir or run_folder(spark, "ingest_record_files"))


def score_record_files(
    spark: SparkSession, tables_dir: str, scorer: S.Scorer | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score the loaded rows of uploaded files with one saved scorer (default: numeric)."""
    chosen = scorer or S.default_scorer(scorers(spark, tables_dir))
    base = out_dir or run_folder(spark, "score_record_files")
    loaded = load_record_files(cleaned_lines(spark, tables_dir), base).withColumnRenamed("output", "label")
    scored = S.score_with(loaded, [chosen], [L.FILE, L.LINE_NO, "label", *FEATURE_FIELDS]).select(
        L.FILE, L.LINE_NO, "label", "score", "prediction"
    )
    scored.write.mode("overwrite").parquet(f"{base}/scored")
    return spark.read.parquet(f"{base}/scored")


def replay_messages(lines: DataFrame) -> DataFrame:
    """One JSON message of strings per non-empty data line, keys from its file's header."""
    head = L.headers(lines).select(L.FILE, "names")
    data = L.data_lines(lines)
    joined = L.with_header(data, head)
    return joined.select(L.FILE, L.LINE_NO, L.message_json(F.col("names"), csv_fields(F.col("text"))).alias("value"))


def replay_records_to_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: Topic | None = None,
    rate: float | None = REPLAY_RATE,
    state_dir: str | None = None,
    seconds_per_trigger: float = 1.0,
) -> DataFrame:
    """Publish each data line of the uploaded files once to the topic, at most `rate` per
    second (None: all at once), and return the messages sent."""
    base = state_dir or run_folder(spark, "replay_records_to_topic")
    topic = topic or Topic(TOPIC, path=f"{base}/topic")
    publish(replay_messages(cleaned_lines(spark, tables_dir)), topic, base, rate, seconds_per_trigger)
    return spark.read.parquet(f"{base}/staged").select(L.FILE, L.LINE_NO, "value")


# DuckDB statement over the same table, stating what the header check returns.
_DECLARED = "[" + ", ".join(f"'{f}'" for f in RECORD_FIELDS) + "]"

CHECK_CSV_HEADERS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM record_lines
), h AS (
  SELECT file_name, CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS header
  FROM l WHERE line_no = 1
), n AS (SELECT file_name, count_if(line_no > 1) AS n_data_lines FROM l GROUP BY file_name)
SELECT file_name, header,
       CASE WHEN header IS NULL THEN 'mismatch'
            WHEN list_transform(string_split(header, ','), lambda x: lower(x)) = {_DECLARED} THEN 'ok'
            WHEN list_sort(list_transform(string_split(header, ','), lambda x: lower(x))) = list_sort({_DECLARED})
            THEN 'reordered'
            ELSE 'mismatch' END AS status,
       n_data_lines
FROM n LEFT JOIN h USING (file_name)
"""
