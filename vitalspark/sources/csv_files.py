"""Uploaded CSV files read straight from a folder.

`read_records_csv` is Spark's CSV reader with the declared record schema; `read_lines` turns
the same files into the (file_name, line_no, line) layout that the line jobs of
`vitalspark.plans.files` take, so header checks, quarantine and replay apply to raw uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.operators import lines as L
from vitalspark.spec import RECORD_SCHEMA


def read_records_csv(
    spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA, enforce_schema: bool = False
) -> DataFrame:
    """Headed CSV files with a declared schema. Fields bind by position; a field that does
    not parse is NULL, a short line is padded with NULL and extra fields are dropped. With
    `enforce_schema` off, a header whose names differ from the schema is an error."""
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=enforce_schema, mode="PERMISSIVE")


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files as text, one row per field, named by the header of the file it is in."""
    lines = L.clean(read_lines(spark, path))
    return L.scan_strings(L.with_header(L.data_lines(lines), L.headers(lines).select(L.FILE, "names")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line: file_name (the whole path, since folders may repeat a name),
    1-based line_no and the line without its newline (a carriage return before it is kept).

    Each split of a file is read in order, so a line's number is the number of lines in the
    file's earlier splits plus its position in its own split. Those counts come from one small
    row per split; no file is ever held by one row or one task.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(splits, ["file_name", "_block"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
