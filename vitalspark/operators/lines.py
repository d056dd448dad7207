"""Operators on uploaded CSV files held as lines (`file_name`, `line_no`, `line`).

Line 1 of a file is its header. Each data line is split with double-quote quoting and its
fields bound to columns by position. Header checks and the joins that bring a file's header
to its lines run on one small row per file; adaptive execution broadcasts those rows when their
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.casting import to_field_type
from vitalspark.functions.text import csv_fields, drop_leading_bom, drop_trailing_cr, strip_space
from vitalspark.spec import DOUBLE_FIELDS, RECORD_FIELDS

FILE = "file_name"
LINE_NO = "line_no"


def clean(df: DataFrame) -> DataFrame:
    """Add `text`: the line without one trailing CR, and without a BOM on line 1."""
    no_cr = drop_trailing_cr(F.col("line"))
    return df.withColumn("text", F.when(F.col(LINE_NO) == 1, drop_leading_bom(no_cr)).otherwise(no_cr))


def header_status(names: Column, expected: list[str] = RECORD_FIELDS) -> Column:
    """'ok' for the declared names in order (any case), 'reordered' for the same names in
    another order, else 'mismatch'."""
    lowered = F.transform(names, lambda n: F.lower(n))
    want = F.array(*[F.lit(n) for n in expected])
    return (
        F.when(lowered == want, F.lit("ok"))
        .when(F.array_sort(lowered) == F.array_sort(want), F.lit("reordered"))
        .otherwise(F.lit("mismatch"))
    )


def headers(cleaned: DataFrame) -> DataFrame:
    """One row per file: file_name, header text, header names and status."""
    head = cleaned.filter(F.col(LINE_NO) == 1).select(FILE, F.col("text").alias("header"))
    names = F.split(F.col("header"), ",", -1)
    return head.select(FILE, "header", names.alias("names"), header_status(names).alias("status"))


def check_headers(cleaned: DataFrame) -> DataFrame:
    """file_name, header, status and the number of lines after line 1, per file.

    One aggregation per file; partial aggregation keeps a file with most of the lines from
    sending them all to one task.
    """
    per_file = cleaned.groupBy(FILE).agg(
        F.count_if(F.col(LINE_NO) > 1).alias("n_data_lines"),
        F.max(F.when(F.col(LINE_NO) == 1, F.col("text"))).alias("header"),
    )
    names = F.split(F.col("header"), ",", -1)
    status = F.when(F.col("header").isNull(), F.lit("mismatch")).otherwise(header_status(names))
    return per_file.select(FILE, "header", status.alias("status"), "n_data_lines")


def data_lines(cleaned: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return cleaned.filter((F.col(LINE_NO) > 1) & (F.col("text") != ""))


def with_header(lines: DataFrame, head: DataFrame) -> DataFrame:
    """Join each line to its file's header row (one small row per file)."""
    return lines.join(head, FILE)


def accepted(lines: DataFrame, head: DataFrame) -> DataFrame:
    """Lines of files whose header is 'ok'."""
    ok = head.filter(F.col("status") == "ok").select(FILE)
    return lines.join(ok, FILE, "left_semi")


def typed_by_position(fields: Column) -> list[Column]:
    """The 14 record columns from a field array by position; absent or bad fields are NULL."""
    out = []
    for i, f in enumerate(RECORD_FIELDS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        out.append(to_field_type(raw, f in DOUBLE_FIELDS, allow_special=False).alias(f))
    return out


def scan_typed(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the 14 typed columns of each (accepted, non-empty) data line."""
    fields = csv_fields(F.col("text"))
    return lines.select(FILE, LINE_NO, *typed_by_position(fields))


def scan_strings(lines_with_header: DataFrame) -> DataFrame:
    """One row per field paired with a header name: index, name and value as text."""
    fields = csv_fields(F.col("text"))
    pairs = F.arrays_zip(F.col("names").alias("name"), fields.alias("value"))
    paired = F.slice(pairs, 1, F.least(F.size("names"), F.size(fields)))
    return lines_with_header.select(FILE, LINE_NO, F.posexplode(paired).alias("field_index", "_pair")).select(
        FILE, LINE_NO, F.col("field_index").cast("int"), F.col("_pair.name").alias("field_name"),
        F.col("_pair.value").alias("field_value"),
    )


def line_fields(lines: DataFrame, trim: bool) -> DataFrame:
    """Add `fields`, the split fields of each line, trimmed of white space if asked."""
    fields = csv_fields(F.col("text"))
    if trim:
        fields = F.transform(fields, lambda x: strip_space(x))
    return lines.withColumn("fields", fields)


def line_problems(fields: Column) -> Column:
    """Reasons a data line cannot be loaded: wrong field count or fields that do not parse."""
    count = F.when(F.size(fields) != len(RECORD_FIELDS), F.concat(F.lit("fields:"), F.size(fields).cast("string")))
    bad = []
    for i, f in enumerate(RECORD_FIELDS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        typed = to_field_type(raw, f in DOUBLE_FIELDS, allow_special=False)
        bad.append(F.when((raw != "") & typed.isNull(), F.lit(f"{f}:bad")))
    return F.when(count.isNotNull(), F.array(count)).otherwise(F.array_compact(F.array(*bad)))


def typed_fields(fields: Column) -> list[Column]:
    """The 14 typed columns of a good line; empty fields are NULL."""
    out = []
    for i, f in enumerate(RECORD_FIELDS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        out.append(F.when(raw != "", to_field_type(raw, f in DOUBLE_FIELDS, allow_special=False)).alias(f))
    return out


def deduplicated_pairs(names: Column, values: Column) -> Column:
    """(name, value) pairs by position up to the shorter array; a repeated name keeps its last."""
    n = F.least(F.size(names), F.size(values))
    pairs = F.slice(F.arrays_zip(names.alias("name"), values.alias("value")), 1, n)

    def last_of_each(found: Column) -> Column:
        return F.filter(
            found, lambda p, i: ~F.array_contains(F.slice(found["name"], i + 2, F.size(found)), p["name"])
        )

    # As the element of an array the pairs are a variable, made once and not again for each pair.
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(repeated, F.transform(F.array(pairs), last_of_each)[0]).otherwise(pairs)


def message_json(names: Column, values: Column) -> Column:
    """A JSON object pairing header names and line fields, every value a string."""
    pairs = deduplicated_pairs(names, values)
    return F.to_json(F.map_from_entries(pairs))
