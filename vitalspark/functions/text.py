"""Text repair and CSV field splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters ignored around values.
SPACE_CHARS = " \t\n\r\f\u000b"


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing every invalid sequence by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def strip_space(text: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.btrim(text, F.lit(SPACE_CHARS))


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line, if there is one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_leading_bom(line: Column) -> Column:
    """Remove a byte-order mark at the start of a line."""
    return F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)


# One CSV field followed by its comma: a double-quoted field (quotes doubled inside) or any
# run of non-comma characters. Matching against the line plus one extra comma yields every
# field, empty ones included. Possessive runs match a field of any length without recursion.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, honouring double-quote quoting.

    Quoted fields lose their enclosing quotes and doubled quotes become one; spaces are kept.
    Lines without a quote character take a plain split.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?:[^"]++|"")*+"$'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)
