"""Helpers for work on keys: fewer rows into a join, and runs of one key in sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by `key` into one table for each run of equal keys.

    Only the run that is open is held, so memory follows the largest run.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = table[key].combine_chunks()
        if isinstance(values, pa.ChunkedArray):
            values = values.chunk(0)
        changes = pc.indices_nonzero(pc.not_equal(values[1:], values[:-1])).to_pylist()
        cuts = [0, *(i + 1 for i in changes), len(values)]
        if held and held[-1][key][0] != values[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(table.slice(a, b - a))
            if b < len(values):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)


def likely_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose `key` may be in `keys`, a table with that column: all that are, few others.

    A join after it moves few rows without a partner. The keys are sent to the executors as a bit
    set of FILTER_WORDS words of 64 bits, whatever their number.
    """
    hashed = F.xxhash64(F.lit("likely"), key)
    word, bit = F.pmod(hashed, F.lit(FILTER_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")
    held = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.join(F.broadcast(held), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")
