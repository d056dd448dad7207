"""Row selection that keeps expensive projections evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of `df` where `cond` holds, with `cond` evaluated on the projected columns.

    A plain `filter` on a derived column is pushed below the projection that derives it, and
    the optimizer then copies the derivation (JSON parsing, regex splitting) into the
    predicate once per reference. Emitting each kept row from a generator keeps the filter
    above the projection, so every row is parsed exactly once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(row)).otherwise(F.array())))
