"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` (one Parquet file or folder `name.parquet`) from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly the table's Parquet path.

    The file stream source needs a folder or a glob; bracketing the last character turns the
    single path into a glob without matching anything else.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
