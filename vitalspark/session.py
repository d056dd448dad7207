"""Session-level helpers: the shared work folder and tables written for one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and written data, named by `spark.checkpoint.dir`.

    It must be a file system that the driver and every executor reach. A session without the
    setting uses a folder in the warehouse, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/vitalspark/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` once as Parquet at `path` (a folder this run owns) and read it back.

    Jobs that pass over the same prepared rows several times (feature fits, model fits,
    scoring both split sides) then read a compact table instead of repeating the shuffles
    that prepared it, and a lost executor recomputes from the table, not from the source.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
