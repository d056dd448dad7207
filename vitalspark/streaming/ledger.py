"""Each message of a topic once, however often it is delivered and the stream restarted.

After every micro-batch the offsets seen so far are written as ranges for each topic partition. A
topic that arrives in order has one range in each partition, so what is kept grows with the gaps and
not with the messages. No message is too late. Each batch writes to folders of its own, which a
repeated batch replaces, and finds what came before in those of the batch before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
PARTITION = ["topic", "partition"]
POSITION = [*PARTITION, "offset"]

# Offsets whose seen ranges are looked up together.
BLOCK = 4096


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def latest(spark: SparkSession, root: str) -> DataFrame:
    """What the last batch wrote to its folder under `root`."""
    every = spark.read.parquet(root)
    last = every.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == last).drop("batch")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of messages as ranges (topic, partition, first, last) that end at gaps or blocks."""
    offsets = messages.select(*POSITION).dropna().distinct().withColumn("_block", F.floor(F.col("offset") / BLOCK))
    within = Window.partitionBy(*PARTITION, "_block").orderBy("offset")
    # in a run without gaps, offsets and row numbers differ by the same figure
    runs = offsets.withColumn("_run", F.col("offset") - F.row_number().over(within))
    return runs.groupBy(*PARTITION, "_block", "_run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    ).select(*PARTITION, "first", "last")


def merged(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or follow each other without a gap."""
    by_first = Window.partitionBy(*PARTITION).orderBy("first", "last")
    earlier = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_starts", F.coalesce((F.col("first") > earlier + 1).cast("int"), F.lit(1)))
    groups = starts.withColumn("_group", F.sum("_starts").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy(*PARTITION, "_group").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).select(*PARTITION, "first", "last")


def unseen(messages: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One row for each position outside the `seen` ranges; messages without a position all stay."""
    known = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    placed = messages.where(known)
    if seen is not None:
        placed = placed.withColumn("_block", F.floor(F.col("offset") / BLOCK))
        start = F.col("_block") * BLOCK
        ranges = placed.select(*PARTITION, "_block").distinct().join(seen, PARTITION)
        ranges = ranges.where((F.col("first") < start + BLOCK) & (F.col("last") >= start)).groupBy(*PARTITION, "_block").agg(
            F.collect_list(F.struct("first", "last")).alias("_seen")
        )
        inside = F.exists("_seen", lambda r: F.col("offset").between(r["first"], r["last"]))
        placed = placed.join(ranges, [*PARTITION, "_block"], "left").where(~F.coalesce(inside, F.lit(False)))
        placed = placed.select(messages.columns)
    return placed.dropDuplicates(POSITION).unionByName(messages.where(~known))


def each_once(
    stream: DataFrame,
    ledger_dir: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Call `write(messages, batch_id)` with the messages of each batch that no earlier one had.

    A batch that failed is given again under the same number, so `write` must replace what it wrote.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.parquet(batch_folder(ledger_dir, batch_id - 1)) if batch_id else None
        write(unseen(batch, seen), batch_id)
        ranges = offset_ranges(batch)
        merged(ranges if seen is None else seen.unionByName(ranges)).coalesce(1).write.mode("overwrite").parquet(
            batch_folder(ledger_dir, batch_id)
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def running_totals(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    count: Callable[[DataFrame], DataFrame],
    keys: list[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep totals of what `count` finds in each batch: sums of its other columns for each of `keys`.

    `out_dir` holds the totals after each batch; `latest` gives the current ones.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        counts = count(messages)
        if batch_id:
            counts = messages.sparkSession.read.parquet(batch_folder(f"{out_dir}/totals", batch_id - 1)).unionByName(counts)
        sums = [F.sum(c).alias(c) for c in counts.columns if c not in keys]
        counts.groupBy(*keys).agg(*sums).coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{out_dir}/totals", batch_id))

    return each_once(stream, f"{out_dir}/seen", checkpoint, write, trigger)
