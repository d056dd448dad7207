"""Placement of documents on a tree of regions, racks and shards, by weighted hash draws."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

SLOT_ROWS = 50_000


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def cluster(regions: int, racks: int, shards: int) -> list[Shard]:
    """A tree of equal shards, numbered from 0: `racks` for each region, `shards` for each rack."""
    return [Shard(i // (racks * shards), i // shards, i) for i in range(regions * racks * shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that rows move into it alone."""
    return [*tree, Shard(*(1 + max((s[level] for s in tree), default=-1) for level in range(3)), weight)]


def _draw(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest exponential draw; each child's share follows its weight."""
    draws = []
    for child, weight in sorted(children.items()):
        # 52 bits of the hash and a half, so that the logarithm is finite
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(child), key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key: draw a region, then one of its racks, then one of the rack's shards.

    A subtree weighs what its shards weigh. Draws of one child do not depend on the others, so when
    weights change, rows move only into or out of subtrees whose weight changed. Equal keys, nulls
    included, go to the same shard. Shards without weight take nothing.
    """
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("no shard has weight")

    def descend(within: list[Shard], level: int) -> Column:
        children: dict[int, list[Shard]] = {}
        for s in within:
            children.setdefault(s[level], []).append(s)
        if len(children) == 1 and level < 2:
            return descend(within, level + 1)
        drawn = _draw(key, Shard._fields[level], {c: sum(s.weight for s in below) for c, below in children.items()})
        if level == 2:
            return drawn
        return F.element_at(F.transform(F.array(drawn), lambda d: F.coalesce(
            *(F.when(d == c, descend(below, level + 1)) for c, below in children.items()))), 1)

    return descend(tree, 0)


def place(documents: DataFrame, tree: list[Shard], id_column: str = "doc_id") -> DataFrame:
    """All columns of `documents` and `shard`, the place of each row, without moving any."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "shard"]
    return documents.select(*kept, shard_of(F.col(f"`{id_column}`"), tree).alias("shard"))


def number_slots(rows: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """Add `slot`, which numbers the rows of each shard from 0 without gaps.

    Shards are cut by the hash of `key` into parts of about SLOT_ROWS rows; a part is numbered on
    its own, from the number of rows in the parts before it. Rows with equal keys, or none, are
    numbered in any order. Rows without a shard are numbered as one shard. All other columns stay,
    whatever their names, but for an earlier `slot`.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != "slot")).alias("row")
    held = rows.select(kept, F.col(f"`{shard}`").alias("shard"), F.col(f"`{key}`").alias("key"))
    largest = held.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    part = F.pmod(F.xxhash64(F.lit("part"), "key"), F.lit(math.ceil(largest / SLOT_ROWS))).alias("part")
    held = materialize(held.select("*", part), run_folder(rows.sparkSession, "slots"))
    sizes = held.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("shard").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    numbered = held.join(starts, F.col("shard").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return numbered.select("row.*", (F.col("start") + place - 1).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents on 40 shards: five regions of two racks with four shards."""
    tree = cluster(5, 2, 4)
    key = F.col("doc_id")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"), shard_of(key, grown(tree)).alias("grown_shard"))
    return number_slots(rows, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
