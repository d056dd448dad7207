"""Near-duplicate vectors: random-hyperplane sign hashing, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.groups import likely_in, runs
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, None if it has no direction."""
    if not vector or None in vector:
        return None
    v = np.array(vector, dtype=np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v /= np.abs(v).max()
    return v / np.sqrt(v @ v)


def _units(ids_and_vectors: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ids_and_vectors:
        units = [_unit(v) for v in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array([None if u is None else u.tobytes() for u in units], pa.binary())],
                              names=["id", "unit"])


def _signs(bits: int, tables: int, seed: int):
    """Adds to each (id, copies, unit) its bucket in each table: the signs against `bits` random planes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = np.int64(1) << np.arange(bits, dtype=np.int64)
        for batch in batches:
            out = []
            for unit in batch["unit"].to_pylist():
                v = np.frombuffer(unit)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * bits, len(v)))
                out.append(((planes[len(v)] @ v > 0).reshape(tables, bits) @ weights).tobytes())
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "signs"])

    return sign


def _linked(threshold: float):
    """For each block of vectors, every vector's links that no earlier table has, and a node of its local component."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            ids, copies, part = (block[c].to_numpy() for c in ("id", "copies", "part"))
            width = {len(u) for u in block["unit"].to_pylist()}
            if len(ids) < 2 or len(width) > 1:
                continue
            units = np.frombuffer(b"".join(block["unit"].to_pylist())).reshape(len(ids), -1)
            signs = np.frombuffer(b"".join(block["signs"].to_pylist()), dtype=np.int64).reshape(len(ids), -1)
            table, crossing = block["in_table"][0].as_py(), block["crossing"][0].as_py()
            near = units @ units.T >= threshold
            np.fill_diagonal(near, False)
            if crossing:
                near &= part[:, None] != part[None, :]
            for earlier in range(table):
                if not near.any():
                    break
                near &= signs[:, earlier, None] != signs[None, :, earlier]
            some = near.any(axis=1)
            if some.any():
                label, before = np.arange(len(ids)), None
                while before is None or (label != before).any():
                    before = label
                    label = np.minimum(label, np.where(near, label[None, :], len(ids)).min(axis=1))
                yield pa.record_batch([pa.array(ids[some]), pa.array((near @ copies)[some]), pa.array(ids[label][some])],
                                      names=["id", "links", "to"])

    return link


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *, threshold: float = 0.95,
                 missed: float = 0.001, block: int = 1024, seed: int = 11) -> DataFrame:
    """Link vectors whose cosine reaches `threshold`: vec_id, n_links, component_id, kept.

    Equal vectors are first taken as one with a number of copies. Each is hashed by its signs
    against random planes in several tables; those that share a bucket are compared exactly. A
    bucket has four bits more than the logarithm of the number of vectors, and there are so many
    tables that a pair exactly at the threshold is missed with probability `missed`. Buckets above
    `block` vectors are cut into parts, and each pair of parts is compared in a task of its own.

    `n_links` counts the other vectors linked directly, `component_id` is the smallest id that
    links reach, and `kept` marks the vector that stands for its component. Vectors that are null,
    empty, zero, or hold null or non-finite components link with nothing, nor do those of another
    length or without an id (their `component_id` is null, and they are kept). Each row counts as
    a vector, also where ids repeat. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near_vectors")
    given = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    rows = materialize(given.mapInArrow(_units, "id long, unit binary").withColumn("same", F.md5("unit")), f"{folder}/units")
    classes = materialize(rows.where("id is not null and unit is not null").groupBy("same")
                          .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")),
                          f"{folder}/classes")
    bits = min(60, math.ceil(math.log2(classes.count() + 1)) + 4)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(missed) / math.log1p(-agree))
    signed = materialize(classes.select("id", "copies", "unit")
                         .mapInArrow(_signs(bits, tables, seed), "id long, copies long, unit binary, signs binary"),
                         f"{folder}/signs")
    # each 8 bytes of signs are one bucket
    bucket = F.transform(F.sequence(F.lit(0), F.lit(tables - 1)), lambda t: F.struct(
        t.alias("in_table"), F.xxhash64(t, F.substring("signs", t * 8 + 1, F.lit(8)), F.length("unit")).alias("bucket")))
    spread = signed.select("id", F.inline(bucket))
    shared = materialize(spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/buckets")
    parts = F.ceil(F.col("n") / block).cast("int")
    blocks = (likely_in(spread, "bucket", shared).join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("id", "in_table", "part", (F.col("other") != F.col("part")).alias("crossing"),
                      F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    found = materialize(blocks.join(signed, "id").repartition("block").sortWithinPartitions("block")
                        .mapInArrow(_linked(threshold), "id long, links long, to long"), f"{folder}/links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("id", "to"))
    by_class = materialize(classes.select("same", "id", "copies").join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
                           .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                   F.coalesce("component", "id").alias("component_id")), f"{folder}/result")
    linked = F.col("id").isNotNull()
    return (rows.select("id", "same").join(by_class, "same", "left")
            .select(F.col("id").alias("vec_id"), F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(linked, F.coalesce("component_id", "id")).alias("component_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
