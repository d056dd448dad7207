"""Near-duplicate documents: banded min-max signatures, exact set similarity, connected components."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.groups import likely_in, runs
from vitalspark.llm.words import Words, mix, pieces, shingle_sets
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

BAND_ROWS = 8
HUBS = 32
ASKING = 128
ASKED = 1024


def text_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text of a binary column."""
    words = Words()
    for _, data, bounds in pieces(texts):
        yield from shingle_sets(*words.hashes(data, bounds), width)


def min_max(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest and the largest shingle under each permutation, a multiplication by an odd factor."""
    low, high = np.full(len(factors), np.uint64(2**64 - 1)), np.zeros(len(factors), dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = shingles[None, at : at + 4096] * factors[:, None]
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    return np.concatenate([low, high])


def _signatures(width: int, bands: int, seed: int):
    """(id, text) to (id, size of the shingle set, digest of the set, one bucket for each band)."""
    factors = np.random.default_rng(seed).integers(0, 2**63, bands * BAND_ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band = np.arange(1, bands + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for shingles in text_sets(batch["text"], width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    # each band takes rows from both halves, minima and maxima
                    rows = mix(min_max(shingles, factors)).reshape(BAND_ROWS, bands)
                    key = band.copy()
                    for row in rows:
                        key = mix(key * np.uint64(31) + row)
                    buckets.append(key.view(np.int64))
                else:
                    buckets.append([])
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                  names=["id", "n_shingles", "same", "buckets"])

    return sign


def _similar(width: int, percent: int):
    """Compare the asking texts of each block with all its texts; give links that join what is apart."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            asks = block["asks"].to_numpy()
            ids = block["id"].to_numpy()
            sets = list(text_sets(block["text"].combine_chunks(), width))
            asking = np.flatnonzero(asks)
            if not len(asking) or asks.all():
                continue
            sizes = np.array([len(sets[i]) for i in asking])
            held, owner = np.concatenate([sets[i] for i in asking]), np.repeat(np.arange(len(asking)), sizes)
            order = np.argsort(held, kind="stable")
            held, owner = held[order], owner[order]
            group, links = np.arange(len(asking)), []
            for i in np.flatnonzero(~asks):
                first, last = np.searchsorted(held, sets[i], "left"), np.searchsorted(held, sets[i], "right")
                n = last - first
                common = owner[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                common = np.bincount(common, minlength=len(asking))
                near = (100 * common >= percent * (sizes + len(sets[i]) - common)) & (ids[asking] != ids[i])
                if near.any():
                    joined = np.unique(group[near])
                    links += [(ids[i], ids[asking[joined[0]]]), *((ids[asking[g]], ids[asking[joined[0]]]) for g in joined[1:])]
                    group[np.isin(group, joined)] = joined[0]
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])

    return compare


def _links(texts: DataFrame, asking: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the `asking` documents (id) and all `texts` (cluster, id, text) of their clusters.

    A cluster is cut into blocks of about ASKING asking and ASKED asked texts.
    """
    marked = texts.join(asking.select("id", F.lit(True).alias("asks")), "id", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
    sizes = marked.groupBy("cluster").agg(F.ceil(F.count_if("asks") / ASKING).cast("int").alias("a"), F.ceil(F.count("*") / ASKED).cast("int").alias("b")).where("a > 0")
    own = lambda parts, of: F.pmod(F.xxhash64("id", F.lit(of)), parts).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    asked = F.transform(every("a"), lambda a: F.struct(F.lit(False).alias("asks"), a.alias("a"), own(F.col("b"), 2).alias("b")))
    asks = F.transform(every("b"), lambda b: F.struct(F.lit(True).alias("asks"), own(F.col("a"), 1).alias("a"), b.alias("b")))
    places = F.when(F.col("asks"), F.concat(asked, asks)).otherwise(asked)
    return (marked.join(sizes, "cluster").select("cluster", "id", "text", F.inline(places))
            .select(F.xxhash64("cluster", "a", "b").alias("block"), "asks", "id", "text")
            .repartition("block").sortWithinPartitions("block").mapInArrow(_similar(width, percent), "a long, b long"))


def link_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, width: int = 5, percent: int = 80,
                missed: float = 0.001, seed: int = 5) -> DataFrame:
    """Link documents whose sets of word shingles are alike: doc_id, n_shingles, component_id, kept.

    Two documents are linked if the shared shingles are at least `percent` per cent of all their
    shingles. A shingle is `width` consecutive words (split at ASCII white space, A-Z lower-cased);
    a shorter text is one shingle, and a text without words, or null, is linked with nothing.

    Documents with equal sets count as one from the start. The others are hashed by their smallest
    and largest shingle under each permutation, BAND_ROWS such values for a band, with so many
    bands that a pair exactly at the limit shares none with probability `missed`. Documents that
    bands connect form a cluster, in which full sets are compared in bounded blocks: first HUBS
    documents with all others, then those that this leaves outside the cluster's main component.

    `component_id` is the smallest id that links reach; `kept` marks the one document that stands
    for its component. Rows that share an id count as one document. Rows without an id are kept,
    with a null component. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "near_copies")
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    bands = math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** BAND_ROWS)))
    signed = materialize(texts.mapInArrow(_signatures(width, bands, seed), "id long, n_shingles long, same binary, buckets array<long>"), f"{folder}/signatures")
    classes = materialize(signed.where("id is not null and n_shingles > 0").groupBy("same").agg(F.min("id").alias("id"), F.any_value("buckets").alias("buckets")), f"{folder}/classes")
    spread = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = materialize(spread.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{folder}/buckets")
    clusters = connected_components(likely_in(spread, "bucket", shared).join(shared, "bucket").select("id", "first"))
    # the smallest document of a cluster is not linked to a smaller one
    members = clusters.select(F.col("component").alias("cluster"), F.col("node").alias("id")).union(clusters.select("component", "component")).distinct()
    members = materialize(members, f"{folder}/members")
    held = materialize(likely_in(texts, "id", members).join(members, "id").dropDuplicates(["id"]).select("cluster", "id", "text"), f"{folder}/texts")
    sizes = held.groupBy("cluster").agg(F.count("*").alias("n"))
    hubs = held.select("cluster", "id").join(sizes, "cluster").where(F.pmod(F.xxhash64("id"), F.col("n")) < HUBS).select("id")
    hubs = materialize(hubs, f"{folder}/hubs")
    near = materialize(_links(held, hubs, width, percent), f"{folder}/hub_links")
    labels = (held.select("cluster", "id").join(connected_components(near), F.col("id") == F.col("node"), "left")
              .select("cluster", "id", F.coalesce("component", "id").alias("label")))
    labels = materialize(labels, f"{folder}/labels")
    main = labels.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", "count").alias("main"))
    outside = labels.join(main, "cluster").where("label != main").select("id").join(hubs, "id", "left_anti")
    rest = materialize(_links(held, materialize(outside, f"{folder}/outside"), width, percent), f"{folder}/other_links")
    reached = connected_components(near.union(rest))
    # with a row for each copy: equal sets share a component
    by_set = materialize(classes.select("same", "id").join(reached, F.col("id") == F.col("node"), "left")
                         .select("same", F.coalesce("component", "id").alias("component_id")), f"{folder}/result")
    return (signed.select("id", "n_shingles", "same").join(by_set, "same", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from a similarity of 0.85."""
    return link_copies(read_table(spark, tables_dir, "documents"), percent=85)
