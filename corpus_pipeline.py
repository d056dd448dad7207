"""From raw documents to sharded training data: rate, deduplicate, decontaminate, mix, shard.

STAGES lists the steps in order. Each takes (spark, docs, tables_dir), works on all documents that
the step before kept, and gives documents with the same columns; the last adds their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import benchmark_overlap, mixing, near_copies, quality, shards
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `rejected`; those without one stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by all labels, rejects."""
    model, _ = quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(model, docs["text"]) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_copies.link_copies(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover by a twentieth or more."""
    return _without(docs, benchmark_overlap.find_overlap(docs, read_table(spark, tables_dir, "benchmark")).where("contaminated"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until each language has its share of the tokens; none is dropped."""
    mixed = mixing.mix_documents(docs, docs.select("text", F.col("lang").alias("domain")), mixing.LANGUAGE_SHARES)
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.greatest(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return docs.join(copies, "doc_id", "left").withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents on 40 shards."""
    return shards.place(docs, shards.cluster(5, 2, 4))


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
