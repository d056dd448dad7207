"""Streaming jobs: archive, plain-text view, scoring with quarantine and running aggregates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.text import utf8_text
from vitalspark.operators import messages as MS
from vitalspark.operators import scorers as S
from vitalspark.operators.features import feature_stats
from vitalspark.operators.models import score as score_model
from vitalspark.operators.records import present
from vitalspark.operators.rows import rows_where
from vitalspark.spec import DEFAULT_SPEC, FEATURE_FIELDS, LABEL, TableSpec
from vitalspark.streaming.ledger import AVAILABLE_NOW, batch_folder, each_once, running_totals

# Messages of the archive that share a file, counted by offsets.
FILE_OFFSETS = 1_000_000


def topic_text(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every delivered message, copies included, with key and body as UTF-8 text."""
    rows = stream.select(
        *MS.POSITION, "timestamp",
        utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"),
    )
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def archive(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each topic position once to a folder partitioned by batch and the message's day.

    A batch writes one file for each day, and more only for days with very many messages.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        rows = messages.withColumn("day", F.to_date(F.col("timestamp")))
        # without a position, a message may go with any others
        run = F.coalesce(F.floor(F.col("offset") / FILE_OFFSETS), F.lit(0))
        rows.repartition("day", run).write.mode("overwrite").partitionBy("day").parquet(
            batch_folder(f"{out_dir}/messages", batch_id)
        )

    return each_once(stream, f"{out_dir}/seen", checkpoint, write, trigger)


def _decoded(messages: DataFrame) -> DataFrame:
    return MS.with_reasons(MS.decode(messages))


def scored_rows(decoded: DataFrame, scorer: S.Scorer) -> DataFrame:
    """Scorable messages with their decoded label, score and prediction."""
    labelled = decoded.withColumnRenamed(LABEL, "label")
    return S.score_with(labelled, [scorer], [*MS.POSITION, "label", *FEATURE_FIELDS]).select(
        *MS.POSITION, "label", "score", "prediction"
    )


def unscorable_rows(decoded: DataFrame, scorer: S.Scorer) -> DataFrame:
    """Messages the scorer cannot use, with their raw bytes and every reason: those of decoding,
    and 'F:level' for a code outside the levels that the scorer knows."""
    rows = decoded.select(*MS.POSITION, "value", "value_text", "reasons", *FEATURE_FIELDS)
    reasons = F.array_sort(F.array_union("reasons", S.unknown_levels(scorer)))
    return rows_where(rows, ~S.scorable(scorer)).select(*MS.POSITION, "value", "value_text", reasons.alias("reasons"))


def score(
    stream: DataFrame,
    scorer: S.Scorer,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score each new message once; unscorable messages go to the quarantine folder.

    The scorer's parameters are read before the stream starts and compiled into the plan.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        batch = _decoded(messages).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored_rows(batch, scorer).write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
            unscorable_rows(batch, scorer).write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id))
        finally:
            batch.unpersist()

    return each_once(stream, f"{checkpoint}-seen", checkpoint, write, trigger)


def running_confusion(
    stream: DataFrame, scorer: S.Scorer, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running confusion counts of the scorer against arriving labels."""

    def count(messages: DataFrame) -> DataFrame:
        y, p = F.col("label"), F.col("prediction")
        labelled = y.isin(0, 1)
        return scored_rows(_decoded(messages), scorer).agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(labelled).alias("n_labelled"),
            F.count_if(labelled & (y == 1) & (p == 1.0)).alias("tp"),
            F.count_if(labelled & (y == 0) & (p == 1.0)).alias("fp"),
            F.count_if(labelled & (y == 0) & (p == 0.0)).alias("tn"),
            F.count_if(labelled & (y == 1) & (p == 0.0)).alias("fn"),
        )

    return running_totals(stream, out_dir, checkpoint, count, [], trigger)


def class_balance(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of messages per decoded label, unlabelled ones as NULL."""

    def count(messages: DataFrame) -> DataFrame:
        return MS.decode(messages).groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))

    return running_totals(stream, out_dir, checkpoint, count, ["label"], trigger)


def reason_counts(messages: DataFrame) -> DataFrame:
    """Number of messages per quarantine reason; a message counts once per reason."""
    # a plain explode is given a filter on `reasons`, which would parse each body again for every use of a field
    reasons = _decoded(messages).select(F.explode_outer("reasons").alias("reason")).where("reason IS NOT NULL")
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def quarantine_counts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of messages per quarantine reason."""
    return running_totals(stream, out_dir, checkpoint, reason_counts, ["reason"], trigger)


def model_scorable(model: PipelineModel, spec: TableSpec = DEFAULT_SPEC) -> Column:
    """Rows a fitted feature pipeline can encode: every feature present, codes within the
    levels the model learned. Anything else would make the vector stages fail."""
    cond = F.lit(True)
    for c in spec.features:
        cond = cond & present(c)
    if spec.categorical:
        stats = feature_stats(model, spec)
        for c, n in zip(stats.categorical, stats.levels):
            cond = cond & F.col(c).between(0, n - 1)
    return cond


def model_reasons(model: PipelineModel, spec: TableSpec = DEFAULT_SPEC) -> Column:
    """'F:level' for every present code field F outside the levels that the model learned."""
    if not spec.categorical:
        return F.array().cast("array<string>")
    stats = feature_stats(model, spec)
    return F.array_compact(F.array(*[
        F.when(~F.col(c).between(0, n - 1), F.lit(f"{c}:level")) for c, n in zip(stats.categorical, stats.levels)
    ]))


def score_with_model(
    stream: DataFrame,
    model: PipelineModel,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    spec: TableSpec = DEFAULT_SPEC,
    trigger: dict | None = None,
    argmax: bool = False,
    keep: list[str] = MS.POSITION,
) -> StreamingQuery:
    """Apply a saved MLlib pipeline to each new message once.

    Messages the pipeline cannot encode go to the quarantine folder with their raw bytes and
    reasons instead of stopping the stream; the rest get label, score and prediction beside the
    columns to `keep`.
    """
    scorable, reasons = model_scorable(model, spec), model_reasons(model, spec)

    def write(messages: DataFrame, batch_id: int) -> None:
        batch = _decoded(messages).withColumn("_ok", scorable)
        batch = batch.withColumn("reasons", F.array_sort(F.array_union("reasons", reasons)))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = rows_where(batch, F.col("_ok")).withColumnRenamed(LABEL, "label")
            scored = score_model(model, good, [*keep, "label"], argmax)
            scored.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
            bad = rows_where(batch.select(*keep, "value", "value_text", "reasons", "_ok"), ~F.col("_ok"))
            bad.drop("_ok").write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id))
        finally:
            batch.unpersist()

    return each_once(stream, f"{checkpoint}-seen", checkpoint, write, trigger)
