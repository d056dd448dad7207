"""Stream jobs over the recorded topic `heart_messages`, run until the recorded messages are
consumed (`availableNow`), then read back from their sinks as batch results.

Each run uses a fresh folder under the shared checkpoint folder; pass `state_dir` to resume
an earlier run instead. Except for the plain text view, each message counts once, however often it
was delivered (see `vitalspark.streaming.ledger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import scorers as S
from vitalspark.operators.models import load
from vitalspark.plans.files import cleaned_lines, replay_messages
from vitalspark.plans.scoring import scorers
from vitalspark.plans.training import fit_numeric_logreg
from vitalspark.session import path_exists, run_folder
from vitalspark.sources.tables import stream_glob
from vitalspark.sources.topic import Topic, header, read_stream
from vitalspark.spec import NUMERIC_SPEC
from vitalspark.streaming import jobs as J
from vitalspark.streaming.ledger import latest
from vitalspark.streaming.outbox import publish

TOPIC = "cardio-intake"


def recorded_topic(tables_dir: str) -> Topic:
    """The recorded message table, read as a file-transport topic."""
    return Topic(TOPIC, path=stream_glob(tables_dir, "heart_messages"))


def _run(query) -> None:
    query.awaitTermination()


def read_message_topic(
    spark: SparkSession, tables_dir: str, topic: Topic | None = None, state_dir: str | None = None
) -> DataFrame:
    """Every delivered message with its position, time, and key and body as text."""
    base = state_dir or run_folder(spark, "read_message_topic")
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.topic_text(stream, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def stream_archive_messages(
    spark: SparkSession,
    tables_dir: str,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """The day-partitioned archive holding each topic position once."""
    base = state_dir or run_folder(spark, "stream_archive_messages")
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.archive(stream, f"{base}/archive", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/archive/messages").select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "day"
    )


def _scorer(spark: SparkSession, tables_dir: str, scorer: S.Scorer | None) -> S.Scorer:
    return scorer or S.default_scorer(scorers(spark, tables_dir))


def stream_score_messages(
    spark: SparkSession,
    tables_dir: str,
    scorer: S.Scorer | None = None,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Label, score and prediction of every scorable message, each position once."""
    base = state_dir or run_folder(spark, "stream_score_messages")
    chosen = _scorer(spark, tables_dir, scorer)
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.score(stream, chosen, f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/scored").select("topic", "partition", "offset", "label", "score", "prediction")


def stream_score_saved_model(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Label, score and prediction of every message that a saved numeric pipeline can score.

    Without `model_path`, the numeric logistic regression is trained and saved first; a run that
    resumes should name the model of the run before.
    """
    base = state_dir or run_folder(spark, "stream_score_saved_model")
    model = load(model_path or fit_numeric_logreg(spark, tables_dir, f"{base}/model").path)
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.score_with_model(stream, model, f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint",
                            NUMERIC_SPEC))
    return spark.read.parquet(f"{base}/scored").select("topic", "partition", "offset", "label", "score", "prediction")


def train_replay_and_score(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Train and save the numeric model, send uploaded lines to a topic, and score them from there.

    Each message tells in its headers which line it came from. A run that is given the `state_dir` of
    an earlier one uses its model, and sends and scores only what is still missing.
    """
    base = state_dir or run_folder(spark, "train_replay_and_score")
    path = f"{base}/training/logreg_numeric"
    if not path_exists(spark, f"{path}-report/_SUCCESS"):
        fit_numeric_logreg(spark, tables_dir, f"{base}/training")
    topic, line = Topic(TOPIC, path=f"{base}/topic"), ["file_name", "line_no"]
    publish(replay_messages(cleaned_lines(spark, tables_dir)), topic, f"{base}/replay", headers=line)
    stream = read_stream(spark, topic).select("*", header("file_name").alias("file_name"), header("line_no").cast("bigint").alias("line_no"))
    _run(J.score_with_model(stream, load(path), f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint", NUMERIC_SPEC, keep=line))
    return spark.read.parquet(f"{base}/scored").select(*line, "label", "score", "prediction")


def stream_running_confusion(
    spark: SparkSession,
    tables_dir: str,
    scorer: S.Scorer | None = None,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Running confusion counts and accuracy of the default scorer on the stream."""
    base = state_dir or run_folder(spark, "stream_running_confusion")
    chosen = _scorer(spark, tables_dir, scorer)
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.running_confusion(stream, chosen, f"{base}/result", f"{base}/checkpoint"))
    out = latest(spark, f"{base}/result/totals")
    accuracy = F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n_labelled").cast("double"))
    return out.select("n_scored", "n_labelled", "tp", "fp", "tn", "fn", accuracy.alias("accuracy"))


def stream_class_balance(
    spark: SparkSession,
    tables_dir: str,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Running count of messages per decoded label."""
    base = state_dir or run_folder(spark, "stream_class_balance")
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.class_balance(stream, f"{base}/result", f"{base}/checkpoint"))
    return latest(spark, f"{base}/result/totals").select("label", "n")


def stream_quarantine_counts(
    spark: SparkSession,
    tables_dir: str,
    topic: Topic | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Running count of quarantined messages per reason."""
    base = state_dir or run_folder(spark, "stream_quarantine_counts")
    stream = read_stream(spark, topic or recorded_topic(tables_dir))
    _run(J.quarantine_counts(stream, f"{base}/result", f"{base}/checkpoint"))
    return latest(spark, f"{base}/result/totals").select("reason", "n")
