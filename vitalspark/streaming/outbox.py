"""Publishing through an outbox: messages are written once to a staging folder, counted there, and
sent to the topic by a checkpointed stream.

What was staged never changes, so a publisher that stops part-way goes on where it stopped and
sends each message once (Kafka's own sink delivers at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.session import path_exists
from vitalspark.sources.topic import Topic, as_messages, stored

# A trigger that may send more messages than this finds them in several equal files, for as many tasks.
FILE_MESSAGES = 10_000
FILES_PER_TRIGGER = 32


def stage(messages: DataFrame, staged_dir: str, rate: float | None = None, seconds_per_trigger: float = 1.0) -> int:
    """Write prepared messages (`value`, and any other columns) once; returns how many are staged.

    With a `rate`, full files hold equal shares of what one trigger may send. A folder that was
    staged completely before is left as it is.
    """
    spark = messages.sparkSession
    if not path_exists(spark, f"{staged_dir}/_SUCCESS"):
        most = 0  # no limit
        if rate:
            allowed = max(1, int(rate * seconds_per_trigger))
            most = allowed // min(FILES_PER_TRIGGER, max(1, allowed // FILE_MESSAGES))
        messages.write.mode("overwrite").option("maxRecordsPerFile", most).parquet(staged_dir)
    return spark.read.parquet(staged_dir).count()


def _trigger_limit(spark: SparkSession, staged_dir: str, allowed: float) -> dict[str, int]:
    """The reader's option by which a trigger surely takes at most `allowed` messages, or one file.

    Counting files by the fullest one suits full files. Many small files beside a full one leave
    together when counted in bytes, by the fewest that a message takes in any file.
    """
    files = spark.read.parquet(staged_dir).groupBy("_metadata.file_path").agg(
        F.count("*").alias("messages"), F.max("_metadata.file_size").alias("size")
    )
    found = files.agg(
        F.count("*").alias("files"), F.max("messages").alias("fullest"), F.sum("size").alias("total"),
        F.max("size").alias("largest"), F.min(F.col("size") / F.col("messages")).alias("least"),
    ).first()
    if not found.files:
        return {"maxFilesPerTrigger": 1}
    together, size = max(1, int(allowed // found.fullest)), int(allowed * found.least)
    # a trigger ends before the file that would exceed its bytes, so it may lack one of the largest
    if size > found.largest and found.total / (size - found.largest) < found.files / together:
        return {"maxBytesPerTrigger": size}
    return {"maxFilesPerTrigger": together}


def send(
    spark: SparkSession,
    staged_dir: str,
    topic: Topic,
    checkpoint: str,
    rate: float | None = None,
    seconds_per_trigger: float = 1.0,
    headers: list[str] | None = None,
) -> StreamingQuery:
    """Send the staged messages to the topic: all at once, or at most `rate` a second.

    A paced send takes as many files in each trigger as surely hold no more messages than the
    rate allows, and one file at least. So its time follows the messages and not the number of
    files, and a high rate is shared by many tasks.
    """
    reader = spark.readStream.schema(spark.read.parquet(staged_dir).schema)
    if rate:
        reader = reader.options(**_trigger_limit(spark, staged_dir, rate * seconds_per_trigger))
    out = as_messages(reader.parquet(staged_dir), topic, headers=headers)
    if topic.is_kafka:
        writer = out.writeStream.format("kafka").options(**topic.kafka_options)
    else:
        writer = stored(out).writeStream.format("parquet").option("path", topic.path)
    trigger = {"processingTime": f"{seconds_per_trigger} seconds"} if rate else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def publish(
    messages: DataFrame,
    topic: Topic,
    folder: str,
    rate: float | None = None,
    seconds_per_trigger: float = 1.0,
    headers: list[str] | None = None,
) -> int:
    """Stage messages under `folder`, send every one to the topic, and return how many there are.

    The columns named in `headers` are sent beside each value.

    Calling it again with the same folder sends only what was not sent yet.
    """
    spark = messages.sparkSession
    count = stage(messages, f"{folder}/staged", rate, seconds_per_trigger)
    query = send(spark, f"{folder}/staged", topic, f"{folder}/checkpoint", rate, seconds_per_trigger, headers)
    if rate:
        # a paced query runs until it is stopped
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    return count
