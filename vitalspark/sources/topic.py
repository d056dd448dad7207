"""Message topics: Kafka, or a folder of Parquet files with the columns Kafka delivers.

Both transports expose the same frame (`key`, `value`, `topic`, `partition`, `offset`,
`timestamp`, `timestampType`, `headers`), so decoding and scoring code never knows which one it reads.
The Kafka transport needs the `spark-sql-kafka-0-10` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
    ]
)


@dataclass(frozen=True)
class Topic:
    """Where messages of one topic live.

    `servers` selects Kafka (bootstrap servers); otherwise `path` is a folder, or a glob,
    of Parquet files in the message layout. A stream takes a backlog in batches of at most
    `max_messages_per_trigger` (Kafka) or `max_files_per_trigger` (folder).
    """

    name: str
    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_messages_per_trigger: int = 10_000_000

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    @property
    def kafka_options(self) -> dict:
        """What every Kafka reader and writer of this topic is given, security settings included."""
        return {"kafka.bootstrap.servers": self.servers, "includeHeaders": "true", **self.options}


def utc(timestamp: Column) -> Column:
    """The UTC clock time of a moment, whatever the session's time zone."""
    seconds = (F.unix_micros(timestamp) / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _delivered(messages: DataFrame) -> DataFrame:
    """Kafka's columns with times in UTC, as stored topics hold them."""
    return messages.select(
        "key", "value", "topic", "partition", "offset", utc(F.col("timestamp")).alias("timestamp"), "timestampType", "headers",
    )


def read_stream(spark: SparkSession, topic: Topic, starting: str = "earliest") -> DataFrame:
    """The topic as a stream, from the earliest offset unless told otherwise."""
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**topic.kafka_options, subscribe=topic.name)
        reader = reader.option("maxOffsetsPerTrigger", topic.max_messages_per_trigger)
        return _delivered(reader.option("startingOffsets", starting).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    out = reader.parquet(topic.path)
    return out.filter(F.col("topic").isNull() | (F.col("topic") == topic.name))


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything the topic holds now, as a batch frame."""
    if topic.is_kafka:
        reader = spark.read.format("kafka").options(**topic.kafka_options, subscribe=topic.name)
        return _delivered(reader.option("startingOffsets", "earliest").load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path).filter(F.col("topic") == topic.name)


def as_messages(df: DataFrame, topic: Topic, value: str = "value", headers: list[str] | None = None) -> DataFrame:
    """Shape rows for publishing: `value` as UTF-8 bytes, without a key, and the topic's name.

    The columns named in `headers` travel beside the value, as text.
    """
    told = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in headers or []]
    return df.select(
        F.lit(None).cast("binary").alias("key"), F.col(value).cast("string").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"), (F.array(*told) if told else F.lit(None)).cast(MESSAGE_SCHEMA["headers"].dataType).alias("headers"),
    )


def header(name: str) -> Column:
    """The text of the message header called `name`, NULL without one."""
    return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")


def stored(messages: DataFrame) -> DataFrame:
    """Messages in the layout of a topic that is a folder of files."""
    return messages.select(
        "key", "value", "topic",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        utc(F.current_timestamp()).alias("timestamp"), F.lit(0).alias("timestampType"), "headers",
    )
