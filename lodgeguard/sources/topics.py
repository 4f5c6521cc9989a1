"""Message topics read as a batch snapshot or as a stream.

A topic is read either live from Kafka brokers (through Spark's Kafka source,
when its package is deployed) or from a stored snapshot: files holding the same
envelope a Kafka consumer returns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``).  Both give a DataFrame with that
envelope, every retained message from earliest to latest, with no row cap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeguard.functions.text import utf8_text

# The message envelope of a topic consumer.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a live topic; ``options`` pass through to the Kafka source."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)


def topic_snapshot(spark: SparkSession, topic: str, source) -> DataFrame:
    """All retained messages of ``topic`` as a batch DataFrame in the envelope schema.

    ``source`` is a ``KafkaTopic``, a path to stored envelope files (Parquet), or
    a DataFrame already holding envelope rows.  Stored rows are filtered to
    ``topic``; the filter reaches the Parquet scan.
    """
    if isinstance(source, KafkaTopic):
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return reader.load()
    frame = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    return frame.where(F.col("topic") == F.lit(topic))


def topic_stream(spark: SparkSession, topic: str, source, max_files_per_trigger: int | None = None,
                 path_glob: str | None = None) -> DataFrame:
    """``topic`` as a streaming DataFrame in the envelope schema.

    With a ``KafkaTopic`` the stream starts at the earliest retained offset and
    sets no per-trigger cap, so no message is skipped.  With a path, new
    envelope files appearing under the folder are read as they arrive;
    ``path_glob`` limits which file names count.
    """
    if isinstance(source, KafkaTopic):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).where(F.col("topic") == F.lit(topic))


def decode_messages(envelope: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD), with partition and timestamp.

    One row per message: nothing is parsed, filtered or deduplicated.  A null
    stays null and empty bytes give an empty string.
    """
    return envelope.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "timestamp",
    )
