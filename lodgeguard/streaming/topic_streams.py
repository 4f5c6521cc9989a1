"""Continuous topic jobs: the hotel table feed and the weather dump.

Both are stateless Structured Streaming queries writing through Spark's file
sink.  The sink commits each micro-batch in its own metadata log together with
the consumed offsets in the checkpoint, so a query stopped at any point and
restarted with the same checkpoint resumes where it stopped: no message is
lost and none is written twice.  Readers of the output folder see committed
batches only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgeguard.operators.hotels import hotel_rows
from lodgeguard.operators.weather import DUMP_FORMAT, export_values, read_weather_dump
from lodgeguard.sources.topics import topic_stream
from lodgeguard.streaming.runner import start_query


def start_hotel_table_feed(spark: SparkSession, source, table_path: str, checkpoint_path: str,
                           topic: str = "hotels", path_glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every hotel row of the topic to a Parquet hotel table.

    The payload schema is fixed up front (``Id`` and the seven hotel fields),
    so the stream never re-infers it; ``partition`` and ``offset`` name the
    message each row came from.
    """
    stream = topic_stream(spark, topic, source, max_files_per_trigger, path_glob)
    rows = hotel_rows(stream, keep=("partition", "offset"))
    return start_query(rows.writeStream.format("parquet").outputMode("append"),
                       table_path, checkpoint_path, available_now)


def start_weather_dump(spark: SparkSession, source, output_path: str, checkpoint_path: str,
                       topic: str = "weather", path_glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every weather value, as text (``null`` for a tombstone), to files under ``output_path``.

    Files are JSON Lines with one ``value`` field per message, so a value with
    embedded line breaks is still one record when read back.
    """
    stream = topic_stream(spark, topic, source, max_files_per_trigger, path_glob)
    return start_query(export_values(stream).writeStream.format(DUMP_FORMAT).outputMode("append"),
                       output_path, checkpoint_path, available_now)
