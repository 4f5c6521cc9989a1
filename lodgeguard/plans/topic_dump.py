"""The weather topic dump job.

Reads every retained message of the weather topic (earliest to latest, no row
cap), decodes key and value to text keeping partition and timestamp, and
writes every value to a folder of JSON Lines text instead of printing it on the
executors.  Nothing is parsed, filtered or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeguard.operators.weather import payload_export
from lodgeguard.sources.topics import decode_messages, topic_snapshot


def run_topic_dump(spark: SparkSession, source, output_path: str, topic: str = "weather") -> DataFrame:
    """Export every value of ``topic`` to ``output_path`` as text; returns the rows read back from it."""
    decoded = decode_messages(topic_snapshot(spark, topic, source))
    return payload_export(decoded, output_path)
