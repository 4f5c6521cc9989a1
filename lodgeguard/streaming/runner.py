"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_query(writer: DataStreamWriter, path: str | None, checkpoint_path: str,
                available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``available_now`` processes everything available in as many micro-batches
    as the source's per-trigger limits give and then stops -- the mode for
    scheduled catch-up runs and restarts; otherwise the query runs
    continuously on a processing-time trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(path) if path is not None else writer.start()
