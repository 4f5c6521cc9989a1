"""Readers and writers: booking files, topic snapshots and partitioned outputs."""

from lodgeguard.sources.files import AVRO, avro_scan, read_bookings, partitioned_sink
from lodgeguard.sources.tables import TableSet
from lodgeguard.sources.topics import ENVELOPE_SCHEMA, decode_messages, topic_snapshot

__all__ = [
    "AVRO",
    "avro_scan",
    "read_bookings",
    "partitioned_sink",
    "TableSet",
    "ENVELOPE_SCHEMA",
    "decode_messages",
    "topic_snapshot",
]
