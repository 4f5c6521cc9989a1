"""The three input tables of a dataset folder.

A dataset folder holds one Parquet table per input: the booking export
(``bookings``) and snapshots of the two message topics (``hotel_messages`` and
``weather_messages``) in the topic envelope a consumer returns.  Reads are lazy
Parquet scans, so column pruning and filters reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSet:
    """Lazy access to the tables stored under ``root`` as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A pattern that matches exactly the table, be it one file or a folder of part files."""
        return f"{self.root.rstrip('/')}/{name}.parque[t]"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def bookings(self) -> DataFrame:
        return self.table("bookings")

    def hotel_messages(self) -> DataFrame:
        return self.table("hotel_messages")

    def weather_messages(self) -> DataFrame:
        return self.table("weather_messages")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Table ``name`` as a file stream: its files are read as they appear."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.stream_path(name))
