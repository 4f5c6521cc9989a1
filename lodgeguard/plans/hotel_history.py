"""The hotel history job: keep every version of every hotel, and bring it up to date as messages arrive.

Two tables lie in the job's folder.  ``sent`` holds each hotel row ever received with the time at which it
was sent: a late message can split a version in two, which needs the repeats that the history leaves
out.  ``history`` holds the versions, in partitions by hotel id.  An update works out the history of the
hotels in the new messages only.  Running an update twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeguard.operators.history import hotel_versions, sent_hotels
from lodgeguard.sources import fs
from lodgeguard.sources.generations import GenerationTable
from lodgeguard.sources.intermediate import stored

HISTORY_SCHEMA = ("Id bigint, version int, Name string, Country string, City string, Address string, Latitude double, Longitude double, "
                  "GeoHash string, valid_from timestamp, valid_to timestamp, bucket int")


@dataclass(frozen=True)
class HotelHistory:
    """The stored history in ``folder``; ``buckets`` is fixed when the first messages are added."""

    spark: SparkSession
    folder: str
    buckets: int = 32

    @property
    def table(self) -> GenerationTable:
        return GenerationTable(self.spark, f"{self.folder}/history", "bucket", StructType.fromDDL(HISTORY_SCHEMA))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("Id"), F.lit(self.buckets)).cast("int"))

    def add(self, messages: DataFrame) -> None:
        """Take in hotel messages, however late; hotels that they do not name keep their rows."""
        arrived = stored(self._bucketed(sent_hotels(messages)), "arrived")
        hotels = stored(arrived.select("Id", "bucket").distinct(), "arrived_hotels")
        touched = [row[0] for row in hotels.select("bucket").distinct().collect()]
        log = f"{self.folder}/sent"
        earlier = self.spark.read.schema(arrived.schema).parquet(log) if fs.exists(self.spark, log) else arrived.limit(0)
        known = earlier.where(F.col("bucket").isin(touched)).join(hotels.select("Id"), "Id", "left_semi").select(arrived.columns)
        fresh = self._bucketed(hotel_versions(known.union(arrived)))
        others = self.table.read(touched).join(hotels.select("Id"), "Id", "left_anti")
        self.table.replace(others.select(fresh.columns).union(fresh), touched)
        # Last, so that a run stopped before this point is simply repeated.
        arrived.write.mode("append").partitionBy("bucket").parquet(log)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
