"""Topic reads pinned to offsets: all reads of one run see the same messages, whatever arrives meanwhile.

A run first writes down, for every partition of the topic, the offsets that it covers.  Everything it reads is
cut to them, and the next run begins where they end.  The ledger has one small row per run and partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeguard.sources import fs

LEDGER_SCHEMA = "run int, partition int, from_offset bigint, until_offset bigint"


@dataclass(frozen=True)
class OffsetLedger:
    """The runs over one topic, written to the folder ``path``."""

    spark: SparkSession
    path: str

    def runs(self) -> DataFrame:
        """Every run so far: its number, and per partition the first offset and the one after the last."""
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def begin(self, messages: DataFrame) -> int:
        """Fix the offsets of a new run over all messages that no earlier run covers, and return its number."""
        before = self.runs().groupBy("partition").agg(F.max("until_offset").alias("seen"))
        run = (self.runs().agg(F.max("run")).first()[0] or 0) + 1
        now = messages.groupBy("partition").agg(F.min("offset").alias("least"), (F.max("offset") + 1).alias("until"))
        begun = (now.join(before, "partition", "full")
                 .select(F.lit(run).alias("run"), "partition", F.coalesce("seen", "least").alias("from_offset"), F.greatest("seen", "until").alias("until_offset")))
        begun.coalesce(1).write.mode("append").parquet(self.path)
        return run

    def pinned(self, messages: DataFrame, run: int) -> DataFrame:
        """The messages that ``run`` covers; same columns.  A topic has few partitions, so their offsets are broadcast."""
        ranges = self.runs().where(F.col("run") == run).select(F.col("partition").alias("__partition"), "from_offset", "until_offset")
        within = (F.col("partition") == F.col("__partition")) & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
        return messages.join(F.broadcast(ranges), within).select(messages.columns)


def run_counts(ledger: OffsetLedger, messages: DataFrame, hotels: DataFrame, run: int) -> DataFrame:
    """What ``run`` covered, per partition: offsets, messages, and the hotel rows in them (``hotels`` has their partition)."""
    def per_partition(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("partition").agg(F.count(F.lit(1)).alias(name))
    counted = (ledger.runs().where(F.col("run") == run).join(per_partition(ledger.pinned(messages, run), "message_count"), "partition", "left")
               .join(per_partition(hotels, "hotel_count"), "partition", "left"))
    return counted.select("run", "partition", "from_offset", "until_offset", F.coalesce("message_count", F.lit(0)).alias("message_count"),
                          F.coalesce("hotel_count", F.lit(0)).alias("hotel_count"))
