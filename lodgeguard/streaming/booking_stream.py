"""Booking validation fed by a stream of booking files.

A later booking can change a hotel's outcome: it can open a gap in the band and flag a hotel whose
earlier bookings were already accepted, or (by landing between two check-ins, or carrying a date that
is not a date) close one.  So the stream keeps *what decides the outcome* rather than outcomes.  Every
micro-batch stores its booking rows and, per (hotel, check-in), their number and smallest id.  These
counts add up over batches, so the stream needs no state of its own.

A batch appears with one rename, bookings and counts together, and a batch that runs again after a
failure finds itself stored already.  Readers fix the last batch first and read nothing later, so
one result never mixes two states.  Counts are merged every ``MERGE_EVERY`` batches: a read takes the last
merged counts and those of the few batches since.

The current result follows from the counts whenever it is read: they give the check-in steps and the
flagged hotels, and the valid bookings are the stored ones without flagged hotels.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgeguard.functions.dates import check_in_year
from lodgeguard.operators import gaps as gap_ops
from lodgeguard.operators import reports, validation
from lodgeguard.sources import fs
from lodgeguard.streaming.runner import start_query

COUNT_SCHEMA = "hotel_id bigint, srch_ci string, first_id bigint, bookings bigint"
MERGE_EVERY = 50


@dataclass(frozen=True)
class BookingStream:
    """One incremental validation, stored under ``work_dir`` (a shared, durable folder).

    Without ``keep_bookings`` only the counts are stored, which is all that the reports need.
    """

    spark: SparkSession
    work_dir: str
    keep_bookings: bool = True

    def _publish(self, kind: str, batch: int, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder, then show it as ``batch`` unless an earlier attempt did."""
        target, staging = f"{self.work_dir}/{kind}/batch={batch}", f"{self.work_dir}/staging/{kind}-{batch}-{uuid.uuid4().hex[:12]}"
        if fs.exists(self.spark, target):
            return
        fs.make_parent(self.spark, target)
        write(staging)
        if not fs.rename(self.spark, staging, target):
            fs.remove_own(self.spark, staging)

    def _add(self, rows: DataFrame, batch: int) -> None:
        def write(folder: str) -> None:
            arrived = rows
            if self.keep_bookings:
                rows.write.parquet(f"{folder}/bookings")
                arrived = self.spark.read.schema(rows.schema).parquet(f"{folder}/bookings")
            gap_ops.check_in_counts(arrived).write.parquet(f"{folder}/counts")
        self._publish("batches", batch, write)
        if (batch + 1) % MERGE_EVERY == 0:
            self._publish("merged", batch, lambda folder: self.current_counts(batch).write.parquet(f"{folder}/counts"))

    def start(self, bookings: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Take in the stream ``bookings`` from where the last run stopped."""
        return start_query(bookings.writeStream.foreachBatch(self._add), None, f"{self.work_dir}/checkpoint", available_now)

    def run_available(self, bookings: DataFrame) -> None:
        """Consume everything available now and stop."""
        self.start(bookings, available_now=True).awaitTermination()

    def _last(self, kind: str, until: int | None = None) -> int:
        """The last batch of ``kind``, no later than ``until``; -1 if there is none."""
        batches = (int(name.partition("=")[2]) for name in fs.list_names(self.spark, f"{self.work_dir}/{kind}"))
        return max((batch for batch in batches if until is None or batch <= until), default=-1)

    def last_batch(self) -> int:
        """The last batch stored so far; pass it to several reads that must show one state."""
        return self._last("batches")

    def _read(self, part: str, schema, after: int, until: int) -> DataFrame:
        """``part`` of the batches later than ``after`` up to ``until``."""
        paths = [f"{self.work_dir}/batches/batch={batch}/{part}" for batch in range(after + 1, until + 1)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bookings(self, schema, until: int | None = None) -> DataFrame:
        """Every booking row received up to batch ``until``, exactly once."""
        return self._read("bookings", schema, -1, self.last_batch() if until is None else until)

    def current_counts(self, until: int | None = None) -> DataFrame:
        """Rows and smallest booking id per (hotel, check-in) up to batch ``until``."""
        until = self.last_batch() if until is None else until
        merged = self._last("merged", until)
        counts = self._read("counts", COUNT_SCHEMA, merged, until)
        if merged >= 0:
            counts = counts.union(self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.work_dir}/merged/batch={merged}/counts"))
        return (counts.groupBy(gap_ops.HOTEL_KEY, gap_ops.CHECK_IN)
                .agg(F.min("first_id").alias("first_id"), F.sum("bookings").alias("bookings")))

    def valid_bookings(self, hotels: DataFrame, schema, min_gap: int = validation.MIN_GAP,
                       max_gap: int = validation.MAX_GAP) -> DataFrame:
        """The bookings received so far that validation keeps, with their check-in year."""
        until = self.last_batch()
        flagged = validation.flagged_hotel_ids(gap_ops.steps_from_counts(self.current_counts(until)), hotels, min_gap, max_gap)
        kept = validation.exclude_flagged_hotels(self.bookings(schema, until), flagged)
        return kept.withColumn("check_in_year", check_in_year(gap_ops.CHECK_IN))

    def _report(self, columns: list[str], hotels: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
        steps = gap_ops.steps_from_counts(self.current_counts())
        flagged = validation.flagged_hotel_ids(steps, hotels, min_gap, max_gap)
        counts = reports.valid_enriched_counts(steps, hotels, flagged)
        return counts.groupBy(*columns).agg(F.sum("rows").cast("bigint").alias("booking_count"))

    def bookings_by_city(self, hotels: DataFrame, min_gap: int = validation.MIN_GAP,
                         max_gap: int = validation.MAX_GAP) -> DataFrame:
        """The current city report over the bookings received so far."""
        return self._report(["Country", "City"], hotels, min_gap, max_gap)

    def bookings_by_country(self, hotels: DataFrame, min_gap: int = validation.MIN_GAP,
                            max_gap: int = validation.MAX_GAP) -> DataFrame:
        """The current country report over the bookings received so far."""
        return self._report(["Country"], hotels, min_gap, max_gap)
