"""The booking validation job, end to end.

1. Read the booking export (Avro by default) with its embedded schema.
2. Read the whole hotel topic, earliest to latest, and decode the hotel
   dimension; the payload fields are first inferred from every message, and a
   topic without any ``Id`` field stops the job.
3. Build the check-in steps and the flagged hotel set once, and store
   both in the shared checkpoint folder: the reports and the output then see
   one consistent snapshot of the topic, and a lost executor recomputes from
   those files rather than rereading the sources.
4. Publish the valid bookings partitioned by check-in year, atomically: they are
   written to a staging folder and moved into place in one rename, so readers
   never see a partial output, an earlier completed output is never
   overwritten, and a rerun after a stop simply writes again.
5. Return the country and city reports, the violation list and the written
   rows as DataFrames.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeguard.functions.dates import check_in_year
from lodgeguard.operators import gaps as gap_ops
from lodgeguard.operators import hotels as hotel_ops
from lodgeguard.operators import reports, validation
from lodgeguard.session import checkpoint_root
from lodgeguard.sources import files
from lodgeguard.sources.topics import topic_snapshot

log = logging.getLogger(__name__)


@dataclass
class BookingJobResult:
    """What one run produced: the published folder, the rows read back from it, and the reports."""

    output_path: str
    written: DataFrame
    violations: DataFrame
    by_country: DataFrame
    by_city: DataFrame
    city_groups: DataFrame


def run_booking_job(spark: SparkSession, bookings_path: str, hotel_source, output_path: str,
                    hotel_topic: str = "hotels", min_gap: int = validation.MIN_GAP,
                    max_gap: int = validation.MAX_GAP, bookings_format: str = files.AVRO,
                    output_format: str = files.AVRO) -> BookingJobResult:
    """Validate the bookings at ``bookings_path`` against the hotel topic and publish the kept rows.

    ``hotel_source`` is a ``KafkaTopic`` or a path to stored topic envelopes.
    An existing ``output_path`` is refused before any work starts.
    """
    checkpoint_root(spark)
    files.refuse_existing(spark, output_path)
    for stale in files.stale_staging_folders(spark, output_path):
        log.warning("ignoring staging folder of an earlier run that did not finish: %s", stale)

    bookings = files.read_bookings(spark, bookings_path, bookings_format)
    messages = topic_snapshot(spark, hotel_topic, hotel_source)
    hotels = hotel_ops.hotel_table(messages, infer=True).checkpoint()

    steps = gap_ops.check_in_steps(bookings).checkpoint()
    flagged = validation.flagged_hotel_ids(steps, hotels, min_gap, max_gap)  # stored already

    valid = validation.exclude_flagged_hotels(bookings, flagged).withColumn("check_in_year",
                                                                            check_in_year("srch_ci"))
    published = files.publish_atomically(valid, output_path, file_format=output_format)
    written = files.read_bookings(spark, published, output_format, schema=valid.schema)

    counts = reports.valid_enriched_counts(steps, hotels, flagged)
    booking_count = F.sum("rows").cast("bigint").alias("booking_count")
    by_country = counts.groupBy("Country").agg(booking_count)
    by_city = counts.groupBy("Country", "City").agg(booking_count)
    band = validation.band_gaps(steps, min_gap, max_gap)
    violations = (band.join(hotels.withColumnRenamed("Id", "hotel_id"), "hotel_id", "inner")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
                  .select("hotel_id", "Name", "Address", "Country", "idle_days"))
    return BookingJobResult(published, written, violations, by_country, by_city, reports.city_group_count(by_city))
