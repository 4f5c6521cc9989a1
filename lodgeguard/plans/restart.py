"""A rehearsal of restarts: stop the booking job while it writes, and run it again into the same folder."""

from __future__ import annotations

import time
import uuid

from pyspark import InheritableThread
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lodgeguard.plans.booking_job import run_booking_job
from lodgeguard.sources import files, fs


def stopped_run(spark: SparkSession, bookings_path: str, hotel_source, output_path: str, **settings) -> bool:
    """Run the booking job and cancel it once it has begun to write; False if it was quicker than that."""
    group = f"booking-job-{uuid.uuid4().hex}"

    def run() -> None:
        spark.sparkContext.setJobGroup(group, "booking job, to be stopped")
        try:
            run_booking_job(spark, bookings_path, hotel_source, output_path, **settings)
        except PySparkException:
            return  # cancelled
    thread = InheritableThread(target=run)
    thread.start()
    while thread.is_alive() and not files.stale_staging_folders(spark, output_path):
        time.sleep(0.01)
    spark.sparkContext.cancelJobGroup(group)
    thread.join()
    return not fs.exists(spark, output_path)


def rerun_after_stop(spark: SparkSession, bookings_path: str, hotel_source, output_path: str, **settings) -> DataFrame:
    """The rows readable from ``output_path`` after a stopped run and, if it had not finished, a second one."""
    if stopped_run(spark, bookings_path, hotel_source, output_path, **settings):
        return run_booking_job(spark, bookings_path, hotel_source, output_path, **settings).written
    return files.read_bookings(spark, output_path, settings.get("output_format", files.AVRO))
