"""Idle periods of hotels, from the nights that their stays fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date
from lodgeguard.operators.gaps import CHECK_IN, HOTEL_KEY


def hotel_vacant_periods(bookings: DataFrame, check_out: str = "srch_co") -> DataFrame:
    """Every unbroken run of nights without a stay between a hotel's first and last filled night.

    A stay has a hotel and two dates, the check-out being later; other rows are ignored.  The
    ordering window runs over a hotel's distinct check-in dates, each with its latest check-out,
    so its size is bounded by days, not by bookings.
    """
    stays = (bookings.select(HOTEL_KEY, calendar_date(CHECK_IN).alias("arrival"), calendar_date(check_out).alias("departure"))
             .where(F.col(HOTEL_KEY).isNotNull() & (F.col("departure") > F.col("arrival")))
             .groupBy(HOTEL_KEY, "arrival").agg(F.max("departure").alias("departure")))
    earlier = Window.partitionBy(HOTEL_KEY).orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return (stays.withColumn("vacant_from", F.max("departure").over(earlier))
            .where(F.col("vacant_from") < F.col("arrival"))
            .select(HOTEL_KEY, "vacant_from", F.col("arrival").alias("vacant_until"),
                    F.datediff("arrival", "vacant_from").alias("vacant_nights")))
