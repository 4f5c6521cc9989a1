"""Guests and travel distances over any period, answered from stored daily summaries instead of the bookings.

Distinct guests and medians of several days do not follow from those of each day.  So every day keeps
mergeable sketches of them, whose size does not grow with the bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**12 registers give a standard error of 1.6% for distinct guests.
REGISTERS = 12
# Items kept at each level of the distance sketch; ranks are then off by well under 1%.
DISTANCES = 800
WINDOWS = (7, 30, 365)


def daily_summaries(rows: DataFrame, day: str = "day", user: str = "user_id", distance: str = "orig_destination_distance") -> DataFrame:
    """Per Country and ``day``: booking_count, and sketches of the distinct guests and of the distances."""
    return rows.groupBy("Country", day).agg(F.count(F.lit(1)).alias("booking_count"), F.hll_sketch_agg(user, REGISTERS).alias("guests"),
                                            F.count(distance).alias("n_distances"), F.kll_sketch_agg_double(distance, DISTANCES).alias("distances"))


def guests_by_period(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS, day: str = "day") -> DataFrame:
    """Per Country, month with a check-in and window: bookings, distinct guests and the median distance.

    A window has ``window_days`` days and ends with the last day of the month.
    """
    ends = summaries.select("Country", F.last_day(day).alias("last_day")).distinct()
    # Each day counts in the windows of the month ends from its own on.
    months = F.sequence(F.lit(0), F.lit(max(windows) // 28 + 1))
    spread = (summaries.withColumn("last_day", F.explode(F.transform(months, lambda n: F.last_day(F.add_months(F.trunc(day, "month"), n)))))
              .withColumn("window_days", F.explode(F.lit(list(windows)))).where(F.datediff("last_day", day) < F.col("window_days")))
    merged = spread.groupBy("Country", "last_day", "window_days").agg(
        F.sum("booking_count").alias("booking_count"), F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guest_estimate"),
        F.when(F.sum("n_distances") > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("distances", DISTANCES), F.lit(0.5))).alias("median_distance"))
    asked = ends.withColumn("window_days", F.explode(F.lit(list(windows))))
    same = [asked[c].eqNullSafe(merged[c]) for c in ("Country", "last_day", "window_days")]
    return asked.join(merged, same[0] & same[1] & same[2], "left").select(
        asked["Country"], asked["last_day"], asked["window_days"], F.coalesce("booking_count", F.lit(0)).alias("booking_count"),
        F.coalesce("guest_estimate", F.lit(0)).alias("guest_estimate"), "median_distance")
