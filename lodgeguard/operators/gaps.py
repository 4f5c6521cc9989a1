"""Days between consecutive check-ins at the same hotel.

Each hotel's bookings are ordered by check-in *as supplied* (text order for a
text column), null check-ins first, then by booking id.  A booking's previous
check-in is the check-in of the row before it, and its idle days are the
calendar days from that check-in to its own, null unless both are dates.

Skew: one hotel may hold a large share of all bookings, so no step here sorts
all of one hotel's bookings in one task.  Only the first booking of each
distinct (hotel, check-in) value can see a different check-in before it; every
later booking of the same value sees that same value.  So the ordering work is
done on *check-in steps* -- one row per distinct (hotel, check-in), built with
a map-side-combined aggregate -- whose size per hotel is bounded by the number
of distinct check-in values, not by bookings.  Per-booking results are then
assembled with a window keyed by (hotel, check-in, booking id), which groups
only the copies of one booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date, idle_days

HOTEL_KEY = "hotel_id"
CHECK_IN = "srch_ci"
BOOKING_ID = "id"


def check_in_counts(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                    booking_id: str = BOOKING_ID) -> DataFrame:
    """One row per distinct (hotel, check-in): ``first_id`` (smallest booking id) and ``bookings`` (rows).

    A map-side-combined aggregate: a hotel holding many bookings is reduced to
    one row per distinct check-in before anything is shuffled.
    """
    return (bookings
            .groupBy(hotel_key, check_in)
            .agg(F.min(booking_id).alias("first_id"), F.count(F.lit(1)).alias("bookings")))


def steps_from_counts(counts: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN) -> DataFrame:
    """Adds ``previous_check_in`` (the previous distinct check-in of the hotel) and ``idle_days``."""
    order = Window.partitionBy(hotel_key).orderBy(F.col(check_in).asc_nulls_first())
    return (counts
            .withColumn("previous_check_in", F.lag(check_in).over(order))
            .withColumn("idle_days", idle_days(check_in, "previous_check_in")))


def check_in_steps(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                   booking_id: str = BOOKING_ID) -> DataFrame:
    """One row per distinct (hotel, check-in) with the previous distinct check-in and the gap.

    Columns: ``hotel_key``, ``check_in``, ``first_id`` (smallest booking id with
    that check-in), ``bookings`` (rows with that check-in, copies counted),
    ``previous_check_in`` and ``idle_days``.  A null hotel forms its own group.
    """
    return steps_from_counts(check_in_counts(bookings, hotel_key, check_in, booking_id), hotel_key, check_in)


def gap_counts(steps: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN) -> DataFrame:
    """Non-null idle days per hotel with how many booking rows carry each: (hotel, idle_days, rows).

    The first booking of a check-in value carries the step's gap; each further
    booking of that value follows a booking with the same check-in and so
    carries a gap of 0 when the check-in is a date.
    """
    step_gaps = (steps.where(F.col("idle_days").isNotNull())
                 .select(hotel_key, "idle_days", F.lit(1).cast("bigint").alias("rows")))
    tie_gaps = (steps.where((F.col("bookings") > 1) & calendar_date(check_in).isNotNull())
                .select(hotel_key, F.lit(0).alias("idle_days"), (F.col("bookings") - 1).alias("rows")))
    return step_gaps.unionByName(tie_gaps)


def in_band(idle_days: str | Column, min_gap: int, max_gap: int) -> Column:
    """True when ``min_gap <= idle_days < max_gap``; false for a null gap."""
    c = F.col(idle_days) if isinstance(idle_days, str) else idle_days
    return F.coalesce((c >= F.lit(min_gap)) & (c < F.lit(max_gap)), F.lit(False))


def with_check_in_gaps(bookings: DataFrame, steps: DataFrame | None = None, hotel_key: str = HOTEL_KEY,
                       check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Every booking row with ``previous_check_in`` and ``idle_days`` appended.

    The check-in steps are merged back onto the bookings through one window
    partitioned by (hotel, check-in, booking id): each step row lands in the
    group of its first booking, ordered before it, so that booking takes the
    step's previous check-in and every other booking takes its own check-in.
    Groups hold only the copies of one booking, so hot hotels do not concentrate
    in one task, and the bookings are shuffled once.
    """
    steps = steps if steps is not None else check_in_steps(bookings, hotel_key, check_in, booking_id)
    columns = bookings.columns
    is_step, step_prev = "__step", "__step_previous"
    step_rows = steps.select(hotel_key, check_in, F.col("first_id").alias(booking_id),
                             F.col("previous_check_in").alias(step_prev), F.lit(True).alias(is_step))
    rows = bookings.withColumn(is_step, F.lit(False))
    merged = rows.unionByName(step_rows, allowMissingColumns=True)
    group = Window.partitionBy(hotel_key, check_in, booking_id).orderBy(F.col(is_step).desc())
    led_by_step = F.first(is_step).over(group)
    previous = (F.when(led_by_step & (F.row_number().over(group) == 2), F.first(step_prev).over(group))
                .otherwise(F.col(check_in)))
    return (merged
            .withColumn("previous_check_in", previous)
            .where(~F.col(is_step))
            .select(*columns, "previous_check_in")
            .withColumn("idle_days", idle_days(check_in, "previous_check_in")))


def previous_check_in(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                      booking_id: str = BOOKING_ID) -> DataFrame:
    """Every booking row with the check-in of the row before it at the same hotel (null on the first)."""
    return with_check_in_gaps(bookings, None, hotel_key, check_in, booking_id).drop("idle_days")


def with_check_in_gaps_plain(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                             booking_id: str = BOOKING_ID) -> DataFrame:
    """The same result as ``with_check_in_gaps`` from a single window over each hotel's bookings.

    This is the direct definition.  It sorts all bookings of a hotel in one
    task, so it is kept for checking the skew-safe plan on small inputs.
    """
    order = Window.partitionBy(hotel_key).orderBy(F.col(check_in).asc_nulls_first(), F.col(booking_id))
    return (bookings
            .withColumn("previous_check_in", F.lag(check_in).over(order))
            .withColumn("idle_days", idle_days(check_in, "previous_check_in")))


def with_date_ordered_gaps(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                           booking_id: str = BOOKING_ID) -> DataFrame:
    """Check-in steps ordered by calendar date instead of text.

    Rows whose check-in is not a date (null included) come first, then dates in
    calendar order, then text, then id.  Gaps are taken between consecutive
    *dates*, so they are never negative and an unpadded date cannot create a
    false gap.  Returns steps keyed by (hotel, check-in) with ``idle_days``.
    """
    steps = (bookings
             .groupBy(hotel_key, check_in)
             .agg(F.count(F.lit(1)).alias("bookings"))
             .withColumn("__date", calendar_date(check_in)))
    order = Window.partitionBy(hotel_key).orderBy(F.col("__date").asc_nulls_first(),
                                                  F.col(check_in).asc_nulls_first())
    return (steps
            .withColumn("idle_days", F.datediff(F.col("__date"), F.lag("__date").over(order)))
            .drop("__date"))
