"""How full hotels are, and how guests travel, from the nights that stays fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date
from lodgeguard.operators.gaps import BOOKING_ID, CHECK_IN, HOTEL_KEY


def stays(bookings: DataFrame, *columns: str, check_out: str = "srch_co") -> DataFrame:
    """Bookings with a hotel and two dates, the check-out being later, each id once: arrival, departure and ``columns``."""
    read = bookings.select(BOOKING_ID, HOTEL_KEY, calendar_date(CHECK_IN).alias("arrival"), calendar_date(check_out).alias("departure"), *columns)
    return read.where(F.col(HOTEL_KEY).isNotNull() & (F.col("departure") > F.col("arrival"))).dropDuplicates([BOOKING_ID])


def hotel_peak_occupancy(bookings: DataFrame, rooms: str = "srch_rm_cnt") -> DataFrame:
    """Per hotel: the most rooms taken in one night, the first such night and the number of such nights.

    Arrivals add rooms and departures free them.  Both are summed per hotel and day first, so the running
    sum of a hotel covers its days and not its bookings.  A missing room count, or one below 1, counts as 1.
    """
    taken = F.greatest(F.coalesce(F.col(rooms), F.lit(1)), F.lit(1)).cast("bigint")
    moves = F.array(F.struct(F.col("arrival").alias("day"), taken.alias("rooms")), F.struct(F.col("departure").alias("day"), (-taken).alias("rooms")))
    daily = stays(bookings, rooms).select(HOTEL_KEY, F.inline(moves)).groupBy(HOTEL_KEY, "day").agg(F.sum("rooms").alias("rooms"))
    order = Window.partitionBy(HOTEL_KEY).orderBy("day")
    # Days without arrivals or departures keep the level of the day before.
    levels = (daily.select(HOTEL_KEY, "day", F.sum("rooms").over(order).alias("level"), F.datediff(F.lead("day").over(order), "day").cast("bigint").alias("nights"))
              .where("nights is not null").groupBy(HOTEL_KEY, "level").agg(F.min("day").alias("first"), F.sum("nights").alias("nights")))
    return (levels.groupBy(HOTEL_KEY).agg(F.max(F.struct("level", "first", "nights")).alias("peak"))
            .select(HOTEL_KEY, F.col("peak.level").alias("peak_rooms"), F.col("peak.first").alias("peak_from"), F.col("peak.nights").alias("peak_nights")))


def guest_trips(bookings: DataFrame, user: str = "user_id") -> DataFrame:
    """Each customer's stays joined into trips: stays that overlap, or begin on the day another ends.

    ``double_nights`` are the nights filled by two or more stays of the trip.  Stays are first counted
    per day on which they begin or end, so the ordering window covers a customer's days.
    """
    taken = stays(bookings, user)
    moves = F.array(F.struct(F.col("arrival").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                    F.struct(F.col("departure").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))
    daily = taken.select(user, F.inline(moves)).groupBy(user, "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    order = Window.partitionBy(user).orderBy("day")
    level = F.sum(F.col("begun") - F.col("ended")).over(order)
    # A trip begins on a day before which no stay is open, unless one ends on that very day.
    begins = (level - F.col("begun") + F.col("ended") == 0)
    days = (daily.select("*", level.alias("level"), F.datediff(F.lead("day").over(order), "day").alias("nights"), begins.alias("begins"))
            .withColumn("trip_from", F.max(F.when(F.col("begins"), F.col("day"))).over(order)))
    trips = days.groupBy(user, "trip_from").agg(F.max("day").alias("trip_until"), F.sum("begun").alias("stay_count"),
                                                F.sum(F.when(F.col("level") >= 2, F.col("nights")).otherwise(0)).alias("double_nights"))
    # Arrival days name the trip of a stay, which gives the hotels of each trip.
    hotels = (taken.select(user, F.col("arrival").alias("day"), HOTEL_KEY).distinct().join(days.select(user, "day", "trip_from"), [user, "day"])
              .groupBy(user, "trip_from").agg(F.count_distinct(HOTEL_KEY).alias("hotel_count")))
    return trips.join(hotels, [user, "trip_from"]).select(user, "trip_from", "trip_until", "stay_count", "hotel_count", "double_nights")
