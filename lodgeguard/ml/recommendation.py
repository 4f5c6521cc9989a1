"""Recommending hotels to customers from what they and their neighbours booked.

A hotel's score for a customer is the number of bookings it has from the customer's home country,
plus its share of all bookings times a weight.  The weight says how little home matters.  It is
learned: the one is taken under which each booking is likeliest given all others.

No step pairs customers with all hotels.  A customer who booked ``d`` hotels finds ten new ones among
the first ``d + 10`` hotels of the home country and the first ``d + 10`` overall, so the work grows with
the bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.sources.intermediate import stored

USER, HOTEL = "user_id", "hotel_id"
WEIGHTS = [10.0 ** k for k in range(8)]
_EVERYWHERE = "*"


def last_bookings(bookings: DataFrame) -> DataFrame:
    """``id`` of the last booking, by date_time and id, of every customer with at least two."""
    return (bookings.groupBy(USER).agg(F.max(F.struct("date_time", "id")).alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("last.id"))


def _hotel_lists(cells: DataFrame, length: int) -> DataFrame:
    """(place, place_rank, hotel, score): the first hotels of every home country and of all together.

    ``cells`` has the bookings ``n`` of each place and hotel.
    """
    total = cells.agg(F.sum("n")).first()[0] or 1
    hotels = cells.groupBy(HOTEL).agg(F.sum("n").alias("n_hotel")).withColumn("share", (F.col("n_hotel") - 0.5) / total).drop("n_hotel")
    hotels = stored(hotels, "hotel-shares")
    known = stored(cells.join(hotels, HOTEL).join(cells.groupBy("place").agg(F.sum("n").alias("n_place")), "place"), "hotel-cells")

    def likelihood(weight: float) -> F.Column:
        return F.sum(F.col("n") * F.log((F.col("n") - 1 + weight * F.col("share")) / (F.col("n_place") - 1 + weight)))
    found = known.agg(*[likelihood(weight).alias(str(k)) for k, weight in enumerate(WEIGHTS)]).first()
    weight = max(zip(found, WEIGHTS), key=lambda pair: pair[0])[1] if found[0] is not None else WEIGHTS[0]

    scored = (known.select("place", HOTEL, (F.col("n") + weight * F.col("share")).alias("score"))
              .union(hotels.select(F.lit(_EVERYWHERE), HOTEL, weight * F.col("share"))))
    order = Window.partitionBy("place").orderBy(F.col("score").desc(), HOTEL)
    return scored.withColumn("place_rank", F.row_number().over(order)).where(F.col("place_rank") <= length)


def recommended_hotels(history: DataFrame, count: int = 10, home: str = "user_location_country") -> DataFrame:
    """``count`` hotels for every customer in ``history``, likeliest first: user_id, hotel_id, hotel_rank.

    Hotels that the customer has booked are left out, so fewer come back if fewer others exist.
    Ties go to the smaller hotel id.  ``history`` has each booking once, with a known hotel.
    A customer's home is that of the last booking; bookings without one share a home of their own.
    """
    rows = history.select(USER, HOTEL, F.coalesce(F.col(home).cast("string"), F.lit("")).alias("place"), F.struct("date_time", "id").alias("made"))
    booked = stored(rows.groupBy(USER, HOTEL).agg(F.max(F.struct("made", "place")).alias("last")), "booked-hotels")
    users = stored(booked.groupBy(USER).agg(F.max("last")["place"].alias("home"), (F.count(F.lit(1)) + count).cast("int").alias("needed")), "customers")
    cells = stored(rows.groupBy("place", HOTEL).agg(F.count(F.lit(1)).alias("n")), "hotel-counts")
    lists = stored(_hotel_lists(cells, users.agg(F.max("needed")).first()[0] or count), "hotel-lists")

    candidates = (users.withColumn("place", F.explode(F.array("home", F.lit(_EVERYWHERE))))
                  .withColumn("place_rank", F.explode(F.sequence(F.lit(1), "needed")))
                  .join(lists, ["place", "place_rank"]).groupBy(USER, HOTEL).agg(F.max("score").alias("score"))
                  .join(booked, [USER, HOTEL], "left_anti"))
    order = Window.partitionBy(USER).orderBy(F.col("score").desc(), HOTEL)
    return candidates.withColumn("hotel_rank", F.row_number().over(order)).where(F.col("hotel_rank") <= count).select(USER, HOTEL, "hotel_rank")
