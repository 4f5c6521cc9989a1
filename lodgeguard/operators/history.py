"""Hotel history: one row per version of a hotel's record, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.text import element_field, element_id
from lodgeguard.functions.times import text_seconds
from lodgeguard.operators.gaps import HOTEL_KEY
from lodgeguard.operators.hotels import HOTEL_FIELDS, payload_objects

FIELDS = [name for name, _ in HOTEL_FIELDS]
# Messages apply in the order in which they were sent; these settle equal times.
SENT = ["timestamp", "partition", "offset", "place"]


def sent_hotels(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every hotel row of the topic with the position at which it was sent (columns ``SENT``)."""
    return (payload_objects(messages, value, keep=("timestamp", "partition", "offset"))
            .select(element_id("element").alias("Id"), *[element_field("element", name, kind).alias(name) for name, kind in HOTEL_FIELDS], *SENT)
            .where("Id is not null"))


def _changes(sent: DataFrame, *within: str | F.Column) -> DataFrame:
    """``sent`` without rows that repeat the one before them among those equal in ``within``."""
    order = Window.partitionBy(*within).orderBy(*SENT)
    record = F.struct(*FIELDS)
    same = F.lag(record).over(order).eqNullSafe(record)
    return sent.withColumn("__same", same).where(~F.col("__same")).drop("__same")


def hotel_versions(sent: DataFrame) -> DataFrame:
    """The history of every hotel: Id, version (from 1), the hotel fields, valid_from and valid_to.

    A row that equals the one before it adds nothing; any other begins a version, also when earlier
    values return.  ``valid_to`` is null for the last version.  Repeats are first dropped within each
    day, so that a hotel which is sent very often is not sorted by one task.
    """
    order = Window.partitionBy("Id").orderBy(*SENT)
    changes = _changes(_changes(sent, "Id", F.to_date("timestamp")), "Id")
    return changes.select("Id", F.row_number().over(order).alias("version"), *FIELDS, F.col("timestamp").alias("valid_from"),
                          F.lead("timestamp").over(order).alias("valid_to"))


def hotel_at_booking_time(bookings: DataFrame, versions: DataFrame, hotel_key: str = HOTEL_KEY, booked: str = "date_time") -> DataFrame:
    """Every booking row with the version of its hotel that was valid when it was made; null fields if there was none.

    ``booked`` is text ``yyyy-MM-dd HH:mm:ss`` in UTC; other text is no time.  Versions are laid out over
    the months in which they were valid, and bookings meet them by hotel and month: a busy hotel is spread
    over its months, and a booking is compared only with the versions of its own month.
    """
    def month(seconds: str) -> F.Column:
        return F.floor(F.col(seconds) / (30 * 86_400)).cast("int")
    rows = bookings.select("*", text_seconds(booked).alias("__at")).withColumn("__month", month("__at"))
    span = rows.agg(F.min("__month"), F.max("__month")).first()
    first, last = (0, 0) if span[0] is None else span
    micros = 1_000_000
    periods = (versions.select(F.col("Id").alias("__hotel"), "version", "valid_from", "Name", "Country", "City", "Address",
                               F.unix_micros("valid_from").alias("__from"), F.unix_micros("valid_to").alias("__to"))
               .withColumn("__begin", F.floor(F.col("__from") / micros)).withColumn("__end", F.floor(F.col("__to") / micros)))
    begin, end = F.greatest(month("__begin"), F.lit(first)), F.least(F.coalesce(month("__end"), F.lit(last)), F.lit(last))
    periods = periods.withColumn("__months", F.when(begin <= end, F.sequence(begin, end))).withColumn("__valid_month", F.explode("__months"))
    valid = ((F.col(hotel_key) == F.col("__hotel")) & (F.col("__month") == F.col("__valid_month")) & (F.col("__from") <= F.col("__at") * micros)
             & (F.col("__to").isNull() | (F.col("__at") * micros < F.col("__to"))))
    return rows.join(periods, valid, "left").select("id", hotel_key, booked, "version", "valid_from", "Name", "Country", "City", "Address")
