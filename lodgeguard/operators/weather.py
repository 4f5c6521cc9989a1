"""Weather-topic operators: decoding, payload parsing, bookkeeping and export.

Weather messages are daily readings keyed by a four-character geohash.  The
dump job exports every value as text; the other operators decode the JSON
readings into rows and summarise the snapshot per topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date
from lodgeguard.functions.text import element_field, utf8_text
from lodgeguard.operators.gaps import CHECK_IN
from lodgeguard.operators.hotels import payload_objects
from lodgeguard.operators.places import nearest_places
from lodgeguard.sources.intermediate import stored

# Format of the files that topic dumps write: one JSON object with the field ``value`` per line.
DUMP_FORMAT = "json"

# Fields of a weather reading with the types they are read as.
WEATHER_FIELDS = [
    ("lng", "double"),
    ("lat", "double"),
    ("avg_tmpr_f", "double"),
    ("avg_tmpr_c", "double"),
    ("wthr_date", "string"),
    ("year", "bigint"),
    ("month", "bigint"),
    ("day", "bigint"),
    ("note", "string"),
]


def weather_payload_table(messages: DataFrame, value: str = "value") -> DataFrame:
    """One row per JSON object in each weather value, with the source partition and offset.

    Values that are null, empty, not valid UTF-8 or not JSON give no row;
    producer retries give repeated rows.
    """
    objects = payload_objects(messages, value, keep=("partition", "offset"))
    return objects.select("partition", "offset",
                          *[element_field("element", name, dtype).alias(name) for name, dtype in WEATHER_FIELDS])


def weather_topic_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset range, time range and tombstones."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstone_count"))


def export_values(messages: DataFrame, value: str = "value") -> DataFrame:
    """Each message value as one text row ``value``; a null value prints as the text ``null``."""
    return messages.select(F.coalesce(utf8_text(value), F.lit("null")).alias("value"))


def payload_export(messages: DataFrame, path: str, value: str = "value") -> DataFrame:
    """Write every message value to a folder of JSON Lines text, in no particular order.

    Returns the rows read back from the folder.  Each line holds one value, so
    values keep their line breaks.
    """
    export_values(messages, value).write.mode("errorifexists").format(DUMP_FORMAT).save(path)
    return read_weather_dump(messages.sparkSession, path)


def read_weather_dump(spark: SparkSession, path: str) -> DataFrame:
    """The values of a weather dump folder."""
    return spark.read.schema("value string").format(DUMP_FORMAT).load(path)


def temperature_readings(messages: DataFrame) -> DataFrame:
    """Distinct temperature readings: lat, lng, weather_date and avg_tmpr_c, all known.

    Producer retries, which send a reading again, count once.
    """
    read = weather_payload_table(messages).select("lat", "lng", calendar_date("wthr_date").alias("weather_date"), "avg_tmpr_c")
    return read.dropna().distinct()


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Per place and day: number of readings, and their mean, least and greatest temperature."""
    celsius = F.col("avg_tmpr_c")
    return (readings.select("lat", "lng", "weather_date", "avg_tmpr_c").distinct().groupBy("lat", "lng", "weather_date")
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg(celsius).alias("mean_tmpr_c"), F.min(celsius).alias("min_tmpr_c"), F.max(celsius).alias("max_tmpr_c")))


def with_weather(stays: DataFrame, readings: DataFrame, max_km: float = 500, check_in: str = CHECK_IN) -> DataFrame:
    """``stays`` with the weather of the nearest place on their check-in day: distance_km and avg_tmpr_c.

    ``stays`` has Latitude, Longitude and ``check_in``.  The temperature is the mean of the place's readings of
    that day.  Both are null without a place within ``max_km``, a date or coordinates.  Hotels have few
    places and days against their bookings, so the search runs over distinct places and days.
    """
    dated = stays.withColumn("__day", calendar_date(check_in))
    daily = stored(daily_temperatures(readings).select("weather_date", "lat", "lng", "mean_tmpr_c"), "daily")
    days = F.broadcast(daily.select("weather_date").distinct())
    asked = (dated.select(F.col("__day").alias("weather_date"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lng")).dropna()
             .join(days, "weather_date", "left_semi").distinct())
    near = nearest_places(stored(asked, "hotel_days"), daily, "weather_date", max_km)
    near = near.select(F.col("weather_date").alias("__day"), F.col("lat").alias("Latitude"), F.col("lng").alias("Longitude"),
                       "distance_km", F.col("place.mean_tmpr_c").alias("avg_tmpr_c"))
    return dated.join(near, ["__day", "Latitude", "Longitude"], "left").select(*stays.columns, "distance_km", "avg_tmpr_c")
