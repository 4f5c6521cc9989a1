"""Small inputs built by the tests: bookings and hotel messages in the shapes the jobs receive."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

BOOKING_SCHEMA = "id bigint, srch_ci string, srch_co string, hotel_id bigint"
HOTEL_SCHEMA = ("Id bigint, Name string, Country string, City string, Address string, "
                "Latitude double, Longitude double, GeoHash string")
ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestampType int")


def bookings(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), BOOKING_SCHEMA)


def hotels(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), HOTEL_SCHEMA)


def hotel(hotel_id: int, country: str = "US", city: str = "Town") -> tuple:
    return (hotel_id, f"Hotel {hotel_id}", country, city, f"{hotel_id} Main St", 1.0, 2.0, "abcd")


def messages(spark: SparkSession, values, topic: str = "hotels") -> DataFrame:
    """Envelope rows with the given raw values (bytes, str or None), one partition, offsets 0..n-1."""
    import datetime

    rows = []
    for offset, value in enumerate(values):
        raw = value.encode("utf-8") if isinstance(value, str) else value
        rows.append((None, raw, topic, 0, offset, datetime.datetime(2020, 1, 1), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def hotel_json(hotel_row: tuple) -> str:
    names = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash"]
    return json.dumps(dict(zip(names, hotel_row)))
