"""Streams read a table in full whether it is one file or a folder of part files."""

from __future__ import annotations

import pytest

from lodgeguard.plans import queries as q

STREAMS = [q.booking_validation_stream, q.country_report_stream, q.hotel_topic_stream, q.weather_dump_stream]


@pytest.mark.parametrize("query", STREAMS, ids=lambda f: f.__name__)
def test_folder_and_file_give_the_same_rows(spark, data_root, scratch, query):
    for name in ("bookings", "hotel_messages", "weather_messages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/folders/{name}.parquet")
    expected = query(spark, f"{data_root}/sf0.001")
    assert expected.count() > 0
    assert query(spark, f"{scratch}/folders").exceptAll(expected).count() == 0
    assert query(spark, f"{scratch}/folders").count() == expected.count()


def test_a_target_that_appears_meanwhile_is_left_alone(spark, scratch):
    from lodgeguard.sources import fs
    spark.range(3).write.parquet(f"{scratch}/staged")
    spark.range(5).write.parquet(f"{scratch}/target")
    assert fs.rename(spark, f"{scratch}/staged", f"{scratch}/target") is False
    assert spark.read.parquet(f"{scratch}/target").count() == 5
    assert fs.rename(spark, f"{scratch}/staged", f"{scratch}/free") is True
    assert spark.read.parquet(f"{scratch}/free").count() == 3


def test_field_names_are_taken_literally(spark):
    from lodgeguard.operators.hotels import json_payload_table
    messages = spark.createDataFrame([(bytearray(b'{"Id": 1, "a.b": 2, "e[0": "x", "it\'s": true}'),)], "value binary")
    assert json_payload_table(messages).first().asDict() == {"Id": 1, "a.b": 2, "e[0": "x", "it's": True}
