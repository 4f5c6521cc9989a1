"""Partitioned Avro output: round trip, null years, existing targets, empty results, reruns."""

from __future__ import annotations

import os

import pytest

from lodgeguard.plans import queries
from lodgeguard.plans.restart import rerun_after_stop, stopped_run
from lodgeguard.sources import files
from tests import builders as b

SCHEMA = "id bigint, srch_ci string, srch_co string, hotel_id bigint, check_in_year int"


def test_round_trip_with_null_year(spark, scratch):
    df = spark.createDataFrame([(1, "2020-01-02", None, 5, 2020), (2, None, None, 5, None)], SCHEMA)
    target = f"{scratch}/out"
    files.publish_atomically(df, target)
    back = files.avro_scan(spark, target, df.schema)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    assert files.fs.exists(spark, f"{target}/check_in_year=__HIVE_DEFAULT_PARTITION__")


def test_existing_output_is_refused(spark, scratch):
    df = spark.createDataFrame([(1, "2020-01-02", None, 5, 2020)], SCHEMA)
    target = f"{scratch}/out"
    files.publish_atomically(df, target)
    with pytest.raises(files.OutputExistsError):
        files.publish_atomically(df, target)


def test_empty_and_all_null_results_read_back_with_a_schema(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    files.publish_atomically(empty, f"{scratch}/empty")
    assert files.avro_scan(spark, f"{scratch}/empty", empty.schema).count() == 0
    nulls = spark.createDataFrame([(1, None, None, 5, None)], SCHEMA)
    files.publish_atomically(nulls, f"{scratch}/nulls")
    back = files.avro_scan(spark, f"{scratch}/nulls", nulls.schema).collect()
    assert [tuple(r) for r in back] == [(1, None, None, 5, None)]


def test_rerun_after_an_interrupted_write(spark, scratch):
    df = spark.createDataFrame([(1, "2020-01-02", None, 5, 2020), (2, "2021-01-02", None, 6, 2021)], SCHEMA)
    target = f"{scratch}/out"
    # What a run killed mid-write leaves: a staging folder with part of the rows and no success marker.
    leftover = f"{scratch}/out.staging-killedrun"
    df.where("check_in_year = 2020").write.partitionBy("check_in_year").format(files.AVRO).save(leftover)
    files.fs.remove_own(spark, f"{leftover}/_SUCCESS")
    assert not files.fs.exists(spark, target)
    assert files.stale_staging_folders(spark, target) == [leftover]
    files.publish_atomically(df, target)
    assert sorted(files.avro_scan(spark, target, df.schema).collect()) == sorted(df.collect())


def test_failed_write_leaves_no_output(spark, scratch):
    df = spark.createDataFrame([(1, "2020-01-02", None, 5, 2020)], SCHEMA)
    failing = df.selectExpr("id", "srch_ci", "srch_co", "hotel_id",
                            "CAST(raise_error('stop') AS INT) AS check_in_year")
    target = f"{scratch}/out"
    with pytest.raises(Exception):
        files.publish_atomically(failing, target)
    assert not files.fs.exists(spark, target)
    assert files.stale_staging_folders(spark, target) == []


def test_booking_job_end_to_end(spark, scratch):
    from lodgeguard.plans.booking_job import run_booking_job

    books = b.bookings(spark, [(1, "2021-03-01", None, 1), (2, "2021-03-06", None, 1),
                               (3, "2021-03-01", None, 2), (4, None, None, 3), (5, "2020-01-01", None, None)])
    books.write.format(files.AVRO).save(f"{scratch}/bookings")
    b.messages(spark, [b.hotel_json(b.hotel(1)), b.hotel_json(b.hotel(2, "DE", "Berlin")), "junk"]) \
        .write.parquet(f"{scratch}/hotels")
    result = run_booking_job(spark, f"{scratch}/bookings", f"{scratch}/hotels", f"{scratch}/out")
    assert sorted(r["id"] for r in result.written.collect()) == [3, 4, 5]
    assert {(r["Country"], r["booking_count"]) for r in result.by_country.collect()} == {("DE", 1)}
    assert result.city_groups.collect()[0]["city_groups"] == 1
    assert {(r["hotel_id"], r["idle_days"]) for r in result.violations.collect()} == {(1, 5)}
    with pytest.raises(files.OutputExistsError):
        run_booking_job(spark, f"{scratch}/bookings", f"{scratch}/hotels", f"{scratch}/out")


def test_topic_dump_writes_every_value(spark, scratch):
    from lodgeguard.plans.topic_dump import run_topic_dump

    b.messages(spark, ['{"a":1}', None, "", "two\nlines"], topic="weather").write.parquet(f"{scratch}/weather")
    exported = run_topic_dump(spark, f"{scratch}/weather", f"{scratch}/dump")
    assert sorted(r["value"] for r in exported.collect()) == ["", "null", "two\nlines", '{"a":1}']
    assert spark.read.text(f"{scratch}/dump").count() == 4


def test_stopped_run_is_found_and_run_again(spark, data_root, scratch):
    tables, target = f"{data_root}/sf0.01", f"{scratch}/out"
    settings = {"bookings_format": "parquet"}
    stopped = stopped_run(spark, f"{tables}/bookings.parquet", f"{tables}/hotel_messages.parquet", target, **settings)
    assert stopped == (not os.path.exists(target))
    os.makedirs(f"{target}.staging-0abc")  # as a run that was killed leaves it
    assert files.stale_staging_folders(spark, target) == [f"{target}.staging-0abc"]
    again = rerun_after_stop(spark, f"{tables}/bookings.parquet", f"{tables}/hotel_messages.parquet", f"{scratch}/again", **settings)
    assert again.count() == queries.valid_bookings(spark, tables).count()
