"""Streams resume after a stop without loss or duplicates, and later bookings retract earlier ones."""

from __future__ import annotations

from collections import Counter

from lodgeguard.operators import hotels as hotel_ops
from lodgeguard.operators import reports, validation
from lodgeguard.streaming import booking_stream
from lodgeguard.streaming.booking_stream import BookingStream
from lodgeguard.streaming.topic_streams import read_weather_dump, start_hotel_table_feed, start_weather_dump
from tests import builders as b

BATCHES = [
    [(1, "2021-03-01", None, 1), (2, "2021-04-15", None, 1), (3, "2021-03-01", None, 2), (4, None, None, None)],
    [(5, "2021-03-01", None, 3), (6, "2021-03-01", None, 3), (7, "2021-05-20", None, 2)],
    # Booking 8 opens a 10-day gap at hotel 1: its earlier bookings must disappear.
    [(8, "2021-03-11", None, 1), (3, "2021-03-01", None, 2), (9, "2021-3-1", None, 4)],
]


def write_batch(spark, folder, index, rows):
    b.bookings(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/part-{index}")


def stream_of(spark, folder):
    return (spark.readStream.schema(b.BOOKING_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_booking_stream_restarts_and_retracts(spark, scratch):
    hotels = b.hotels(spark, [b.hotel(1), b.hotel(2, "DE", "Berlin"), b.hotel(3), b.hotel(3)])
    inbox = f"{scratch}/inbox"
    job = BookingStream(spark, f"{scratch}/work")
    write_batch(spark, inbox, 0, BATCHES[0])
    job.run_available(stream_of(spark, inbox))
    schema = b.bookings(spark, []).schema
    assert sorted(r["id"] for r in job.valid_bookings(hotels, schema).collect()) == [1, 2, 3, 4]
    # Stop, more files arrive, restart from the same checkpoint: twice.
    for index in (1, 2):
        write_batch(spark, inbox, index, BATCHES[index])
        job.run_available(stream_of(spark, inbox))
    everything = b.bookings(spark, [row for batch in BATCHES for row in batch])
    expected = Counter(tuple(r) for r in validation.valid_bookings(everything, hotels).collect())
    assert Counter(tuple(r) for r in job.valid_bookings(hotels, schema).collect()) == expected
    assert 1 not in {r["hotel_id"] for r in job.valid_bookings(hotels, schema).collect()}
    city = Counter(tuple(r) for r in job.bookings_by_city(hotels).collect())
    assert city == Counter(tuple(r) for r in reports.bookings_by_city(everything, hotels).collect())
    # Rerunning with nothing new changes nothing.
    job.run_available(stream_of(spark, inbox))
    assert Counter(tuple(r) for r in job.valid_bookings(hotels, schema).collect()) == expected


def test_counts_merge_and_reads_show_one_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(booking_stream, "MERGE_EVERY", 2)
    inbox, job = f"{scratch}/inbox", BookingStream(spark, f"{scratch}/work", keep_bookings=False)
    assert job.last_batch() == -1 and job.current_counts().count() == 0
    for index, rows in enumerate(BATCHES):
        write_batch(spark, inbox, index, rows)
        job.run_available(stream_of(spark, inbox))
        # A batch that runs again after a failure is not counted twice.
        job._add(b.bookings(spark, rows), index)
        for until in range(index + 1):
            seen = Counter((r[3], r[1]) for batch in BATCHES[:until + 1] for r in batch)
            assert {(r[0], r[1]): r[3] for r in job.current_counts(until).collect()} == seen
    assert job._last("merged") == 1 and job.last_batch() == 2


def test_topic_streams_resume_exactly_once(spark, scratch):
    values = [b.hotel_json(b.hotel(i)) for i in range(6)] + ["junk", None]
    source = f"{scratch}/topic"
    b.messages(spark, values[:4]).write.parquet(f"{source}/a")
    feed = lambda: start_hotel_table_feed(spark, f"{source}/*", f"{scratch}/hotels", f"{scratch}/cp-h")
    dump = lambda: start_weather_dump(spark, f"{source}/*", f"{scratch}/dump", f"{scratch}/cp-w", topic="hotels")
    feed().awaitTermination()
    dump().awaitTermination()
    later = b.messages(spark, values[4:])
    later.withColumn("offset", later["offset"] + 4).write.parquet(f"{source}/b")
    feed().awaitTermination()
    dump().awaitTermination()
    feed().awaitTermination()
    table = spark.read.parquet(f"{scratch}/hotels")
    assert sorted(r["Id"] for r in table.collect()) == list(range(6))
    assert table.columns == hotel_ops.HOTEL_COLUMNS + ["partition", "offset"]
    dumped = Counter(r["value"] for r in read_weather_dump(spark, f"{scratch}/dump").collect())
    assert dumped == Counter([v if v is not None else "null" for v in values])
