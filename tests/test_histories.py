"""Hotel versions, their updates and the record valid at booking time, against plain Python versions."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from lodgeguard.operators.history import FIELDS, hotel_at_booking_time, hotel_versions, sent_hotels
from lodgeguard.operators.hotels import payload_schema
from lodgeguard.plans import queries
from lodgeguard.plans.hotel_history import HotelHistory
from tests import builders as b

START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def topic(seed: int, n: int = 300) -> list[tuple]:
    """Made-up hotel messages: repeats, returning values, late and equal times, tombstones and junk."""
    rng, rows = random.Random(seed), []
    for offset in range(n):
        hotel = {"Id": rng.choice([1, 1, 1, 2, 3, "4"]), "Name": rng.choice("ABC"), "City": rng.choice(["X", None]), "Latitude": rng.choice([1, 1.0, 2.5])}
        value = rng.choice([json.dumps(hotel)] * 8 + [json.dumps(hotel) + "," + json.dumps({**hotel, "Name": "D"}), None, "", "{", "[1]"])
        rows.append((None, None if value is None else value.encode(), "hotels", offset % 2, offset, START + timedelta(hours=rng.randrange(0, 2000, 7)), 0))
    return rows


def plain_versions(rows: list[tuple]) -> list[tuple]:
    sent = []
    for _, value, _, partition, offset, time, _ in rows:
        try:
            found = json.loads(f"[{value.decode()}]") if value is not None else []
        except ValueError:
            continue
        sent += [(int(h["Id"]), time.replace(tzinfo=None), partition, offset, place, tuple(h.get(f) for f in FIELDS))
                 for place, h in enumerate(found) if isinstance(h, dict) and h.get("Id") is not None]
    out, last = [], {}
    for hotel, time, *_, record in sorted(sent, key=lambda r: r[:5]):
        if hotel not in last or last[hotel][3] != record:
            if hotel in last:
                last[hotel][5] = time
            last[hotel] = [hotel, last[hotel][1] + 1 if hotel in last else 1, None, record, time, None]
            out.append(last[hotel])
    return sorted((h, version, *record, start, end) for h, version, _, record, start, end in out)


def found_versions(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_versions_equal_a_plain_version(spark):
    rows = topic(1)
    assert found_versions(hotel_versions(sent_hotels(spark.createDataFrame(rows, b.ENVELOPE_SCHEMA).repartition(3)))) == plain_versions(rows)


def test_late_messages_give_the_same_history_as_a_full_rebuild(spark, scratch):
    rows = topic(2)
    job = HotelHistory(spark, f"{scratch}/history", buckets=3)
    for part in (rows[:150], rows[150:280], rows[150:280], rows[280:], []):  # one batch runs twice, one is empty
        job.add(spark.createDataFrame(part, b.ENVELOPE_SCHEMA))
    assert found_versions(job.read()) == plain_versions(rows)


def test_hotels_without_new_messages_are_not_written_again(spark, scratch):
    job = HotelHistory(spark, f"{scratch}/history", buckets=8)
    job.add(b.messages(spark, [b.hotel_json(b.hotel(i)) for i in range(40)]))
    before = job.table.current()
    job.add(b.messages(spark, [b.hotel_json(b.hotel(5, city="Elsewhere"))]))
    assert sum(entry != before[folder] for folder, entry in job.table.current().items()) == 1


def test_stored_job_equals_its_versions(spark, data_root):
    folder = f"{data_root}/odd"
    whole = hotel_versions(sent_hotels(queries.load_all_hotel_messages(spark, folder)))
    assert sorted(map(str, queries.hotel_history_job(spark, folder).collect())) == sorted(map(str, whole.collect()))


def test_booking_meets_the_version_of_its_time(spark):
    rows, rng = topic(3), random.Random(3)
    times = [(START + timedelta(seconds=rng.randrange(-10**6, 10**7))).strftime("%Y-%m-%d %H:%M:%S") for _ in range(300)]
    times += ["2020-02-30 00:00:00", "2020-02-01", "", "2020-02-01 24:00:00", None, "2020-02-01 10:00:00"]
    booked = [(i, rng.choice([1, 1, 1, 2, 4, 77, None]), time) for i, time in enumerate(times)]
    booked += booked[:5]
    versions = plain_versions(rows)

    def expected(hotel, time):
        try:
            at = datetime.strptime(time or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None, None
        valid = [v for v in versions if v[0] == hotel and v[-2] <= at and (v[-1] is None or at < v[-1])]
        return (valid[0][1], valid[0][2]) if valid else (None, None)
    found = hotel_at_booking_time(spark.createDataFrame(booked, "id long, hotel_id long, date_time string"),
                                  hotel_versions(sent_hotels(spark.createDataFrame(rows, b.ENVELOPE_SCHEMA))))
    assert sorted(((r["id"], r["version"], r["Name"]) for r in found.collect()), key=str) == sorted(((i, *expected(h, t)) for i, h, t in booked), key=str)


@pytest.mark.parametrize("values,kind", [(["true", "false"], "boolean"), (["1", "-2", "null"], "bigint"), (["1", "2.5"], "double"), (["1.0"], "double"),
                                         (["1e3"], "double"), (["1", '"1"'], "string"), (["true", "1"], "string"), (["null"], "string")])
def test_field_types(spark, values, kind):
    found = payload_schema(b.messages(spark, [f'{{"a.b[0": {value}}}' for value in values])).collect()
    assert [tuple(r) for r in found] == [("a.b[0", kind, len(values), values.count("null"))]


def test_payload_schema_equals_a_plain_version(spark, data_root):
    folder, fields = f"{data_root}/odd", {}
    for row in queries.load_all_hotel_messages(spark, folder).select("value").collect():
        try:
            found = json.loads(f"[{bytes(row[0]).decode()}]") if row[0] is not None else []
        except ValueError:
            continue
        for payload in found:
            for name, value in payload.items() if isinstance(payload, dict) else ():
                fields.setdefault(name, []).append(int(value) if name == "Id" and isinstance(value, str) and value.isdigit() else value)

    def kind(values):
        kinds = {type(v) for v in values if v is not None}
        return {frozenset({bool}): "boolean", frozenset({int}): "bigint", frozenset({float}): "double", frozenset({int, float}): "double"}.get(frozenset(kinds), "string")
    expected = {(name, kind(values), len(values), values.count(None)) for name, values in fields.items()}
    assert {tuple(r) for r in queries.hotel_payload_schema(spark, folder).collect()} == expected
