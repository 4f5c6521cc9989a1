"""Decoding topic messages: hotel payloads, rejects, weather values."""

from __future__ import annotations

from collections import Counter

from lodgeguard.operators import hotels as hotel_ops
from lodgeguard.operators import weather
from lodgeguard.sources.topics import decode_messages
from tests import builders as b


def ids(df):
    return sorted(r["Id"] for r in df.collect())


def test_message_cases(spark):
    cases = {
        '{"Id":1}': [1],
        '{"Id":1},{"Id":2}': [1, 2],
        '{\n  "Id": 3,\n  "Name": "x"\n}': [3],
        "": [],
        None: [],
        '[{"Id":1}]': [],
        "junk": [],
        "null": [],
        '{"Id":"25"}': [25],
        '{"Name":"n/a"}': [],
        '{"Id":': [],
        "{'Id':6}": [],
        '﻿{"Id":7}': [],
        '{"Id":1.5}': [],
    }
    for value, expected in cases.items():
        assert ids(hotel_ops.hotel_rows(b.messages(spark, [value]))) == expected, value


def test_fields_are_kept_exactly(spark):
    value = '{"Id":5,"Name":"Caf\\u00e9 ","Country":"us ","City":null,"Latitude":null,"Longitude":1.5}'
    row = hotel_ops.hotel_rows(b.messages(spark, [value])).collect()[0]
    assert (row["Name"], row["Country"], row["City"], row["Address"], row["Latitude"], row["Longitude"]) == (
        "Café ", "us ", None, None, None, 1.5)


def test_invalid_utf8_is_unparseable(spark):
    msgs = b.messages(spark, [b'{"Id":1,"Name":"\xff"}', b'{"Id":2}'])
    assert ids(hotel_ops.hotel_rows(msgs)) == [2]
    reasons = {r["offset"]: r["reason"] for r in hotel_ops.hotel_message_rejects(msgs).collect()}
    assert reasons == {0: "unparseable"}


def test_reject_reasons(spark):
    values = [None, "junk", "", "  ", "null", '[{"Id":1}]', '{"Name":"x"}', '{"Id":1}', '﻿{}']
    reasons = {r["offset"]: r["reason"] for r in hotel_ops.hotel_message_rejects(b.messages(spark, values)).collect()}
    assert reasons == {0: "tombstone", 1: "unparseable", 2: "empty", 3: "empty", 4: "no_id", 5: "no_id",
                       6: "no_id", 8: "unparseable"}


def test_inference_reads_every_message(spark):
    values = ['{"Id":1}'] * 50 + ['{"Id":2,"Stars":4.5,"City":"X"}']
    fields = hotel_ops.infer_payload_fields(b.messages(spark, values))
    assert fields == {"Id": "bigint", "Stars": "double", "City": "string"}


def test_topic_without_ids_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        hotel_ops.hotel_table(b.messages(spark, ["junk", None, '{"Name":"x"}']))


def test_repeated_records(spark):
    rows = [b.hotel(1), b.hotel(1), b.hotel(2), b.hotel(2, city="Other"), b.hotel(3)]
    msgs = b.messages(spark, [b.hotel_json(r) for r in rows])
    got = {r["Id"]: (r["copies"], r["versions"]) for r in
           hotel_ops.repeated_hotel_records(hotel_ops.hotel_rows(msgs)).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_weather_decoding_replaces_bad_bytes(spark):
    raw = [b'{"lat":1.5,"year":2016}', b"\xff\xfeab", None, b"", b'{"lat":2}\n']
    msgs = b.messages(spark, raw, topic="weather")
    decoded = [r["value"] for r in decode_messages(msgs).orderBy("offset").collect()]
    assert decoded == [x.decode("utf-8", "replace") if x is not None else None for x in raw]
    exported = Counter(r["value"] for r in weather.export_values(msgs).collect())
    assert exported == Counter(['{"lat":1.5,"year":2016}', "��ab", "null", "", '{"lat":2}\n'])
    table = weather.weather_payload_table(msgs).orderBy("offset").collect()
    assert [(r["offset"], r["lat"], r["year"]) for r in table] == [(0, 1.5, 2016), (4, 2.0, None)]


def test_offsets_summary(spark):
    msgs = b.messages(spark, ["a", None, "b"], topic="weather")
    row = weather.weather_topic_offsets(msgs).collect()[0]
    assert (row["message_count"], row["min_offset"], row["max_offset"], row["tombstone_count"]) == (3, 0, 2, 1)


def test_payload_table_infers_fields_from_every_message(spark):
    from lodgeguard.operators.hotels import json_payload_table

    values = ['{"a":1,"b":"x"}', '{"a":2.5}', '{"c":[1,2]}', "junk", None]
    rows = json_payload_table(b.messages(spark, values)).collect()
    assert json_payload_table(b.messages(spark, values)).columns == ["a", "b", "c"]
    assert sorted((r["a"], r["b"], r["c"]) for r in rows if r["a"] is not None) == [(1.0, "x", None), (2.5, None, None)]
    assert any(r["c"] == "[1,2]" for r in rows)
