"""Plan shape: native expressions only, partitioned windows, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from lodgeguard.plans import queries

NAMES = ["valid_bookings", "booking_gaps", "enriched_bookings", "valid_enriched_bookings", "bookings_by_city",
         "busiest_hotels", "gap_band_sweep", "idle_days_quantiles", "hotel_payload_table", "weather_payload_table",
         "validation_totals", "valid_bookings_date_ordered"]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_partitioned_windows(spark, data_root, capsys, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), f"window without a partition key in {name}"


def test_reports_read_only_the_columns_they_need(spark, data_root, capsys):
    text = plan_text(queries.bookings_by_country(spark, f"{data_root}/sf0.001"), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    booking_schemas = [s for s in schemas if "srch_ci" in s]
    assert booking_schemas and all(set(re.findall(r"(\w+):", s)) <= {"id", "srch_ci", "hotel_id"}
                                   for s in booking_schemas)


def test_topic_filter_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(queries.weather_topic_offsets(spark, f"{data_root}/sf0.001"), capsys)
    assert re.search(r"PushedFilters: \[.*EqualTo\(topic,weather\)", text)


def test_enriched_bookings_of_one_hotel_and_date_are_spread(spark, data_root, capsys):
    text = plan_text(queries.enriched_bookings(spark, f"{data_root}/sf0.001"), capsys)
    windows = re.findall(r"\) Window\nInput \[\d+\]: \[(.*?)\]\nArguments: .*\], \[([^\[\]]*)\], \[[^\[\]]*\]\n", text)
    keys = [re.sub(r"#\d+L?", "", by) for columns, by in windows if "date_time" in columns]
    assert keys and all(by == "hotel_id, srch_ci, id" for by in keys), "no task may hold all bookings of a hotel and date"
