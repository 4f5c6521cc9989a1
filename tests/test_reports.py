"""Reports without reference SQL, checked against brute-force computations on the dataset folders."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from lodgeguard.plans import queries
from tests import compare


def exact(folder: str, sql: str) -> dict:
    cols, rows = compare.duckdb_rows(folder, sql)
    return {r[0]: r[1:] for r in rows}


def within(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth)


def test_city_counts_sum_to_country_counts(spark, data_root):
    folder = f"{data_root}/odd"
    city = Counter()
    for r in queries.bookings_by_city(spark, folder).collect():
        city[r["Country"]] += r["booking_count"]
    country = {r["Country"]: r["booking_count"] for r in queries.bookings_by_country(spark, folder).collect()}
    assert dict(city) == country
    totals = queries.validation_totals(spark, folder).collect()[0]
    assert totals["kept_bookings"] + totals["removed_bookings"] == totals["total_bookings"]
    assert totals["counted_bookings"] == sum(country.values())


def test_sweep_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = queries.gap_band_sweep(spark, folder).collect()
    total = duckdb.sql(f"SELECT count(*) FROM read_parquet('{folder}/bookings.parquet')").fetchall()[0][0]
    by_band = {(r["min_gap"], r["max_gap"]): r for r in rows}
    assert len(by_band) == 16
    assert all(r["kept_booking_count"] + r["removed_booking_count"] == total for r in rows)
    kept = queries.valid_bookings(spark, folder).count()
    assert by_band[(2, 30)]["kept_booking_count"] == kept
    for lo in (1, 2, 3, 7):
        series = [by_band[(lo, hi)] for hi in (14, 30, 60, 90)]
        assert all(a["flagged_hotel_count"] <= b["flagged_hotel_count"] for a, b in zip(series, series[1:]))


def test_flag_prediction_beats_the_majority_class_on_held_out_hotels(spark, data_root):
    result = queries.hotel_flag_prediction(spark, f"{data_root}/sf0.01").collect()
    held = [r for r in result if r["holdout"]]
    assert len(held) >= 20
    accuracy = sum(r["flagged"] == r["predicted_flagged"] for r in held) / len(held)
    majority = max(sum(r["flagged"] for r in held), sum(not r["flagged"] for r in held)) / len(held)
    assert accuracy > majority
    assert all(0.0 <= r["flag_probability"] <= 1.0 for r in result)
