"""Whole validation examples and the edge cases of the gap rule."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from lodgeguard.operators import gaps, reports, validation
from tests import builders as b

def kept_ids(df) -> list[int]:
    return sorted(r["id"] for r in df.collect())


def plainly_valid(rows: list[tuple], published: set[int]) -> Counter:
    """The rows that validation keeps, with their year, worked out hotel by hotel."""
    def day(text: str | None) -> date | None:
        try:
            return date(*map(int, text.split("-")))
        except (AttributeError, TypeError, ValueError):
            return None
    flagged = set()
    for hotel in published:
        texts = sorted((r[1] or "" for r in rows if r[3] == hotel))
        days = [day(text) for text in texts]
        if any(a and c and 2 <= (c - a).days < 30 for a, c in zip(days, days[1:])):
            flagged.add(hotel)
    return Counter((*r, day(r[1]).year if day(r[1]) else None) for r in rows if r[3] not in flagged)


@pytest.mark.parametrize("seed", range(4))
def test_random_bookings_equal_a_plain_version(spark, seed):
    """Made-up bookings: hotels with close and distant check-ins, bad and unpadded dates, copies, unknown hotels."""
    rng, rows = random.Random(seed), []
    for i in range(500):
        hotel = rng.choice([None, *range(60)])
        begin = date(2018, 1, 1) + timedelta(days=rng.randrange(12) * (1 if (hotel or 0) % 3 else 45))
        text = rng.choice([str(begin)] * 30 + [f"{begin.year}-{begin.month}-{begin.day}", "2018-02-30", "2018/01/04", "", None])
        rows.append((i, text, str(begin + timedelta(days=1)), hotel))
    rows += rng.sample(rows, 20)
    published = set(range(50))
    found = validation.valid_bookings(b.bookings(spark, rows).repartition(3), b.hotels(spark, [b.hotel(i) for i in published]))
    expected = plainly_valid(rows, published)
    assert Counter(map(tuple, found.collect())) == expected and 50 < sum(expected.values()) < len(rows)


# (case, copies of the hotel record, check-ins, violations, kept, counted)
EDGE_CASES = [
    ("same day", 1, ["2021-03-01", "2021-03-01"], 0, True, 2),
    ("lower bound", 1, ["2021-03-01", "2021-03-03"], 1, False, 0),
    ("last bad gap", 1, ["2021-03-01", "2021-03-30"], 1, False, 0),
    ("upper bound", 1, ["2021-03-01", "2021-03-31"], 0, True, 2),
    ("leap day", 1, ["2020-02-28", "2020-03-01"], 1, False, 0),
    ("across years", 1, ["2019-01-01", "2020-12-30", "2021-01-02"], 1, False, 0),
    ("unknown hotel", 0, ["2021-03-01", "2021-03-06"], 0, True, 0),
    ("null date, good hotel", 1, [None, "2021-03-01"], 0, True, 2),
    ("null date, bad hotel", 1, [None, "2021-03-01", "2021-03-06"], 1, False, 0),
    ("repeated good hotel", 2, ["2021-03-01", "2021-03-02"], 0, True, 4),
    ("repeated bad hotel", 2, ["2021-03-01", "2021-03-06", "2021-03-11"], 4, False, 0),
    ("unpadded dates", 1, ["2021-3-12", "2021-3-9"], 0, True, 2),
    ("bad date hides a gap", 1, ["2021-02-27", "2021-02-30", "2021-03-04"], 0, True, 3),
    ("tie after a gap", 1, ["2021-03-01", "2021-03-06", "2021-03-06"], 1, False, 0),
]


@pytest.mark.parametrize("case,copies,check_ins,violations,kept,counted", EDGE_CASES,
                         ids=[c[0] for c in EDGE_CASES])
def test_gap_rule_edge_cases(spark, case, copies, check_ins, violations, kept, counted):
    hotel_id = 1000
    rows = [(i + 1, ci, "2021-12-31", hotel_id) for i, ci in enumerate(check_ins)]
    hotels = b.hotels(spark, [b.hotel(hotel_id)] * copies)
    books = b.bookings(spark, rows)
    assert validation.gap_violations(books, hotels).count() == violations
    assert (len(kept_ids(validation.valid_bookings(books, hotels))) == len(rows)) is kept
    by_country = reports.bookings_by_country(books, hotels).collect()
    assert sum(r["booking_count"] for r in by_country) == counted


def test_null_hotel_is_kept_and_never_counted(spark):
    books = b.bookings(spark, [(1, "2021-03-01", None, None), (2, "2021-03-06", None, None)])
    hotels = b.hotels(spark, [b.hotel(7)])
    assert kept_ids(validation.valid_bookings(books, hotels)) == [1, 2]
    assert reports.bookings_by_country(books, hotels).count() == 0


def test_empty_inputs(spark):
    books = b.bookings(spark, [])
    hotels = b.hotels(spark, [])
    assert validation.valid_bookings(books, hotels).count() == 0
    assert reports.city_group_count(reports.bookings_by_city(books, hotels)).collect()[0]["city_groups"] == 0
    some = b.bookings(spark, [(1, "2021-03-01", None, 5), (2, "2021-03-06", None, 5)])
    assert kept_ids(validation.valid_bookings(some, hotels)) == [1, 2]
    assert reports.bookings_by_country(some, hotels).count() == 0


def test_extra_columns_pass_through_in_order(spark):
    books = spark.createDataFrame([(1, "x", "2021-03-01", 5, 3.5)],
                                  "id bigint, note string, srch_ci string, hotel_id bigint, price double")
    out = validation.valid_bookings(books, b.hotels(spark, [b.hotel(5)]))
    assert out.columns == ["id", "note", "srch_ci", "hotel_id", "price", "check_in_year"]
    assert out.collect()[0]["note"] == "x"


def test_date_typed_check_in(spark):
    books = spark.sql("SELECT 1L AS id, DATE'2021-03-01' AS srch_ci, 5L AS hotel_id "
                      "UNION ALL SELECT 2L, DATE'2021-03-06', 5L")
    out = validation.valid_bookings(books, b.hotels(spark, [b.hotel(5)]))
    assert out.count() == 0
    gapped = gaps.with_check_in_gaps(books)
    assert Counter(r["idle_days"] for r in gapped.collect()) == Counter([None, 5])


def test_band_is_a_parameter(spark):
    books = b.bookings(spark, [(1, "2021-03-01", None, 5), (2, "2021-03-06", None, 5)])
    hotels = b.hotels(spark, [b.hotel(5)])
    assert validation.valid_bookings(books, hotels, min_gap=6, max_gap=10).count() == 2
    assert validation.valid_bookings(books, hotels, min_gap=5, max_gap=6).count() == 0
