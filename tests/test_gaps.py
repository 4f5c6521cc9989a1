"""The skew-safe gap plan gives exactly the rows of the direct one-window definition."""

from __future__ import annotations

import random
from collections import Counter

from lodgeguard.operators import gaps, validation
from tests import builders as b

# Check-in texts including the awkward ones: unpadded, impossible, slashed, blank, null.
CHECK_INS = ["2021-03-01", "2021-03-02", "2021-03-06", "2021-03-31", "2021-04-15", "2021-3-9", "2021-03-09",
             "2021-02-30", "2021/03/05", " 2021-03-07", "2121-03-01", None, None]


def random_bookings(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hotel = rng.choice([1, 2, 3, 4, 5, None])
        row = (rng.randint(1, n // 2), rng.choice(CHECK_INS), None, hotel)
        rows.append(row)
    # Copies share the id and all values, as re-delivered rows do.
    rows += rng.sample(rows, 20)
    # Ids must identify rows: keep one version per id.
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], r)
    return [by_id[r[0]] for r in rows]


def multiset(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_gaps_match_the_plain_window(spark):
    for seed in range(4):
        books = b.bookings(spark, random_bookings(seed))
        cols = ["id", "srch_ci", "hotel_id", "previous_check_in", "idle_days"]
        assert multiset(gaps.with_check_in_gaps(books), cols) == multiset(gaps.with_check_in_gaps_plain(books), cols)


def test_enriched_bookings_match_joining_each_booking(spark):
    # Hotel 2 is published in two versions and hotel 3 twice alike; hotels 4 and 5 are unknown.
    hotels = b.hotels(spark, [b.hotel(1), b.hotel(2), b.hotel(2, city="Port"), b.hotel(3), b.hotel(3), b.hotel(9)])
    for seed in range(4):
        rows = random_bookings(seed) + [(900 + i, text, None, 1) for i, text in enumerate(["", "", None, "2021-03-01"])]
        books = b.bookings(spark, rows)
        expected = validation.enrich_bookings(gaps.with_check_in_gaps_plain(books), hotels)
        got = validation.enriched_bookings(books, hotels)
        assert got.columns == expected.columns and multiset(got, got.columns) == multiset(expected, got.columns)
    assert validation.enriched_bookings(b.bookings(spark, []), hotels).isEmpty()


def test_flagging_matches_the_plain_window(spark):
    hotels = b.hotels(spark, [b.hotel(1), b.hotel(2), b.hotel(2), b.hotel(3), b.hotel(9)])
    for seed in range(4):
        books = b.bookings(spark, random_bookings(seed))
        plain = gaps.with_check_in_gaps_plain(books)
        flagged_plain = {r["hotel_id"] for r in plain.where("idle_days >= 2 AND idle_days < 30").collect()}
        flagged_plain &= {1, 2, 3, 9}
        expected = Counter(r["id"] for r in books.collect() if r["hotel_id"] not in flagged_plain)
        got = Counter(r["id"] for r in validation.valid_bookings(books, hotels).collect())
        assert got == expected


def test_all_or_none_of_a_hotel_stays(spark):
    hotels = b.hotels(spark, [b.hotel(h) for h in (1, 2, 3, 4, 5)])
    books = b.bookings(spark, random_bookings(11))
    kept = Counter(r["hotel_id"] for r in validation.valid_bookings(books, hotels).collect())
    total = Counter(r["hotel_id"] for r in books.collect())
    assert all(kept[h] in (0, total[h]) for h in total)


def test_result_ignores_row_order(spark):
    hotels = b.hotels(spark, [b.hotel(h) for h in (1, 2, 3)])
    rows = random_bookings(5)
    forward = validation.valid_bookings(b.bookings(spark, rows), hotels)
    backward = validation.valid_bookings(b.bookings(spark, list(reversed(rows))).repartition(7), hotels)
    cols = forward.columns
    assert multiset(forward, cols) == multiset(backward, cols)


def test_date_ordering_never_gives_negative_gaps(spark):
    books = b.bookings(spark, [(1, "2021-3-12", None, 1), (2, "2021-3-9", None, 1), (3, "2021-03-10", None, 1)])
    steps = gaps.with_date_ordered_gaps(books)
    assert sorted(r["idle_days"] for r in steps.collect() if r["idle_days"] is not None) == [1, 2]
    text_order = gaps.check_in_steps(books)
    assert min(r["idle_days"] for r in text_order.collect() if r["idle_days"] is not None) < 0


def test_previous_check_in_and_idle_days_column(spark):
    from lodgeguard.functions import idle_days

    books = b.bookings(spark, [(1, "2021-03-01", None, 1), (2, "2021-03-04", None, 1), (3, "2021-02-30", None, 1)])
    prev = {r["id"]: r["previous_check_in"] for r in gaps.previous_check_in(books).collect()}
    assert prev == {3: None, 1: "2021-02-30", 2: "2021-03-01"}
    days = books.select(idle_days("srch_ci", "srch_co").alias("d"), idle_days("srch_ci", "srch_ci").alias("z"))
    assert [(r["d"], r["z"]) for r in days.collect()] == [(None, 0), (None, 0), (None, None)]
