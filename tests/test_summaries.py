"""Estimates from stored daily summaries against exact figures over the bookings."""

from __future__ import annotations

import math
from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta

from lodgeguard.functions.dates import calendar_date
from lodgeguard.plans import queries


def test_windows_equal_exact_figures_within_the_stated_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = (queries.valid_enriched_bookings(spark, folder).select("Country", calendar_date("srch_ci").alias("day"), "user_id", "orig_destination_distance")
            .where("day is not null").collect())
    by_country = defaultdict(list)
    for country, day, user, distance in rows:
        by_country[country].append((day, user, distance))
    expected = {(country, date(d.year, d.month, monthrange(d.year, d.month)[1]), window) for country, held in by_country.items() for d, *_ in held for window in (7, 30, 365)}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.guests_by_period(spark, folder).collect()}
    assert found.keys() == expected
    for (country, last, window), (count, guests, median) in found.items():
        held = [r for r in by_country[country] if last - timedelta(days=window) < r[0] <= last]
        users, distances = len({r[1] for r in held}), sorted(r[2] for r in held if r[2] is not None)
        assert count == len(held) and abs(guests - users) <= (2 if users < 40 else 0.05 * users)
        if distances:
            rank, slack = math.ceil(0.5 * len(distances)), max(1, 0.02 * len(distances))
            assert any(abs(at - rank) <= slack for at, value in enumerate(distances, 1) if value == median)
        else:
            assert median is None
