"""Recommended hotels against plain Python versions, on made-up bookings and on held-out ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from lodgeguard.ml import recommendation
from lodgeguard.plans import queries

SCHEMA = "id long, user_id long, hotel_id long, date_time string, user_location_country int"


def by_user(rows) -> dict[int, list[int]]:
    found = defaultdict(list)
    for user, hotel, rank in sorted(tuple(r) for r in rows):
        found[user].append((rank, hotel))
    assert all(sorted(rank for rank, _ in own) == list(range(1, len(own) + 1)) for own in found.values())
    return {user: [hotel for _, hotel in sorted(own)] for user, own in found.items()}


def test_scores_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(recommendation, "WEIGHTS", [50.0])
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 40), min(int(rng.expovariate(0.15)), 30), f"2020-01-{rng.randint(10, 28)}", rng.choice([1, 1, 2, 3, None])) for i in range(400)]
    rows += [(1000 + h, 99, h, "2020-02-01", 2) for h in range(27)]  # has booked nearly everything
    found = by_user(recommendation.recommended_hotels(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())
    total, cells = Counter(r[2] for r in rows), Counter((r[4], r[2]) for r in rows)
    assert found.keys() == {r[1] for r in rows if len({s[2] for s in rows if s[1] == r[1]}) < len(total)}
    for user, hotels in found.items():
        own = [r for r in rows if r[1] == user]
        home = max(own, key=lambda r: (r[3], r[0]))[4]
        score = {h: cells[home, h] + 50 * (n - 0.5) / len(rows) for h, n in total.items() if h not in {r[2] for r in own}}
        assert hotels == sorted(score, key=lambda h: (-round(score[h], 9), h))[:10]


def test_local_taste_is_learned(spark):
    rng = random.Random(6)
    rows = [(i, i // 2, (i // 2 % 2) * 100 + rng.randint(0, 30), f"2020-01-{rng.randint(10, 28)}", i // 2 % 2) for i in range(2000)]
    found = by_user(recommendation.recommended_hotels(spark.createDataFrame(rows, SCHEMA)).collect())
    assert all(h // 100 == user % 2 for user, hotels in found.items() for h in hotels) and len(found) == 1000


def test_no_bookings(spark):
    assert recommendation.recommended_hotels(spark.createDataFrame([], SCHEMA)).count() == 0


def test_held_out_bookings_are_hit_as_often_as_by_the_most_booked_hotels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = by_user(queries.hotel_recommendation_job(spark, folder).collect())
    own = defaultdict(list)
    for row in queries.known_hotel_bookings(spark, folder).select("user_id", "date_time", "id", "hotel_id").collect():
        own[row[0]].append(tuple(row)[1:])
    last = {user: max(rows) for user, rows in own.items() if len(rows) > 1}
    history = {user: {r[2] for r in rows if r != last.get(user)} for user, rows in own.items()}
    total = Counter(r[2] for user, rows in own.items() for r in rows if r != last.get(user))
    popular = sorted(total, key=lambda h: (-total[h], h))
    assert found.keys() == history.keys() and all(len(set(h)) == 10 and not history[u] & set(h) for u, h in found.items())
    plain = sum(row[2] in [h for h in popular if h not in history[user]][:10] for user, row in last.items())
    assert sum(row[2] in found[user] for user, row in last.items()) >= 0.9 * plain > 0
