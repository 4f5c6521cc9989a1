"""Occupancy, trips, weather at hotels and incremental validation against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from lodgeguard.operators import occupancy, validation, weather
from lodgeguard.operators.places import in_cube, in_cubes_near, nearest_places
from lodgeguard.operators.weather import daily_temperatures, temperature_readings, with_weather
from lodgeguard.plans import queries
from lodgeguard.plans.booking_update import store_valid_bookings, update_valid_bookings
from lodgeguard.streaming.weather_table import WeatherTable
from tests import builders as b


def stays(seed: int) -> list[tuple]:
    """Made-up bookings with copies, bad dates, stays that end before they begin and missing rooms."""
    rng, day = random.Random(seed), date(2021, 1, 1)
    rows = []
    for i in range(400):
        begin = day + timedelta(days=rng.randrange(120))
        end = begin + timedelta(days=rng.choice([-1, 0, 1, 1, 2, 3, 9]))
        rows.append((i, rng.randrange(12), rng.choice([1, 1, 2, 3, None]), rng.choice([str(begin)] * 9 + ["2021-02-30", None]),
                     rng.choice([f"{end.year}-{end.month}-{end.day}"] * 9 + ["soon"]), rng.choice([None, 0, 1, 2, 5])))
    return rows + rows[:40]


def real_stays(rows: list[tuple]) -> list[tuple]:
    def day(text):
        try:
            return date(*map(int, text.split("-")))
        except (ValueError, AttributeError):
            return None
    read = {(i, user, hotel, day(begin), day(end), max(rooms or 1, 1)) for i, user, hotel, begin, end, rooms in rows}
    return [r for r in read if None not in r[2:5] and r[4] > r[3]]


def nights(begin: date, end: date) -> list[date]:
    return [begin + timedelta(days=n) for n in range((end - begin).days)]


SCHEMA = "id long, user_id long, hotel_id long, srch_ci string, srch_co string, srch_rm_cnt int"


def test_peak_occupancy_equals_counting_every_night(spark):
    taken = defaultdict(Counter)
    for _, _, hotel, begin, end, rooms in real_stays(stays(1)):
        for night in nights(begin, end):
            taken[hotel][night] += rooms
    expected = {(h, max(n.values()), min(d for d in n if n[d] == max(n.values())), list(n.values()).count(max(n.values()))) for h, n in taken.items()}
    assert {tuple(r) for r in occupancy.hotel_peak_occupancy(spark.createDataFrame(stays(1), SCHEMA).repartition(3)).collect()} == expected


def test_trips_equal_joining_stays_one_by_one(spark):
    trips = []
    for stay in sorted(real_stays(stays(2)), key=lambda s: s[3]):
        near = next((t for t in trips if t[0] == stay[1] and stay[3] <= t[1]), None)
        if near:
            near[1], near[2] = max(near[1], stay[4]), [*near[2], stay]
        else:
            trips.append([stay[1], stay[4], [stay]])
    expected = {(user, min(s[3] for s in held), until, len(held), len({s[2] for s in held}),
                 sum(n > 1 for n in Counter(night for s in held for night in nights(s[3], s[4])).values())) for user, until, held in trips}
    assert {tuple(r) for r in occupancy.guest_trips(spark.createDataFrame(stays(2), SCHEMA).repartition(3)).collect()} == expected


def kilometres(a: tuple, c: tuple) -> float:
    x, y = [(math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))) for p, q in (a, c)]
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_nearest_place_equals_measuring_every_distance(spark):
    rng = random.Random(4)
    places = [(rng.randrange(2), rng.uniform(-90, 90), rng.uniform(-180, 180), i) for i in range(1500)] + [(0, 89.9, 10.0, -1), (0, 10.0, 179.9, -2)]
    points = [(rng.randrange(2), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(0, 89.9, -170.0), (0, 10.0, -179.9), (1, None, 1.0)]
    found = nearest_places(spark.createDataFrame(points, "day int, lat double, lng double"), spark.createDataFrame(places, "day int, lat double, lng double, n int"), "day", 500)
    got = {(r["day"], r["lat"], r["lng"]): (r["place"]["n"], round(r["distance_km"], 6)) for r in found.collect()}
    expected = {}
    for day, *at in points:
        if at[0] is not None:
            distance, n = min((kilometres(at, (lat, lng)), n) for d, lat, lng, n in places if d == day)
            if distance <= 500:
                expected[day, *at] = (n, round(distance, 6))
    assert got == expected and 100 < len(got) < 302


def test_weather_job_keeps_every_valid_booking(spark, data_root):
    folder = f"{data_root}/odd"
    found = queries.booking_weather_job(spark, folder)
    kept = queries.valid_enriched_bookings(spark, folder)
    assert found.exceptAll(found.limit(0)).count() == kept.count() and found.where("avg_tmpr_c is not null").count() > 0
    assert found.select("id", "Country").exceptAll(kept.select("id", "Country")).count() == 0
    hotels = spark.createDataFrame([("2017-1-5", 10.0, 20.0), ("2017-01-06", 10.0, 20.0), ("soon", 10.0, 20.0), ("2017-01-05", None, 20.0)], "srch_ci string, Latitude double, Longitude double")
    readings = spark.sql("select 10.1D lat, 20D lng, date'2017-01-05' weather_date, explode(array(4D, 6D)) avg_tmpr_c")
    assert [r["avg_tmpr_c"] for r in with_weather(hotels, readings).orderBy("srch_ci", "Latitude").collect()] == [None, None, 5.0, None]


def test_weather_is_searched_only_on_days_with_readings(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(weather, "nearest_places", lambda points, *rest: asked.append(points) or nearest_places(points, *rest))
    hotels = spark.createDataFrame([(f"2017-01-{day:02d}", 10.0, 20.0) for day in range(1, 21)], "srch_ci string, Latitude double, Longitude double")
    readings = spark.sql("select 10.1D lat, 20D lng, date'2017-01-05' weather_date, 4D avg_tmpr_c")
    found = with_weather(hotels, readings)
    assert found.count() == 20 and [r["srch_ci"] for r in found.where("avg_tmpr_c = 4").collect()] == ["2017-01-05"]
    assert [str(r["weather_date"]) for r in asked[0].collect()] == ["2017-01-05"]


def test_points_stay_in_one_cube_and_meet_every_near_place_once(spark):
    rng = random.Random(8)
    points = [(i, rng.uniform(50, 51), rng.uniform(179.5, 180.5)) for i in range(60)]
    there = spark.createDataFrame(points, "n int, lat double, lng double")
    cells = in_cube(there, "lat", "lng", 20)
    met = cells.join(in_cubes_near(there.withColumnRenamed("n", "m"), "lat", "lng", 20).drop("lat", "lng"), ["x", "y", "z"]).select("n", "m").collect()
    near = {(a[0], c[0]) for a in points for c in points if kilometres(a[1:], c[1:]) <= 20}
    assert cells.count() == len(points) and len(met) == len(set(met)) and near <= {tuple(r) for r in met} and len(near) > 200


def test_weather_stream_in_batches_equals_one_pass(spark, data_root, scratch):
    """The topic arrives in files, some messages twice, and the stream is stopped and started again."""
    messages = spark.read.parquet(f"{data_root}/odd/weather_messages.parquet")
    job, source = WeatherTable(spark, f"{scratch}/table"), f"{scratch}/topic"
    for part in (0, 1, 2):
        messages.where((F.col("offset") % 3 == part) | (F.col("offset") % 50 == 0)).coalesce(2).write.mode("append").parquet(source)
        job.start(spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(source)).awaitTermination()

    def rows(df):
        return sorted((*r[:4], *[round(v, 9) for v in r[4:]]) for r in df.collect())
    assert rows(job.read()) == rows(daily_temperatures(temperature_readings(messages)))


def test_update_equals_a_full_run_and_leaves_other_years_alone(spark, scratch):
    rng, rows = random.Random(6), []
    for i in range(600):  # hotels with dense, sparse and single check-ins; some new ones fall into earlier gaps
        hotel = rng.choice([None, 90, *range(20)])
        begin = date(2015, 1, 1) + timedelta(days=rng.randrange(40) * 40 + (hotel or 0) % 3 * rng.randrange(2))
        rows.append((i, str(begin) if rng.random() < 0.97 else "never", None, hotel))
    rows += [(700, "2016-01-01", None, 50), (701, "2016-01-03", None, 50), (702, "2016-01-02", None, 50)]  # 702 closes the gap
    rows += [(703, "2016-02-01", None, 51), (711, "2016-02-10", None, 51)]  # 711 opens one
    rows += rows[:20]
    books, hotels = b.bookings(spark, rows), b.hotels(spark, [b.hotel(i) for i in [*range(20), 50, 51]])
    is_new = (F.col("id") % 9 == 0) & F.col("srch_ci").startswith("2016") | F.col("id").isin(702, 711)
    table = store_valid_bookings(books.where(~is_new), hotels, f"{scratch}/valid")
    before, folders = Counter(map(tuple, table.read().collect())), table.current()
    changes = update_valid_bookings(table, books, is_new, hotels).collect()
    after = Counter(map(tuple, validation.valid_bookings(books, hotels).collect()))
    assert Counter(map(tuple, table.read().collect())) == after
    assert Counter(tuple(r)[:-1] for r in changes if r["change"] == "added") == after - before
    assert Counter(tuple(r)[:-1] for r in changes if r["change"] == "removed") == before - after and before - after
    years = {f"check_in_year={r['check_in_year']}".replace("None", "__HIVE_DEFAULT_PARTITION__") for r in changes}
    assert {folder for folder, entry in table.current().items() if entry != folders.get(folder)} == years
