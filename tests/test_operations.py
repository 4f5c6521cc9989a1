"""Vacant periods, changes between republished hotels and leftover staging folders, on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime

from lodgeguard.operators.hotels import hotel_republish_changes
from lodgeguard.operators.staging import stale_staging_folders
from lodgeguard.operators.vacancy import hotel_vacant_periods


def test_vacant_periods_lie_between_stays(spark):
    stays = [(1, "2016-1-1", "2016-01-10"), (1, "2016-01-02", "2016-01-03"), (1, "2016-01-12", "2016-01-13"), (1, "2016-01-12", "2016-01-13"),
             (1, "2016-01-13", "2016-01-14"), (1, "2016-02-01", "2016-02-02"), (1, "2016/01/20", "2016-01-21"), (2, "2016-01-05", "2016-01-05"),
             (None, "2016-01-01", "2016-01-02"), (3, "2016-01-01", "2016-01-02")]
    found = hotel_vacant_periods(spark.createDataFrame(stays, "hotel_id long, srch_ci string, srch_co string")).collect()
    assert sorted(map(tuple, found)) == [(1, date(2016, 1, 10), date(2016, 1, 12), 2), (1, date(2016, 1, 14), date(2016, 2, 1), 18)]


def test_republish_changes_treat_null_as_a_value(spark):
    schema = "Id long, Name string, Country string, City string, Address string, Latitude double, Longitude double"
    rows = [(1, "a", "US", None, "x", 1.0, 2.0), (1, "a ", "US", None, None, 1.0, 2.5), (2, "b", None, None, None, None, None),
            (3, "c", None, "d", None, None, 1.0), (3, "c", None, "d", None, None, 1.0)]
    found = hotel_republish_changes(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, True, False, False, True, True), (3, 2, False, False, False, False, False)]


def test_staging_folders_sum_their_content(spark):
    early, late = datetime(2019, 1, 1, 6), datetime(2019, 1, 2, 6)
    rows = [("/w/out.staging-a1", True, None, early), ("/w/out.staging-a1/y=1", True, 5, early), ("/w/out.staging-a1/y=1/p", False, 10, late),
            ("/w/out.staging-a1/q", False, None, None), ("/w/out.staging-b", True, None, None), ("/w/out.staging-c/x", False, 1, early),
            ("/w/out.staging-", True, None, early), ("/w/file.staging-d", False, 1, early), (None, None, None, None)]
    listing = spark.createDataFrame([(*r, datetime(2019, 1, 2, 18)) for r in rows],
                                    "path string, is_folder boolean, bytes long, modified timestamp, listed_at timestamp")
    found = stale_staging_folders(listing).collect()
    assert sorted(map(tuple, found)) == [("/w/out.staging-a1", "/w/out", 2, 10, late, 12.0), ("/w/out.staging-b", "/w/out", 0, 0, None, None)]
