"""Bringing a validated output up to date with new bookings, without validating every hotel again.

New bookings can change what an earlier run decided about their hotels: they can open a gap in the band, or
fall into one and close it.  Hotels without new bookings cannot change, so only the others are validated, and
only the years in which rows come or go are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeguard.functions.dates import check_in_year
from lodgeguard.operators import validation
from lodgeguard.operators.gaps import BOOKING_ID, CHECK_IN, HOTEL_KEY, steps_from_counts
from lodgeguard.sources.generations import GenerationTable
from lodgeguard.sources.intermediate import stored

YEAR = "check_in_year"


def _years(rows: DataFrame) -> list[int | None]:
    return [row[0] for row in rows.select(YEAR).distinct().collect()]


def store_valid_bookings(bookings: DataFrame, hotels: DataFrame, path: str, min_gap: int = validation.MIN_GAP, max_gap: int = validation.MAX_GAP) -> GenerationTable:
    """Validate all ``bookings`` and store the kept rows in ``path``, by check-in year."""
    valid = validation.valid_bookings(bookings, hotels, min_gap, max_gap)
    table = GenerationTable(bookings.sparkSession, path, YEAR, valid.schema)
    table.replace(valid, _years(bookings.select(check_in_year(CHECK_IN).alias(YEAR))))
    return table


def _flags(counts: DataFrame, hotels: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
    return validation.flagged_hotel_ids(steps_from_counts(counts), hotels, min_gap, max_gap)


def update_valid_bookings(table: GenerationTable, bookings: DataFrame, is_new: Column, hotels: DataFrame,
                          min_gap: int = validation.MIN_GAP, max_gap: int = validation.MAX_GAP) -> DataFrame:
    """Turn ``table``, the valid bookings without the rows that ``is_new`` marks, into those of all ``bookings``.

    Returns the difference: each row added or removed, copies included, with ``change`` saying which.
    """
    new = F.coalesce(is_new, F.lit(False))
    rows = bookings.withColumn("__new", new)
    named = stored(rows.where("__new").select(HOTEL_KEY).where(f"{HOTEL_KEY} is not null").distinct(), "hotels_with_new_bookings")
    counts = stored(rows.join(named, HOTEL_KEY, "left_semi").groupBy(HOTEL_KEY, CHECK_IN)
                    .agg(F.min(BOOKING_ID).alias("first_id"), F.count(F.lit(1)).alias("bookings"), F.count_if(~F.col("__new")).alias("earlier")), "check_in_counts")
    before = _flags(counts.where("earlier > 0").withColumn("bookings", F.col("earlier")), hotels, min_gap, max_gap)
    after = _flags(counts, hotels, min_gap, max_gap)
    newly_flagged, cleared = stored(after.join(before, HOTEL_KEY, "left_anti"), "newly_flagged"), stored(before.join(after, HOTEL_KEY, "left_anti"), "cleared")

    arrived = rows.where("__new").join(after, HOTEL_KEY, "left_anti")
    returned = rows.where("not __new").join(cleared, HOTEL_KEY, "left_semi")
    dropped = rows.where("not __new").join(newly_flagged, HOTEL_KEY, "left_semi")

    def changed(df: DataFrame, change: str) -> DataFrame:
        return df.select(*bookings.columns, check_in_year(CHECK_IN).alias(YEAR), F.lit(change).alias("change"))
    changes = stored(changed(arrived, "added").union(changed(returned, "added")).union(changed(dropped, "removed")), "changes")
    years = _years(changes)
    kept = table.read(years).join(newly_flagged, HOTEL_KEY, "left_anti").select(table.schema.names)
    table.replace(kept.union(changes.where("change = 'added'").select(table.schema.names)), years)
    return changes
