"""Booking validation: flag hotels with a gap in the band and split the bookings.

A hotel is *flagged* when it is published on the hotel topic and one of its
bookings has ``min_gap <= idle_days < max_gap`` (2 to 29 days by default).
Every booking of a flagged hotel is removed, in every year.  Bookings whose
hotel is null or never published cannot be flagged: they are kept, and since
they join no hotel row they are never counted in the reports.

Two row sets come out of validation.  The *valid bookings* are the raw booking
rows of unflagged hotels (unknown hotels included), with their check-in year;
they are what the job writes.  The *valid enriched bookings* are the bookings
joined to every published record of their unflagged hotel; they feed the
country and city reports.

The flagged set is small (at most one row per hotel).  It is stored before it is
joined with bookings: Spark then knows its size and broadcasts it when that is
under the threshold, and otherwise splits the skewed partitions of a sort-merge
join, which it can only do when both sides come directly from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeguard.functions.dates import check_in_year
from lodgeguard.operators.gaps import (
    BOOKING_ID,
    CHECK_IN,
    HOTEL_KEY,
    check_in_steps,
    gap_counts,
    in_band,
    with_check_in_gaps,
    with_date_ordered_gaps,
)
from lodgeguard.operators.hotels import HOTEL_FIELDS
from lodgeguard.sources.intermediate import stored

MIN_GAP = 2
MAX_GAP = 30


def published_ids(hotels: DataFrame, hotel_key: str = HOTEL_KEY) -> DataFrame:
    """Distinct published hotel ids, renamed to the booking key."""
    return hotels.select(F.col("Id").alias(hotel_key)).where(F.col(hotel_key).isNotNull()).distinct()


def band_gaps(steps: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
              hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN) -> DataFrame:
    """(hotel, idle_days, rows) for gaps inside the band, over all hotels."""
    return gap_counts(steps, hotel_key, check_in).where(in_band("idle_days", min_gap, max_gap))


def flagged_hotel_ids(steps: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                      hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN) -> DataFrame:
    """Distinct ids of published hotels with at least one gap in the band (column ``hotel_key``).

    The set is computed once and stored, so joins against it know its true size.
    """
    candidates = band_gaps(steps, min_gap, max_gap, hotel_key, check_in).select(hotel_key).distinct()
    return stored(candidates.join(published_ids(hotels, hotel_key), hotel_key, "left_semi"), "flagged")


def exclude_flagged_hotels(bookings: DataFrame, flagged: DataFrame, hotel_key: str = HOTEL_KEY) -> DataFrame:
    """Raw booking rows whose hotel is not flagged; null and unknown hotels stay, columns unchanged."""
    return bookings.join(flagged.select(hotel_key), hotel_key, "left_anti").select(*bookings.columns)


def valid_bookings(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                   hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID,
                   steps: DataFrame | None = None) -> DataFrame:
    """Bookings of unflagged hotels with ``check_in_year``: the validated output.

    All or none of a hotel's rows stay.  Copies stay, and the booking columns
    keep their order, followed by the nullable integer year of the check-in.
    """
    steps = steps if steps is not None else check_in_steps(bookings, hotel_key, check_in, booking_id)
    flagged = flagged_hotel_ids(steps, hotels, min_gap, max_gap, hotel_key, check_in)
    return exclude_flagged_hotels(bookings, flagged, hotel_key).withColumn("check_in_year", check_in_year(check_in))


def removed_bookings(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                     hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Booking rows dropped by validation because their hotel is flagged; columns unchanged."""
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    flagged = flagged_hotel_ids(steps, hotels, min_gap, max_gap, hotel_key, check_in)
    return bookings.join(flagged, hotel_key, "left_semi").select(*bookings.columns)


def unknown_hotel_bookings(bookings: DataFrame, hotels: DataFrame, hotel_key: str = HOTEL_KEY) -> DataFrame:
    """Booking rows whose hotel is null or never published: kept unchecked, never counted."""
    published = stored(published_ids(hotels, hotel_key), "published")
    return bookings.join(published, hotel_key, "left_anti").select(*bookings.columns)


def _hotel_side(hotels: DataFrame, hotel_key: str) -> DataFrame:
    return hotels.select(F.col("Id").alias(hotel_key), *[name for name, _ in HOTEL_FIELDS])


def enrich_bookings(gapped: DataFrame, hotels: DataFrame, hotel_key: str = HOTEL_KEY) -> DataFrame:
    """Inner join of bookings (with their gaps) to every record of their hotel.

    Unknown and null hotels give no row; a hotel published twice doubles its
    rows.  Columns: the booking columns in order, then the hotel fields.
    """
    joined = gapped.join(_hotel_side(hotels, hotel_key), hotel_key, "inner")
    return joined.select(*gapped.columns, *[name for name, _ in HOTEL_FIELDS])


def enriched_bookings(bookings: DataFrame, hotels: DataFrame, hotel_key: str = HOTEL_KEY,
                      check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Bookings with previous check-in and idle days, joined to every record of their hotel."""
    return enrich_bookings(with_check_in_gaps(bookings, None, hotel_key, check_in, booking_id), hotels, hotel_key)


def valid_enriched_bookings(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                            hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                            booking_id: str = BOOKING_ID) -> DataFrame:
    """Enriched bookings of unflagged hotels: the rows that feed the count reports.

    Flagged hotels are removed before gaps are computed, as about half of all
    bookings may be theirs.  The check-in steps serve both, so they are stored.
    """
    steps = stored(check_in_steps(bookings, hotel_key, check_in, booking_id), "steps")
    flagged = flagged_hotel_ids(steps, hotels, min_gap, max_gap, hotel_key, check_in)
    kept = exclude_flagged_hotels(bookings, flagged, hotel_key)
    kept_steps = exclude_flagged_hotels(steps, flagged, hotel_key)
    return enrich_bookings(with_check_in_gaps(kept, kept_steps, hotel_key, check_in, booking_id), hotels, hotel_key)


def gap_violations(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                   hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Every enriched row whose gap lies in the band: hotel id, Name, Address, Country, idle days.

    No deduplication: a hotel published twice lists each gap twice.  The rows
    come from the check-in steps, so bookings are not joined one by one.
    """
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    gaps = band_gaps(steps, min_gap, max_gap, hotel_key, check_in)
    joined = gaps.join(_hotel_side(hotels, hotel_key), hotel_key, "inner")
    repeated = joined.withColumn("__n", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
    return repeated.select(hotel_key, "Name", "Address", "Country", "idle_days")


def valid_bookings_date_ordered(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP,
                                max_gap: int = MAX_GAP, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                                booking_id: str = BOOKING_ID) -> DataFrame:
    """``valid_bookings`` with each hotel's check-ins ordered by calendar date rather than text.

    Unpadded dates therefore cannot create false (negative or inflated) gaps;
    check-ins that are not dates come first and break no gap between dates.
    """
    steps = with_date_ordered_gaps(bookings, hotel_key, check_in, booking_id)
    flagged = flagged_hotel_ids(steps, hotels, min_gap, max_gap, hotel_key, check_in)
    return exclude_flagged_hotels(bookings, flagged, hotel_key).withColumn("check_in_year", check_in_year(check_in))
