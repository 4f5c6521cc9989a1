"""Count reports and summaries over validated bookings.

Reports that count valid enriched rows never touch bookings one by one: a
valid enriched row is a booking of an unflagged published hotel paired with one
of that hotel's records, so its counts are the hotel's booking count (taken from
the check-in steps, a map-side-combined aggregate) multiplied out over the
hotel's records.  The join is then hotel-sized, and a very busy hotel is a
single pre-aggregated row rather than a hot key.

Country and City are grouped exactly as published: case and spaces matter and
a missing value is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date, check_in_year
from lodgeguard.operators.gaps import BOOKING_ID, CHECK_IN, HOTEL_KEY, check_in_steps, gap_counts, in_band
from lodgeguard.operators.hotels import HOTEL_FIELDS
from lodgeguard.operators.validation import (
    MAX_GAP,
    MIN_GAP,
    band_gaps,
    exclude_flagged_hotels,
    flagged_hotel_ids,
    published_ids,
)


def _hotel_side(hotels: DataFrame, hotel_key: str) -> DataFrame:
    return hotels.select(F.col("Id").alias(hotel_key), *[name for name, _ in HOTEL_FIELDS])


def valid_enriched_counts(steps: DataFrame, hotels: DataFrame, flagged: DataFrame, by_year: bool = False,
                          hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN) -> DataFrame:
    """Per record of an unflagged published hotel: its booking count ``rows`` (optionally per check-in year).

    Summing ``rows`` over any grouping of these rows counts valid enriched rows.
    """
    keys = [hotel_key] + (["check_in_year"] if by_year else [])
    source = steps.withColumn("check_in_year", check_in_year(check_in)) if by_year else steps
    per_hotel = source.groupBy(*keys).agg(F.sum("bookings").alias("rows"))
    kept = _hotel_side(hotels, hotel_key).join(flagged.select(hotel_key), hotel_key, "left_anti")
    return per_hotel.join(kept, hotel_key, "inner")


def _validated(bookings: DataFrame, hotels: DataFrame, min_gap: int, max_gap: int, hotel_key: str,
               check_in: str, booking_id: str):
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    flagged = flagged_hotel_ids(steps, hotels, min_gap, max_gap, hotel_key, check_in)
    return steps, flagged


def bookings_by_country(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                        hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                        booking_id: str = BOOKING_ID) -> DataFrame:
    """Valid enriched rows per hotel Country: the job's country report, complete and uncapped."""
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    counts = valid_enriched_counts(steps, hotels, flagged, False, hotel_key, check_in)
    return counts.groupBy("Country").agg(F.sum("rows").cast("bigint").alias("booking_count"))


def bookings_by_city(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                     hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Valid enriched rows per (Country, City), so same-named cities in different countries stay apart."""
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    counts = valid_enriched_counts(steps, hotels, flagged, False, hotel_key, check_in)
    return counts.groupBy("Country", "City").agg(F.sum("rows").cast("bigint").alias("booking_count"))


def city_group_count(by_city: DataFrame) -> DataFrame:
    """One row: the number of (Country, City) groups in a city report; zero when it is empty."""
    return by_city.agg(F.count(F.lit(1)).alias("city_groups"))


def bookings_by_country_year(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP,
                             max_gap: int = MAX_GAP, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                             booking_id: str = BOOKING_ID) -> DataFrame:
    """Valid enriched rows per (Country, check-in year); a non-date check-in gives a null year."""
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    counts = valid_enriched_counts(steps, hotels, flagged, True, hotel_key, check_in)
    return counts.groupBy("Country", "check_in_year").agg(F.sum("rows").cast("bigint").alias("booking_count"))


def busiest_hotels(bookings: DataFrame, hotels: DataFrame, top: int = 10, min_gap: int = MIN_GAP,
                   max_gap: int = MAX_GAP, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                   booking_id: str = BOOKING_ID) -> DataFrame:
    """The ``top`` kept hotels by valid enriched rows within each Country, ranked 1, 2, 3 without gaps.

    Ties go to the smaller hotel id.  Spark applies the rank limit inside each
    partition before the shuffle, so only candidate rows move.
    """
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    counts = valid_enriched_counts(steps, hotels, flagged, False, hotel_key, check_in)
    per_hotel = counts.groupBy("Country", hotel_key).agg(F.sum("rows").cast("bigint").alias("booking_count"))
    rank = F.row_number().over(Window.partitionBy("Country").orderBy(F.desc("booking_count"), F.asc(hotel_key)))
    return (per_hotel.withColumn("hotel_rank", rank)
            .where(F.col("hotel_rank") <= top)
            .select("Country", hotel_key, "booking_count", F.col("hotel_rank").cast("int")))


def approx_distinct_hotels_by_country(bookings: DataFrame, hotels: DataFrame, relative_sd: float = 0.01,
                                      min_gap: int = MIN_GAP, max_gap: int = MAX_GAP, hotel_key: str = HOTEL_KEY,
                                      check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Per Country: HyperLogLog estimate of distinct kept hotels and the exact valid enriched row count."""
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    counts = valid_enriched_counts(steps, hotels, flagged, False, hotel_key, check_in)
    return counts.groupBy("Country").agg(
        F.approx_count_distinct(hotel_key, relative_sd).cast("bigint").alias("hotel_estimate"),
        F.sum("rows").cast("bigint").alias("booking_count"))


def approx_distinct_users_by_year(valid: DataFrame, user_key: str = "user_id", relative_sd: float = 0.01) -> DataFrame:
    """Per check-in year of validated bookings: estimated distinct users and exact booking rows.

    HyperLogLog sketches are merged map-side, so a year holding most bookings
    costs no more than any other.
    """
    return valid.groupBy("check_in_year").agg(
        F.approx_count_distinct(user_key, relative_sd).cast("bigint").alias("user_estimate"),
        F.count(F.lit(1)).alias("booking_count"))


def valid_bookings_by_year(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                           hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                           booking_id: str = BOOKING_ID) -> DataFrame:
    """Rows of each check-in-year partition of the validated output (null year included)."""
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    kept = exclude_flagged_hotels(steps, flagged, hotel_key)
    return (kept.groupBy(check_in_year(check_in).alias("check_in_year"))
            .agg(F.sum("bookings").cast("bigint").alias("booking_count")))


def validation_totals(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                      hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """One-row reconciliation: total, kept, removed, unknown-hotel and counted bookings, flagged hotels.

    kept + removed = total, and unknown-hotel bookings are all kept.
    """
    steps, flagged = _validated(bookings, hotels, min_gap, max_gap, hotel_key, check_in, booking_id)
    per_hotel = steps.groupBy(hotel_key).agg(F.sum("bookings").alias("rows"))
    records = hotels.groupBy(F.col("Id").alias(hotel_key)).agg(F.count(F.lit(1)).alias("records"))
    marks = flagged.select(hotel_key, F.lit(True).alias("flagged"))
    joined = per_hotel.join(records, hotel_key, "left").join(marks, hotel_key, "left")
    is_flagged = F.coalesce(F.col("flagged"), F.lit(False))
    known = F.col("records").isNotNull()
    total = F.coalesce(F.sum("rows"), F.lit(0))
    removed = F.coalesce(F.sum(F.when(is_flagged, F.col("rows"))), F.lit(0))
    return joined.agg(
        total.cast("bigint").alias("total_bookings"),
        (total - removed).cast("bigint").alias("kept_bookings"),
        removed.cast("bigint").alias("removed_bookings"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).cast("bigint").alias("unknown_hotel_bookings"),
        F.count(F.when(is_flagged, F.lit(1))).cast("bigint").alias("flagged_hotels"),
        F.coalesce(F.sum(F.when(known & ~is_flagged, F.col("rows") * F.col("records"))), F.lit(0))
        .cast("bigint").alias("counted_bookings"))


def flagged_hotels(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                   hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Each flagged hotel with its number of violating booking rows and their least and greatest gap.

    Counts are per booking row, so republishing a hotel does not change them.
    """
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    gaps = band_gaps(steps, min_gap, max_gap, hotel_key, check_in).join(
        published_ids(hotels, hotel_key), hotel_key, "left_semi")
    return gaps.groupBy(hotel_key).agg(
        F.sum("rows").cast("bigint").alias("violation_count"),
        F.min("idle_days").cast("int").alias("min_idle_days"),
        F.max("idle_days").cast("int").alias("max_idle_days"))


def violations_by_country(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                          hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                          booking_id: str = BOOKING_ID) -> DataFrame:
    """Per Country of enriched rows in the band: distinct flagged hotels and violating rows.

    A hotel published twice counts each gap twice; one published under two
    Country texts counts in both.
    """
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    gaps = band_gaps(steps, min_gap, max_gap, hotel_key, check_in)
    joined = gaps.join(_hotel_side(hotels, hotel_key), hotel_key, "inner")
    return joined.groupBy("Country").agg(
        F.count_distinct(hotel_key).cast("bigint").alias("flagged_hotel_count"),
        F.sum("rows").cast("bigint").alias("violation_count"))


def gap_histogram(bookings: DataFrame, hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN,
                  booking_id: str = BOOKING_ID) -> DataFrame:
    """How many booking rows have each non-null idle-days value, over all bookings."""
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    return (gap_counts(steps, hotel_key, check_in)
            .groupBy("idle_days").agg(F.sum("rows").cast("bigint").alias("gap_count")))


def idle_days_quantiles(bookings: DataFrame, hotels: DataFrame, hotel_key: str = HOTEL_KEY,
                        check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Median and 90th percentile of idle days of enriched rows per Country.

    Computed exactly from a per-country histogram of gap values: the value at
    rank ceil(q * n) is the smallest gap whose running count reaches that rank.
    The histogram is bounded by the number of distinct gap values, so no group
    of raw rows is sorted.
    """
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    gaps = gap_counts(steps, hotel_key, check_in)
    joined = gaps.join(_hotel_side(hotels, hotel_key).select(hotel_key, "Country"), hotel_key, "inner")
    histogram = joined.groupBy("Country", "idle_days").agg(F.sum("rows").alias("rows"))
    running = Window.partitionBy("Country").orderBy("idle_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("Country")
    ranked = (histogram
              .withColumn("reached", F.sum("rows").over(running))
              .withColumn("n", F.sum("rows").over(whole)))
    return ranked.groupBy("Country").agg(
        F.max("n").cast("bigint").alias("gap_count"),
        F.min(F.when(F.col("reached") >= F.ceil(F.col("n") * 0.5), F.col("idle_days"))).cast("int")
        .alias("median_idle_days"),
        F.min(F.when(F.col("reached") >= F.ceil(F.col("n") * 0.9), F.col("idle_days"))).cast("int")
        .alias("p90_idle_days"))


def hotel_gap_summary(bookings: DataFrame, hotels: DataFrame, min_gap: int = MIN_GAP, max_gap: int = MAX_GAP,
                      hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Per published hotel with bookings: rows, first and last check-in date, largest gap, flagged."""
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    known = steps.join(published_ids(hotels, hotel_key), hotel_key, "left_semi")
    date = calendar_date(check_in)
    tie_zero = F.when((F.col("bookings") > 1) & date.isNotNull(), F.lit(0))
    band_hit = in_band("idle_days", min_gap, max_gap) | in_band(tie_zero, min_gap, max_gap)
    return known.groupBy(hotel_key).agg(
        F.sum("bookings").cast("bigint").alias("booking_count"),
        F.min(date).alias("first_check_in"),
        F.max(date).alias("last_check_in"),
        F.greatest(F.max("idle_days"), F.max(tie_zero)).cast("int").alias("max_idle_days"),
        F.max(band_hit).alias("flagged"))


# Gap bands compared by the sweep: every pair of these lower and upper bounds.
SWEEP_MIN_GAPS = (1, 2, 3, 7)
SWEEP_MAX_GAPS = (14, 30, 60, 90)


def gap_band_sweep(bookings: DataFrame, hotels: DataFrame, min_gaps=SWEEP_MIN_GAPS, max_gaps=SWEEP_MAX_GAPS,
                   hotel_key: str = HOTEL_KEY, check_in: str = CHECK_IN, booking_id: str = BOOKING_ID) -> DataFrame:
    """Hotels flagged and bookings kept and removed for every (min_gap, max_gap) band.

    All bands are evaluated in one aggregate per hotel (one flag column per
    band), so the sweep costs one pass over the check-in steps, not one
    validation per band.
    """
    bands = [(lo, hi) for lo in min_gaps for hi in max_gaps]
    steps = check_in_steps(bookings, hotel_key, check_in, booking_id)
    gaps = gap_counts(steps, hotel_key, check_in).join(published_ids(hotels, hotel_key), hotel_key, "left_semi")
    flags = gaps.groupBy(hotel_key).agg(*[
        F.max(in_band("idle_days", lo, hi).cast("int")).alias(f"f{i}") for i, (lo, hi) in enumerate(bands)])
    per_hotel = steps.groupBy(hotel_key).agg(F.sum("bookings").alias("rows"))
    joined = per_hotel.join(flags, hotel_key, "left")
    sums = [F.coalesce(F.sum("rows"), F.lit(0)).alias("total")]
    for i in range(len(bands)):
        flag = F.coalesce(F.col(f"f{i}"), F.lit(0))
        sums.append(F.sum(flag).alias(f"h{i}"))
        sums.append(F.coalesce(F.sum(flag * F.col("rows")), F.lit(0)).alias(f"r{i}"))
    totals = joined.agg(*sums)
    rows = F.explode(F.array(*[
        F.struct(F.lit(lo).cast("int").alias("min_gap"), F.lit(hi).cast("int").alias("max_gap"),
                 F.coalesce(F.col(f"h{i}"), F.lit(0)).cast("bigint").alias("flagged_hotel_count"),
                 (F.col("total") - F.col(f"r{i}")).cast("bigint").alias("kept_booking_count"),
                 F.col(f"r{i}").cast("bigint").alias("removed_booking_count"))
        for i, (lo, hi) in enumerate(bands)]))
    return totals.select(rows.alias("band")).select("band.*")


# Problems a booking's date text can have, in report order.
DATE_PROBLEMS = (
    "check_in_missing",
    "check_in_not_date",
    "check_in_unpadded",
    "check_out_missing",
    "check_out_not_date",
    "check_out_before_check_in",
)


def booking_date_problems(bookings: DataFrame, check_in: str = CHECK_IN, check_out: str = "srch_co",
                          booking_id: str = BOOKING_ID) -> DataFrame:
    """One row per booking row and date problem it has; rows without a problem are absent.

    A check-in that is a date but not exactly ``yyyy-MM-dd`` (10 characters) is
    *unpadded*: its text order differs from its date order.
    """
    ci, co = F.col(check_in), F.col(check_out)
    ci_date, co_date = calendar_date(check_in), calendar_date(check_out)
    found = F.array(
        F.when(ci.isNull(), F.lit(DATE_PROBLEMS[0])),
        F.when(ci.isNotNull() & ci_date.isNull(), F.lit(DATE_PROBLEMS[1])),
        F.when(ci_date.isNotNull() & (F.length(ci) != 10), F.lit(DATE_PROBLEMS[2])),
        F.when(co.isNull(), F.lit(DATE_PROBLEMS[3])),
        F.when(co.isNotNull() & co_date.isNull(), F.lit(DATE_PROBLEMS[4])),
        F.when(ci_date.isNotNull() & co_date.isNotNull() & (co_date < ci_date), F.lit(DATE_PROBLEMS[5])))
    return bookings.select(booking_id, check_in, check_out,
                           F.explode(F.filter(found, lambda p: p.isNotNull())).alias("problem"))
