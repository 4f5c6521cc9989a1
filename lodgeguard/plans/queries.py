"""Ready-made queries over a dataset folder.

Each function takes a session and the folder holding ``bookings.parquet``,
``hotel_messages.parquet`` and ``weather_messages.parquet`` and returns a lazy
DataFrame (jobs that write files run them and return what they wrote).  The
hotel dimension is decoded from the whole ``hotels`` topic snapshot; the gap
band is 2 to 29 days unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date
from lodgeguard.ml.flag_prediction import hotel_flag_prediction as predict_hotel_flags
from lodgeguard.ml.recommendation import last_bookings, recommended_hotels
from lodgeguard.operators import gaps, history, hotels as hotel_ops, occupancy, reports, staging, vacancy, validation, weather
from lodgeguard.plans.booking_job import run_booking_job
from lodgeguard.plans.booking_update import store_valid_bookings, update_valid_bookings
from lodgeguard.plans.guest_summaries import daily_summaries, guests_by_period as summarise_guests
from lodgeguard.plans.hotel_history import HotelHistory
from lodgeguard.plans.restart import rerun_after_stop
from lodgeguard.plans.topic_dump import run_topic_dump
from lodgeguard.session import new_work_dir
from lodgeguard.sources.intermediate import stored
from lodgeguard.sources.tables import TableSet
from lodgeguard.sources.topics import decode_messages, topic_snapshot, topic_stream
from lodgeguard.streaming.booking_stream import BookingStream
from lodgeguard.streaming.topic_streams import read_weather_dump, start_hotel_table_feed, start_weather_dump
from lodgeguard.streaming.weather_table import WeatherTable

HOTEL_TOPIC = "hotels"
WEATHER_TOPIC = "weather"


def _tables(spark: SparkSession, data_dir: str) -> TableSet:
    return TableSet(spark, data_dir)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).bookings()


def load_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows decoded from the hotel topic snapshot (fixed seven-field schema)."""
    tables = _tables(spark, data_dir)
    return hotel_ops.hotel_rows(topic_snapshot(spark, HOTEL_TOPIC, tables.path("hotel_messages")))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return topic_snapshot(spark, WEATHER_TOPIC, tables.path("weather_messages"))


def load_hotel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return topic_snapshot(spark, HOTEL_TOPIC, tables.path("hotel_messages"))


def load_all_hotel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel topic with the messages that reached it after the snapshot."""
    tables = _tables(spark, data_dir)
    return topic_snapshot(spark, HOTEL_TOPIC, tables.table("hotel_messages").unionByName(tables.table("hotel_updates")))


# Booking validation ---------------------------------------------------------

def valid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings kept once hotels with a 2-29 day check-in gap are removed, with check-in year."""
    return validation.valid_bookings(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def valid_bookings_date_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``valid_bookings`` with check-ins ordered by calendar date, not text."""
    return validation.valid_bookings_date_ordered(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def booking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with the previous check-in at its hotel and the idle days since it."""
    return gaps.with_check_in_gaps(load_bookings(spark, data_dir))


def enriched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with their gap joined to every published record of their hotel."""
    return validation.enriched_bookings(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def valid_enriched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bookings of unflagged hotels: the rows the count reports count."""
    return validation.valid_enriched_bookings(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def gap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2-29 day gap at a published hotel with the hotel's name, address and country."""
    return validation.gap_violations(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def removed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows dropped because their hotel is flagged."""
    return validation.removed_bookings(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def unknown_hotel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose hotel is null or never published."""
    return validation.unknown_hotel_bookings(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def flagged_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged hotels with their number of violating gaps and the gap range."""
    return reports.flagged_hotels(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


# Reports --------------------------------------------------------------------

def bookings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country report: valid enriched rows per hotel Country."""
    return reports.bookings_by_country(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def bookings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city report: valid enriched rows per hotel (Country, City)."""
    return reports.bookings_by_city(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def city_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of (Country, City) groups in the city report."""
    return reports.city_group_count(bookings_by_city(spark, data_dir))


def bookings_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched rows per hotel Country and check-in year."""
    return reports.bookings_by_country_year(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def busiest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten kept hotels by valid enriched rows within each Country."""
    return reports.busiest_hotels(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def approx_distinct_hotels_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept hotels and exact valid enriched rows per Country."""
    return reports.approx_distinct_hotels_by_country(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def approx_distinct_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and exact rows of validated bookings per check-in year."""
    return reports.approx_distinct_users_by_year(valid_bookings(spark, data_dir))


def valid_bookings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per check-in-year partition of the validated output."""
    return reports.valid_bookings_by_year(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def validation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reconciliation of a validation run."""
    return reports.validation_totals(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def violations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged hotels and violating gaps per hotel Country."""
    return reports.violations_by_country(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of idle days over all bookings."""
    return reports.gap_histogram(load_bookings(spark, data_dir))


def idle_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of idle days of enriched rows per Country."""
    return reports.idle_days_quantiles(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def hotel_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published hotel: bookings, check-in range, largest gap and flag."""
    return reports.hotel_gap_summary(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def gap_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels flagged and bookings kept and removed for a grid of gap bands."""
    return reports.gap_band_sweep(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


def booking_date_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with missing, malformed or inconsistent check-in or check-out text."""
    return reports.booking_date_problems(load_bookings(spark, data_dir))


def hotel_vacant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of nights without a stay at each hotel, which gaps between check-ins do not show."""
    return vacancy.hotel_vacant_periods(load_bookings(spark, data_dir))


def hotel_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rooms taken in one night at each hotel, when this first happened and on how many nights."""
    return occupancy.hotel_peak_occupancy(load_bookings(spark, data_dir))


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's stays joined into trips across hotels, with the nights that were booked twice."""
    return occupancy.guest_trips(load_bookings(spark, data_dir))


def hotel_at_booking_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with the hotel record that was valid when it was made, so that renames leave past reports alone."""
    versions = history.hotel_versions(history.sent_hotels(load_all_hotel_messages(spark, data_dir)))
    return history.hotel_at_booking_time(load_bookings(spark, data_dir), versions)


def stale_staging_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging folders that stopped runs left beside their output, with size and age, from a storage listing."""
    return staging.stale_staging_folders(_tables(spark, data_dir).table("storage_listing"))


def hotel_flag_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published hotel: predicted chance that validation flags it, learned from its early bookings."""
    return predict_hotel_flags(load_bookings(spark, data_dir), load_hotels(spark, data_dir))


# Topics ---------------------------------------------------------------------

def hotel_payload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel table decoded from every hotel payload, its fields checked by inference first."""
    return hotel_ops.hotel_table(load_hotel_messages(spark, data_dir), infer=True)


def hotel_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel messages that yield no hotel row, with the reason."""
    return hotel_ops.hotel_message_rejects(load_hotel_messages(spark, data_dir))


def repeated_hotel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels published more than once and how many distinct versions they have."""
    return hotel_ops.repeated_hotel_records(load_hotels(spark, data_dir))


def hotel_republish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between the copies of each republished hotel, later updates of the topic included."""
    return hotel_ops.hotel_republish_changes(hotel_ops.hotel_rows(load_all_hotel_messages(spark, data_dir)))


def hotel_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the hotel payloads with its inferred type and how often it is sent, to notice changed producers."""
    return hotel_ops.payload_schema(load_all_hotel_messages(spark, data_dir))


def decode_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather messages with key and value as text, partition and timestamp."""
    return decode_messages(load_weather(spark, data_dir))


def weather_payload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings decoded from JSON payloads with source partition and offset."""
    return weather.weather_payload_table(load_weather(spark, data_dir))


def weather_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition offset range, message count, time range and tombstones of the weather topic."""
    return weather.weather_topic_offsets(load_weather(spark, data_dir))


# Whole jobs -----------------------------------------------------------------

def booking_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the booking job on the folder's tables into a fresh output folder; returns the written rows."""
    tables = _tables(spark, data_dir)
    output = f"{new_work_dir(spark, 'booking-job')}/valid_bookings"
    result = run_booking_job(spark, tables.path("bookings"), tables.path("hotel_messages"), output,
                             hotel_topic=HOTEL_TOPIC, bookings_format="parquet")
    return result.written


def booking_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid booking with the weather at the place nearest to its hotel on the day of check-in."""
    hotels = load_hotels(spark, data_dir)
    kept = validation.valid_bookings(load_bookings(spark, data_dir), hotels).select("id", "hotel_id", "srch_ci")
    read = weather.with_weather(validation.enrich_bookings(kept, hotels), weather.temperature_readings(load_weather(spark, data_dir)))
    return read.select("id", "hotel_id", "srch_ci", "Country", "City", "distance_km", "avg_tmpr_c")


def hotel_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the hotel topic's snapshot, bring it up to date with later messages, and return it."""
    job = HotelHistory(spark, new_work_dir(spark, "hotel-history"))
    job.add(load_hotel_messages(spark, data_dir))
    job.add(topic_snapshot(spark, HOTEL_TOPIC, _tables(spark, data_dir).path("hotel_updates")))
    return job.read()


def booking_validation_update(spark: SparkSession, data_dir: str, since: str = "2017-01-01") -> DataFrame:
    """Store the valid bookings made before ``since``, bring them up to date with the others, and return what changed."""
    bookings, hotels = load_bookings(spark, data_dir), load_hotels(spark, data_dir)
    is_new = F.col("date_time") >= since
    table = store_valid_bookings(bookings.where(~is_new), hotels, f"{new_work_dir(spark, 'booking-update')}/valid_bookings")
    return update_valid_bookings(table, bookings, is_new, hotels)


def booking_validation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the booking job while it writes, run it again into the same folder, and return the readable rows."""
    tables = _tables(spark, data_dir)
    return rerun_after_stop(spark, tables.path("bookings"), tables.path("hotel_messages"), f"{new_work_dir(spark, 'booking-restart')}/valid_bookings",
                            hotel_topic=HOTEL_TOPIC, bookings_format="parquet")


def guests_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct guests and median travel distance per hotel country over weeks, months and years, from stored daily summaries."""
    hotels = load_hotels(spark, data_dir)
    kept = validation.valid_bookings(load_bookings(spark, data_dir), hotels).withColumn("day", calendar_date("srch_ci")).where("day is not null")
    rows = validation.enrich_bookings(kept.select("hotel_id", "day", "user_id", "orig_destination_distance"), hotels)
    return summarise_guests(stored(daily_summaries(rows), "daily-guests"))


def known_hotel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bookings of published hotels, each id once."""
    hotels = load_hotels(spark, data_dir)
    kept = validation.valid_bookings(load_bookings(spark, data_dir), hotels)
    return kept.join(stored(validation.published_ids(hotels), "published"), "hotel_id", "left_semi").dropDuplicates(["id"])


def hotel_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hotels that each customer is likeliest to book next; every customer's last booking is left out, to measure by."""
    bookings = stored(known_hotel_bookings(spark, data_dir).select("id", "user_id", "hotel_id", "date_time", "user_location_country"), "known-bookings")
    return recommended_hotels(bookings.join(stored(last_bookings(bookings), "last-bookings"), "id", "left_anti"))


def weather_topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather dump into a fresh text folder; returns the values read back from it."""
    tables = _tables(spark, data_dir)
    output = f"{new_work_dir(spark, 'weather-dump')}/values"
    return run_topic_dump(spark, tables.path("weather_messages"), output, topic=WEATHER_TOPIC)


# Streams --------------------------------------------------------------------

def booking_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bookings table fed as a file stream; returns the valid bookings once it is consumed."""
    tables = _tables(spark, data_dir)
    job = BookingStream(spark, new_work_dir(spark, "booking-stream"))
    job.run_available(tables.stream("bookings"))
    return job.valid_bookings(load_hotels(spark, data_dir), tables.bookings().schema)


def country_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the city report over the bookings file stream; returns it once the stream is consumed."""
    tables = _tables(spark, data_dir)
    job = BookingStream(spark, new_work_dir(spark, "country-report-stream"), keep_bookings=False)
    job.run_available(tables.stream("bookings"))
    return job.bookings_by_city(load_hotels(spark, data_dir))


def hotel_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the hotel topic into an appended hotel table; returns the table once the topic is consumed."""
    work = new_work_dir(spark, "hotel-table-feed")
    start_hotel_table_feed(spark, _tables(spark, data_dir).stream_path("hotel_messages"), f"{work}/hotels", f"{work}/checkpoint",
                           topic=HOTEL_TOPIC).awaitTermination()
    return spark.read.parquet(f"{work}/hotels")


def weather_dump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the weather topic continuously; returns the dumped values once the topic is consumed."""
    work = new_work_dir(spark, "weather-dump-stream")
    start_weather_dump(spark, _tables(spark, data_dir).stream_path("weather_messages"), f"{work}/values", f"{work}/checkpoint",
                       topic=WEATHER_TOPIC).awaitTermination()
    return read_weather_dump(spark, f"{work}/values")


def weather_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily temperatures per place over the weather topic; returns the table once the topic is consumed."""
    job = WeatherTable(spark, new_work_dir(spark, "weather-daily-stream"))
    job.start(topic_stream(spark, WEATHER_TOPIC, _tables(spark, data_dir).stream_path("weather_messages"))).awaitTermination()
    return job.read()
