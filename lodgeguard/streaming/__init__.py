"""Structured Streaming jobs: incremental booking validation and continuous topic processing."""

from lodgeguard.streaming.booking_stream import BookingStream
from lodgeguard.streaming.topic_streams import read_weather_dump, start_hotel_table_feed, start_weather_dump

__all__ = ["BookingStream", "read_weather_dump", "start_hotel_table_feed", "start_weather_dump"]
