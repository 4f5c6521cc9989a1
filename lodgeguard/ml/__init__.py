"""Learning from bookings with Spark ML."""

from lodgeguard.ml.flag_prediction import early_booking_features, hotel_flag_prediction
from lodgeguard.ml.recommendation import last_bookings, recommended_hotels

__all__ = ["early_booking_features", "hotel_flag_prediction", "last_bookings", "recommended_hotels"]
