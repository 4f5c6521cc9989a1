"""Column expressions shared by the operators."""

from lodgeguard.functions.dates import DATE_PATTERN, calendar_date, check_in_year, idle_days, is_calendar_date
from lodgeguard.functions.text import utf8_text, is_utf8_text, payload_elements, element_field, element_id

__all__ = [
    "DATE_PATTERN",
    "calendar_date",
    "check_in_year",
    "idle_days",
    "is_calendar_date",
    "utf8_text",
    "is_utf8_text",
    "payload_elements",
    "element_field",
    "element_id",
]
