"""Relational operators of the booking and topic jobs, each a function over DataFrames."""

from lodgeguard.operators.gaps import (
    check_in_steps,
    gap_counts,
    in_band,
    previous_check_in,
    with_check_in_gaps,
    with_check_in_gaps_plain,
    with_date_ordered_gaps,
)
from lodgeguard.operators.hotels import (
    HOTEL_COLUMNS,
    HOTEL_FIELDS,
    hotel_message_rejects,
    hotel_rows,
    hotel_table,
    infer_payload_fields,
    json_payload_table,
    repeated_hotel_records,
)
from lodgeguard.operators.validation import (
    enrich_bookings,
    enriched_bookings,
    exclude_flagged_hotels,
    flagged_hotel_ids,
    gap_violations,
    removed_bookings,
    unknown_hotel_bookings,
    valid_bookings,
    valid_enriched_bookings,
)

__all__ = [
    "check_in_steps",
    "gap_counts",
    "in_band",
    "previous_check_in",
    "with_check_in_gaps",
    "with_check_in_gaps_plain",
    "with_date_ordered_gaps",
    "HOTEL_COLUMNS",
    "HOTEL_FIELDS",
    "hotel_message_rejects",
    "hotel_rows",
    "hotel_table",
    "infer_payload_fields",
    "json_payload_table",
    "repeated_hotel_records",
    "enrich_bookings",
    "enriched_bookings",
    "exclude_flagged_hotels",
    "flagged_hotel_ids",
    "gap_violations",
    "removed_bookings",
    "unknown_hotel_bookings",
    "valid_bookings",
    "valid_enriched_bookings",
]
