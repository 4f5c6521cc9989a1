"""The hotel dimension decoded from hotel-topic messages.

Each non-null message value is read as UTF-8, wrapped in ``[ ]`` and parsed as
a JSON array; every object element whose ``Id`` is an integer (or quoted
digits) becomes one hotel row.  Nothing is deduplicated: a hotel published
twice gives two rows, exactly as the topic holds them, and field values keep
their case and spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeguard.functions.text import element_field, element_id, is_object, payload_elements

# The fields of a hotel record after its Id, with the types they are read as.
HOTEL_FIELDS = [
    ("Name", "string"),
    ("Country", "string"),
    ("City", "string"),
    ("Address", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("GeoHash", "string"),
]
HOTEL_COLUMNS = ["Id"] + [name for name, _ in HOTEL_FIELDS]


def payload_objects(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON object element of each message value: ``element`` (VARIANT) and its ``place`` in the value."""
    return (messages
            .select(*keep, F.posexplode(payload_elements(value)).alias("place", "element"))
            .where(is_object("element")))


def payload_schema(messages: DataFrame, value: str = "value", id_field: str = "Id") -> DataFrame:
    """Every top-level field of the JSON objects in all messages: its type and how often it is sent.

    Columns: ``field`` (the name exactly as sent), ``inferred_type``, ``object_count`` (objects that have the
    field) and ``null_count`` (those where it is null).  The type is the narrowest of boolean, bigint, double
    and string that holds all values; a field that is always null is a string.  Ids may be sent as quoted digits.
    """
    kind = F.schema_of_variant("v")
    number = kind.rlike("^(DECIMAL|DOUBLE|FLOAT)")
    quoted = (F.col("field") == id_field) & F.coalesce(F.try_variant_get("v", "$", "string").rlike(r"^-?[0-9]+\z"), F.lit(False))
    whole = (kind == "BIGINT") | ((kind == "STRING") & quoted)
    sent = (payload_objects(messages, value)
            .select(F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "v"))
            .select("field", F.when(F.col("v").isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean")
                    .when(whole, "bigint").when(number, "double").otherwise("string").alias("kind")))

    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)
    filled = F.count_if(F.col("kind") != "null")
    inferred = (F.when(filled == 0, "string").when(count("boolean") == filled, "boolean").when(count("bigint") == filled, "bigint")
                .when(count("bigint") + count("double") == filled, "double").otherwise("string"))
    return sent.groupBy("field").agg(inferred.alias("inferred_type"), F.count(F.lit(1)).alias("object_count"), count("null").alias("null_count"))


def infer_payload_fields(messages: DataFrame, value: str = "value", names: list[str] | None = None) -> dict[str, str]:
    """Types of the payload fields (or of those in ``names`` only), inferred from every message and not from a sample.

    Payloads that use data as field names can have any number of fields, so name the fields that are needed.
    """
    fields = payload_schema(messages, value)
    if names is not None:
        fields = fields.where(F.col("field").isin(names))
    return {row["field"]: row["inferred_type"] for row in fields.collect()}


def hotel_rows(messages: DataFrame, fields: list[tuple[str, str]] | None = None, value: str = "value",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Hotel rows ``Id`` plus ``fields`` (default: the seven hotel fields) from topic messages.

    A missing field or a JSON null gives null.  Columns named in ``keep`` (for
    example ``partition`` and ``offset``) are carried from the message.
    """
    fields = HOTEL_FIELDS if fields is None else fields
    objects = payload_objects(messages, value, keep)
    return (objects
            .select(*keep, element_id("element").alias("Id"),
                    *[element_field("element", name, dtype).alias(name) for name, dtype in fields])
            .where(F.col("Id").isNotNull())
            .select("Id", *[name for name, _ in fields], *keep))


def json_payload_table(messages: DataFrame, fields: list[tuple[str, str]] | None = None, value: str = "value",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON object in the message values, with one column per payload field.

    Without ``fields`` the field set and types are inferred from every payload
    first (numbers with fractions read as doubles, integers as 64-bit, mixed or
    nested values as text), the way a reader inferring JSON would.  A missing
    field gives null.
    """
    if fields is None:
        fields = sorted(infer_payload_fields(messages, value).items())
    objects = payload_objects(messages, value, keep)
    return objects.select(*keep, *[element_field("element", name, dtype).alias(name) for name, dtype in fields])


def hotel_table(messages: DataFrame, infer: bool = True, value: str = "value") -> DataFrame:
    """The hotel dimension: ``Id``, a 64-bit integer, and the seven hotel fields.

    With ``infer`` each field has the type inferred from every payload, so coordinates sent as words stay
    readable as text; only coordinates that are all whole numbers are read as doubles.  A topic whose payloads
    have no ``Id`` field at all cannot be joined to bookings and is reported as an error rather than
    silently keeping every booking.
    """
    if not infer:
        return hotel_rows(messages, value=value)
    found = infer_payload_fields(messages, value, HOTEL_COLUMNS)
    if "Id" not in found:
        raise ValueError("no hotel payload carries an Id field; the hotel topic is empty or unreadable")
    types = [(name, found.get(name, usual)) for name, usual in HOTEL_FIELDS]
    fields = [(name, usual if (inferred, usual) == ("bigint", "double") else inferred) for (name, inferred), (_, usual) in zip(types, HOTEL_FIELDS)]
    return hotel_rows(messages, fields, value)


def _has_hotel(elements: Column) -> Column:
    return F.exists(elements, lambda e: is_object(e) & element_id(e).isNotNull())


def hotel_message_rejects(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages that yield no hotel row, with the reason, identified by partition and offset.

    Reasons: ``tombstone`` (null value), ``unparseable`` (not UTF-8, or not JSON
    once wrapped in brackets), ``empty`` (no element, e.g. a blank value) and
    ``no_id`` (no element is an object with an integer ``Id``).
    """
    elements = payload_elements(value)
    reason = (F.when(F.col(value).isNull(), F.lit("tombstone"))
              .when(elements.isNull(), F.lit("unparseable"))
              .when(F.size(elements) == 0, F.lit("empty"))
              .when(~_has_hotel(elements), F.lit("no_id")))
    return (messages.select("partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def hotel_republish_changes(hotels: DataFrame) -> DataFrame:
    """Per hotel published more than once: its copies, and what differs between them.

    Text is compared exactly and coordinates as numbers; a null differs from any value.  Smallest
    and largest values tell whether there are several, so copies are combined before the shuffle.
    """
    def changed(field: str) -> Column:
        some_null = (F.count(field) > 0) & (F.count(field) < F.count(F.lit(1)))
        return F.coalesce(F.min(field) != F.max(field), F.lit(False)) | some_null
    return (hotels.groupBy("Id")
            .agg(F.count(F.lit(1)).alias("copies"), changed("Name").alias("name_changed"), changed("Country").alias("country_changed"),
                 changed("City").alias("city_changed"), changed("Address").alias("address_changed"),
                 (changed("Latitude") | changed("Longitude")).alias("coordinates_changed"))
            .where(F.col("copies") >= 2))


def repeated_hotel_records(hotels: DataFrame) -> DataFrame:
    """Ids published more than once: how many rows each has and how many distinct versions.

    Versions compare all seven fields exactly, two nulls being equal.  Two
    aggregations keep the work spread out even when one hotel is republished
    very often.
    """
    fields = [name for name, _ in HOTEL_FIELDS]
    per_version = hotels.groupBy("Id", *fields).agg(F.count(F.lit(1)).alias("rows"))
    return (per_version.groupBy("Id")
            .agg(F.sum("rows").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2)
            .select("Id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint")))
