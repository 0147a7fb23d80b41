"""Reading heartbeat bodies: the fixed-schema parse and the reasons it fails.

A heartbeat body is UTF-8 JSON ``{"machine_name": ..., "machine_time": ...}``.
Parsing follows ``from_json`` against that fixed schema: a JSON string field
is taken as is, any other JSON value as its JSON text, and anything that is
not one readable JSON object gives NULL fields.  Bytes that are not valid
UTF-8 are treated as unreadable rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.schemas import HEARTBEAT_BODY_DDL

# Reasons a heartbeat message yields no machine name, in the order they are tested.
NULL_BODY = "null_body"
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_MACHINE_NAME = "no_machine_name"
BAD_BEAT_REASONS = (NULL_BODY, NOT_UTF8, NOT_JSON, NOT_OBJECT, NO_MACHINE_NAME)


def body_text(body="body") -> Column:
    """The message body viewed as text (bytes reinterpreted as UTF-8)."""
    return _c(body).cast("string")


# A quote is a double quote, and NaN is no number.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _alone(text: Column) -> Column:
    """Whether nothing but one value stands in the text, given that a value starts it."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def _wrapped(text: Column, kind: str) -> Column:
    """The text read as a field of an object, which makes anything behind the value an error."""
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {kind}", STRICT_JSON).getField("v")


def parse_object(text: Column, fields: str) -> Column:
    """The ``fields`` (as in a table definition) of a text holding one JSON object, else NULL."""
    return F.when(F.is_valid_utf8(text) & _alone(text), _wrapped(text, f"STRUCT<{fields}>"))


def parse_map(text: Column) -> Column:
    """The top-level values of a text holding one JSON object, as text by key."""
    return _wrapped(text, "MAP<STRING, STRING>")


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value."""
    return F.coalesce(_alone(text) & (_wrapped(text, "STRING").isNotNull() | (F.trim(text) == "null")), F.lit(False))


def heartbeat_struct(body="body") -> Column:
    """Parse a heartbeat body into ``struct<machine_name, machine_time>``.

    The struct is NULL (or has NULL fields) for a NULL body, bytes that are
    not UTF-8, text that is not JSON, JSON null and non-objects.
    """
    return parse_object(body_text(body), HEARTBEAT_BODY_DDL)


def machine_name_once(body="body") -> Column:
    """The column ``machine_name`` read from a body; NULL when none can be read.

    It comes from a generator, below which Spark does not push a later filter
    on the name: that would parse every body twice.
    """
    return F.explode(F.array(heartbeat_struct(body).getField("machine_name"))).alias("machine_name")


def bad_beat_reason(body="body", machine_name="machine_name") -> Column:
    """Why no machine name could be read from a body; NULL when one was read."""
    text = body_text(body)
    return (
        F.when(_c(machine_name).isNotNull(), F.lit(None).cast("string"))
        .when(_c(body).isNull(), F.lit(NULL_BODY))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(~is_json(text), F.lit(NOT_JSON))
        .when(F.json_object_keys(text).isNotNull(), F.lit(NO_MACHINE_NAME))
        .otherwise(F.lit(NOT_OBJECT))
    )


def top_level_fields(body="body") -> Column:
    """Sorted distinct top-level keys of a body holding one JSON object, else NULL."""
    text = body_text(body)
    keys = F.json_object_keys(text)
    return F.when(F.is_valid_utf8(text) & keys.isNotNull() & is_json(text), F.array_sort(F.array_distinct(keys)))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
