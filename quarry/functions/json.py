"""JSON response bodies as Spark ``VARIANT`` values.

Bodies are parsed once with ``try_parse_json`` (NULL for malformed text), and members are read
with ``try_variant_get`` so a wrong type yields NULL instead of failing the job. All of it stays
inside the JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Outcome labels of a staged response, in the order they are tested.
ACCEPTED = "accepted"
NOT_ARRAY = "not_array"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"
NO_RESPONSE = "no_response"
OVERSIZED = "oversized"
UNUSABLE = (HTTP_ERROR, NO_RESPONSE, MALFORMED, OVERSIZED)

#: Bytes from which Spark no longer parses a text into a variant.
SIZE_LIMIT = 128 * 1024 * 1024


def parse_body(body: Column | str) -> Column:
    """Parse JSON text into a variant; malformed or NULL text gives NULL.

    An object may repeat a member name, as JSON allows; the last one counts. Spark has a session
    setting for that, which is switched on here for sessions that others have built.
    """
    if session := SparkSession.getActiveSession():
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """The variant as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def elements(v: Column, object_members: bool = True) -> Column:
    """Elements of a body: items of a top-level array, or (optionally) member values of an object."""
    arr = as_array(v)
    if object_members:
        return F.coalesce(arr, F.map_values(as_object(v)))
    return arr


def outcome(status: Column, v: Column, body: Column) -> Column:
    """Classify a response: accepted, not_array, malformed, http_error or no_response; oversized if
    its body is too large to be parsed."""
    return (
        F.when(status.isNull(), F.lit(NO_RESPONSE))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(v.isNull() & (F.octet_length(body) >= SIZE_LIMIT), F.lit(OVERSIZED))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(as_array(v).isNull(), F.lit(NOT_ARRAY))
        .otherwise(F.lit(ACCEPTED))
    )


def text(v: Column, path: str) -> Column:
    """Member as text; missing or JSON null gives NULL (objects and arrays come back as JSON text)."""
    return F.try_variant_get(v, path, "string")


def number(v: Column, path: str) -> Column:
    """Member as a double; numbers and numeric text convert, anything else gives NULL."""
    return F.try_variant_get(v, path, "double")


def integer_id(v: Column, path: str = "$.id") -> Column:
    """Member read as text and converted to bigint, NULL when missing, JSON null or not an integer."""
    return text(v, path).try_cast("bigint")


def member(v: Column, path: str) -> Column:
    """Member as a variant; NULL when the path is missing."""
    return F.variant_get(v, path, "variant")


def is_missing(v: Column, path: str) -> Column:
    """True when the member is absent or JSON null."""
    m = member(v, path)
    return m.isNull() | F.is_variant_null(m)


def kind(v: Column, path: str) -> Column:
    """Upper-case JSON kind of a member: OBJECT, ARRAY, STRING, BOOLEAN, NULL or a numeric type name."""
    return F.regexp_extract(F.schema_of_variant(member(v, path)), r"^([A-Z]+)", 1)


# Kinds ``schema_of_variant`` reports for JSON numbers.
NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")
