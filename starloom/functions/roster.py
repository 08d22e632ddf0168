"""Roster payload fields and report lines as column expressions.

A body is parsed once into a VARIANT with ``try_parse_json`` (NULL for anything
that is not valid JSON). Field types are then read from the variant itself, so a
JSON string ``"12"`` is not taken for the integer 12 and a number is not taken for a
name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import PEOPLE_TYPE

# The payload used when a fetch or its body is unusable: it reports 12 people but
# lists these two, both on the ISS.
FALLBACK_NUMBER = 12
FALLBACK_PEOPLE = (
    ("ISS", "Marco Alain Sieber"),
    ("ISS", "Claude Nicollier"),
)

# The constant greeting that ends every person line.
GREETING = "Hello! :)"

# First failure that makes a payload fall back, in the order they are tested.
TRANSPORT_ERROR = "transport_error"
HTTP_STATUS = "http_status"
MALFORMED_BODY = "malformed_body"
MISSING_FIELD = "missing_field"
OK = "ok"


def parse_body(body: str | Column = "body") -> Column:
    """The body as a VARIANT, NULL when it is NULL or anything but one JSON value.

    The parser ignores text after a value. The body is therefore parsed as the first of
    two list items, and counts only if the second, its own digest, is found in its place.
    """
    b = F.col(body) if isinstance(body, str) else body
    digest = F.md5(b)
    parsed = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"'), digest, F.lit('"]')))
    whole = F.filter(F.array(parsed), lambda v: F.try_variant_get(v, "$[1]", "string") == digest)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def int_field(v: Column, path: str) -> Column:
    """The field when it is a JSON integer within int range, else NULL."""
    return F.when(_type_of(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL (numbers are not converted)."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def people_field(v: Column, path: str = "$.people") -> Column:
    """The list as ``array<struct<craft,name>>`` when it is a JSON array, else NULL.

    An element that is not an object, or a field that is missing, null or not a
    string, gives NULL in that place.
    """
    items = F.try_variant_get(v, path, "array<variant>")
    return F.transform(
        items,
        lambda e: F.struct(string_field(e, "$.craft").alias("craft"), string_field(e, "$.name").alias("name")),
    ).cast(PEOPLE_TYPE)


def fallback_people() -> Column:
    return F.array(
        *[F.struct(F.lit(craft).alias("craft"), F.lit(name).alias("name")) for craft, name in FALLBACK_PEOPLE]
    ).cast(PEOPLE_TYPE)


def person_line(person: Column, greeting: str = GREETING) -> Column:
    """The greeting line of one person; NULL when name or craft is missing."""
    return F.concat(
        person.getField("name"),
        F.lit(" is in space flying on the "),
        person.getField("craft"),
        F.lit("! "),
        F.lit(greeting),
    )


def count_line(number: Column) -> Column:
    """The headcount line from the reported number, in plain decimal."""
    return F.concat(number.cast("string"), F.lit(" people are in space!"))
