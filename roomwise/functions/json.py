"""Decoding of JSON message bodies with explicit schemas.

``from_json`` in PERMISSIVE mode with a corrupt-record column gives the decoding rules the
feeds need: a field of the wrong JSON type (for example a quoted number) becomes null and
marks the record corrupt while the other fields keep their values, the bare literal NaN
reads as NaN, and a body that does not parse gives nulls everywhere.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# Numbers that the feeds may hold and strict JSON lacks, after what may stand before a value.
_NOT_STRICT = r"([:\[,]\s*)[+-]?(?:NaN|INF|Infinity)\b"
_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse text with ``schema``; the result has an extra corrupt-record field.

    The whole struct is null for an empty body.
    """
    return F.from_json(
        body,
        with_corrupt_field(schema),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"},
    )


def is_corrupt(parsed: Column) -> Column:
    """True when the body is not one JSON object or a present field has the wrong type."""
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()


def is_one_object(body: Column) -> Column:
    """True for a body that is one complete JSON object and nothing else.

    The parser stops after the first object. Inside an array it has to read the whole body.
    """
    objects = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(_ANY_OBJECT), {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(objects) == 1) & objects[0].isNotNull(), F.lit(False))


def is_unparsable(body: Column, parsed: Column, nested: Column | None = None) -> Column:
    """True when the body is not one complete JSON object.

    A body that parsed and whose first closing brace is its last character holds nothing else; with an
    object in it (``nested``, null if it has none), the same holds for the last two. Only others are
    parsed a second time.
    """
    first, last = F.instr(body, "}"), F.length(body)
    closed = first == last
    if nested is not None:
        closed = closed | (nested.isNotNull() & (first == last - 1) & body.endswith("}"))
    return F.when(~is_corrupt(parsed) & closed, F.lit(False)).otherwise(~(body.rlike(r"\}\s*\z") & is_one_object(body)))


def is_text(body: Column, field: str) -> Column:
    """Whether the field at a JSON path is text, rather than another value; null if it is null or missing."""
    value = F.try_variant_get(F.try_parse_json(F.regexp_replace(body, _NOT_STRICT, "$1null")), field, "variant")
    return F.nullif(F.schema_of_variant(value), F.lit("VOID")) == "STRING"


def body_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become replacement characters."""
    return F.make_valid_utf8(value.cast("string"))
