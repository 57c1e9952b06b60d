"""JSON message encoding and strict decoding, as column expressions.

A message is ``{"createTime": text, "number": 32-bit integer, "threadName": text}``. Encoding
writes the fields in that (alphabetical) order with no spaces. Decoding uses Spark's VARIANT
parser, which keeps JSON types, so a field of the wrong type (``"number": "7"``) is detected
instead of being silently coerced or nulled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.text import format_timestamp_text

MESSAGE_FIELDS = ("threadName", "number", "createTime")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_message(thread_name: Column | str, number: Column | str,
                   created_at: Column | str) -> Column:
    """The JSON text ``{"createTime":"yyyy-MM-dd HH:mm:ss","number":n,"threadName":"..."}``."""
    return F.to_json(F.struct(
        format_timestamp_text(created_at).alias("createTime"),
        _col(number).cast("int").alias("number"),
        _col(thread_name).cast("string").alias("threadName")))


_FIELDS_TYPE = "struct<threadName: variant, number: variant, createTime: variant>"


def _absent_or(field: Column, ok: Column) -> Column:
    return field.isNull() | F.is_variant_null(field) | ok


def parse_alone(value: Column | str) -> Column:
    """The text parsed as an array that holds it as the only element; null if it is no single JSON value.

    Spark's parser stops after one value and ignores what follows. Inside an array anything behind the
    value is malformed or a second element, unless the text itself closes the array. That takes a
    bracket, and then the text can't close an object as well.
    """
    text = _col(value).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    inside = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
    return F.when(alone & F.coalesce(inside, F.lit(True)), listed)


def parse_message_fields(value: Column | str) -> Column:
    """The three message fields of a JSON object value, each still a VARIANT.

    Null when the value is no JSON, or JSON but not an object. Unknown fields are never looked at.
    """
    return F.try_variant_get(parse_alone(value), "$[0]", _FIELDS_TYPE)


def json_text_field(value: Column | str, name: str) -> Column:
    """The text of field ``name`` of a JSON object; null for other values and other field types."""
    field = F.try_variant_get(parse_alone(value), f"$[0].{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode_message(value: Column | str, fields: Column | str | None = None) -> Column:
    """``struct<ok, threadName, number, createTime>`` decoded from a binary or string value.

    ``ok`` is false for malformed JSON, a non-object, or a field of the wrong JSON type (a
    number that is not an integer within 32 bits, a non-string name or time). A null value and
    the text ``null`` are accepted and give null fields. Missing fields are null; unknown fields
    are ignored. ``fields`` may name a column already holding ``parse_message_fields(value)``.
    """
    text = _col(value).cast("string")
    fields = parse_message_fields(value) if fields is None else _col(fields)
    name, number, created = fields["threadName"], fields["number"], fields["createTime"]
    number_value = F.try_variant_get(number, "$", "int")
    types_ok = (_absent_or(name, F.schema_of_variant(name) == "STRING")
                & _absent_or(number, F.schema_of_variant(number).isin(*_INTEGER_TYPES)
                             & number_value.isNotNull())
                & _absent_or(created, F.schema_of_variant(created) == "STRING"))
    no_message = text.isNull() | (text == "null")
    ok = no_message | F.coalesce(fields.isNotNull() & types_ok, F.lit(False))
    decoded = ok & ~no_message
    return F.struct(
        ok.alias("ok"),
        F.when(decoded, F.variant_get(name, "$", "string")).alias("threadName"),
        F.when(decoded, number_value).alias("number"),
        F.when(decoded, F.variant_get(created, "$", "string")).alias("createTime"))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_field_types(value: Column | str) -> Column:
    """``array<struct<field, json_type>>`` of a JSON object's own fields, each pair once.

    ``json_type`` is string, number, boolean, null, object or array. Null for values that are not
    one JSON object as a whole. The object may repeat a field: as a map, unlike a
    variant, it keeps all copies. Values with repeats inside nested objects are left out.
    """
    text = _col(value).cast("string")
    fields = "map<string, variant>"
    # As in parse_alone: no text behind the object can close an array as well as an object.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{fields}>", _STRICT)
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"map<string, {fields}>", _STRICT)

    def typed(entry: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        name = (F.when(entry["value"].isNull() | (kind == "VOID"), "null")
                .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number"))
        return F.struct(entry["key"].alias("field"), name.alias("json_type"))

    alone = (F.size(listed) == 1) & F.map_values(inside)[0].isNotNull() & text.rlike(r"^\s*\{")
    return F.when(alone, F.array_distinct(F.transform(F.map_entries(listed[0]), typed)))
