"""Column expressions over message-broker payloads.

Broker rows carry the payload as bytes. These helpers decode it, classify it
as a JSON object and pull typed fields out of it, all with Spark's built-in
UTF-8, JSON and VARIANT expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload: Column | str) -> Column:
    """Bytes decoded as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def byte_length(payload: Column | str) -> Column:
    """Number of payload bytes, 0 for a null payload."""
    return F.coalesce(F.octet_length(_col(payload)), F.lit(0)).cast("bigint")


def _strip_json_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def parse_json_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it is one JSON object, else null.

    Only JSON white space may surround the object: a byte-order mark,
    truncated JSON, text after the object, arrays, scalars and ``null`` all
    give null.
    """
    t = _col(text)
    stripped = _strip_json_whitespace(t)
    # The parser stops after the first value and ignores what follows. Inside an
    # array that ends with the text's own hash, nothing can follow unnoticed.
    mark = F.md5(t)
    array = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    parsed = F.try_variant_get(array, "$[0]", "variant")
    is_object = (
        stripped.startswith("{")
        & stripped.endswith("}")
        & F.schema_of_variant(parsed).startswith("OBJECT")
        & (F.try_variant_get(array, "$[1]", "string") == mark)
    )
    return F.when(is_object, parsed)


def json_field_types(text: Column | str) -> Column:
    """``(field, json_type)`` of every top-level field when the text is one JSON object, else null.

    Types are string, integer (no fraction or exponent), decimal, boolean,
    null, object and array. A repeated field name counts once. Integers of
    more than 38 digits are called decimal.
    """
    t = _col(text)
    # The hash of the text comes after it, so nothing can follow the object unnoticed.
    mark = F.md5(t)
    wrapped = F.concat(F.lit('{"fields":'), t, F.lit(',"mark":"'), mark, F.lit('"}'))
    parsed = F.from_json(wrapped, "fields map<string,variant>, mark string", {"allowNonNumericNumbers": "false"})
    kind = lambda field: F.coalesce(F.schema_of_variant(F.element_at(parsed["fields"], field)), F.lit("VOID"))

    def json_type(name: Column) -> Column:
        # Numbers beyond 18 digits are decimals without a fraction in VARIANT.
        whole = (name == "BIGINT") | name.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
        found = F.when(whole, "integer").when(name.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal")
        for start, called in {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}.items():
            found = found.when(name.startswith(start), called)
        return found

    types = F.transform(F.array_distinct(F.map_keys(parsed["fields"])), lambda f: F.struct(f.alias("field"), json_type(kind(f)).alias("json_type")))
    return F.when((parsed["mark"] == mark) & (F.size(F.json_object_keys(wrapped)) == 2), types)


def variant_field_kind(obj: Column, field: str) -> Column:
    """The VARIANT type name of ``obj.field``: BIGINT, STRING, VOID, ... or null.

    Null when the field is absent; VOID when it holds JSON null. Field names
    are matched exactly, case included.
    """
    path = "$." + field
    return F.schema_of_variant(F.variant_get(obj, path, "variant"))


def json_payload(*columns: Column | str) -> Column:
    """The columns as one JSON object, UTF-8 encoded bytes, for a message payload.

    Field names are the column names; the text has no spaces, and a null
    value leaves its field out, as Spark's JSON writer does.
    """
    return F.encode(F.to_json(F.struct(*[_col(c) for c in columns])), "UTF-8")


def number_as_written(text: Column | str, field: str, value: Column) -> Column:
    """``value``, the text of a JSON number, as it stands in ``text`` (``94.50`` rather than ``94.5``)."""
    literal = F.regexp_extract(_col(text), rf'"{field}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)', 1)
    same = literal.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"[.eE]") & same, literal).otherwise(value)
