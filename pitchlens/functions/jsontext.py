"""Strictly typed JSON decoding on top of Spark's VARIANT type.

Request bodies and bus records are JSON objects whose fields must have exact
JSON types: a number sent as a string, or a string sent as a number, rejects
the whole document. ``from_json`` coerces such values silently, so documents
are parsed to VARIANT and each field's JSON type is checked with
``schema_of_variant`` before it is extracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_object(text: Column) -> Column:
    """VARIANT of a text holding exactly one JSON object, else null.

    Rejected: invalid JSON, repeated keys, non-objects, and trailing content
    after the object. The parser stops at the end of the first value, so the
    text is parsed as the first element of an array whose second is the text's
    own digest; anything that ends the object or the array early displaces it.
    """
    opens = text.rlike(r"\A[ \t\r\n]*\{")
    closes = text.rlike(r"\}[ \t\r\n]*\z")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)
    # A single JSON value whose text starts with '{' is an object.
    ok = opens & closes & single & first.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), first)


def null_as_empty(text: Column) -> Column:
    """The text, or ``{}`` where it is just ``null``: a document without any field."""
    return F.when(text.rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z"), F.lit("{}")).otherwise(text)


def field(obj: Column, name: str) -> Column:
    """The VARIANT value of a top-level field (SQL null when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, VOID (null), OBJECT<...>, ..."""
    return F.schema_of_variant(value)


def is_string_or_null(value: Column) -> Column:
    t = json_type(value)
    return value.isNull() | t.isin("STRING", "VOID")


def is_integer_or_null(value: Column) -> Column:
    t = json_type(value)
    return value.isNull() | t.isin("VOID", *_INTEGER_TYPES)


def is_object_or_null(value: Column) -> Column:
    t = json_type(value)
    return value.isNull() | (t == "VOID") | t.startswith("OBJECT")


def as_string(value: Column, default: str | None = "") -> Column:
    """String of a STRING-typed VARIANT; ``default`` when absent or JSON null."""
    s = F.try_variant_get(value, "$", "string")
    return s if default is None else F.coalesce(s, F.lit(default))


def as_long(value: Column, default: int | None = 0) -> Column:
    n = F.try_variant_get(value, "$", "bigint")
    return n if default is None else F.coalesce(n, F.lit(default).cast("bigint"))


def as_object_text(value: Column) -> Column:
    """JSON text of an OBJECT-typed VARIANT; null when absent or JSON null."""
    return F.when(json_type(value).startswith("OBJECT"), F.to_json(value))


def typed_fields_ok(obj: Column, spec: dict[str, str]) -> Column:
    """True when every field in ``spec`` (name -> 'string'|'integer'|'object') has its type."""
    checks = {
        "string": is_string_or_null,
        "integer": is_integer_or_null,
        "object": is_object_or_null,
    }
    ok = F.lit(True)
    for name, kind in spec.items():
        ok = ok & checks[kind](field(obj, name))
    return ok


def settle(df):
    """Evaluate every column of ``df`` once before later projections use them.

    Decoders derive many output columns from the same validity flags and
    parsed document; if the optimizer merged the stacked projections it would
    copy those expressions into every column. Passing the row through a
    one-element ``inline`` (a generator, which projections are not merged
    across) keeps each expression evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
