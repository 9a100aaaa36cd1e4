"""Strict JSON parsing and typed field access using Spark's variant type.

These functions never raise on bad input: values that do not match the requested type become null.

A variant would store numbers with an exponent or very high precision as doubles. To preserve
precision they are encoded as tagged strings, so use this module to read or serialize documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from spreadwatch.functions.costly import with_columns_no_pushdown, repartition_if_small
from spreadwatch.schemas import PRICE_TYPE

# Sentinel that cannot occur in the input. Tags string-encoded numbers and the end of a document.
_NUMBER_MARKER = f"#{uuid.uuid4().hex}#"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Match the next number outside a string literal that could lose precision, plus preceding text.
_INEXACT_NUMBER_LOOKAHEAD = r"(?=[\d.]++[eE]|[\d.]{39})"
_NEXT_INEXACT_NUMBER = (
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?+(?!{_INEXACT_NUMBER_LOOKAHEAD})[\d.]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)

# Spark's cast accepts non-ASCII digits and raises on very large exponents, even with ``try_cast``.
_MANTISSA = r"^ *[+-]?(\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"{_MANTISSA} *\z"
_EXPONENT_NUMBER = rf"{_MANTISSA}[eE]([+-]?\d++) *\z"


def with_parsed_json(
    df: DataFrame, json_col: Column | str, name: str = "document", kind: str = "variant"
) -> DataFrame:
    """Add ``json_col`` parsed as ``kind``; null unless it is exactly one JSON value of that type.

    Spark's parser ignores trailing content, so the text is wrapped in an array whose next
    element must be a sentinel. Spark also rejects duplicate keys, although JSON allows them.
    Unless already configured, the session is set to keep the last value for each key.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)
    tagged_json = regexp_replace(
        json_col, _NEXT_INEXACT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    wrapped = try_parse_json(
        concat(lit("["), tagged_json, lit(f',"{_NUMBER_MARKER}"]'))
    )
    has_sentinel = try_variant_get(name, "$[1]", "string") == _NUMBER_MARKER
    document = when(has_sentinel, try_variant_get(name, "$[0]", kind))
    return with_columns_no_pushdown(
        repartition_if_small(df).withColumn(name, wrapped), {name: document}
    )


def get_json_member(value: Column, key: str | int) -> Column:
    """Return an object field or array element. JSON null is preserved; missing is SQL null."""
    path = f"$[{key}]" if isinstance(key, int) else f"$.{key}"
    return try_variant_get(value, path, "variant")


def to_json_lossless(value: Column | str) -> Column:
    """Serialize a parsed value, or a struct of parsed values, to JSON without losing precision."""
    return regexp_replace(to_json(value), f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def field_text(value: Column, name: str) -> Column:
    """Return a field of any type as unquoted text; null if it is missing or JSON null."""
    return replace(try_variant_get(value, f"$.{name}", "string"), lit(_NUMBER_MARKER))


def field_string(value: Column, name: str) -> Column:
    """Return a field if it is a JSON string, otherwise null."""
    text = try_variant_get(value, f"$.{name}", "string")
    is_string = schema_of_variant(get_json_member(value, name)) == "STRING"
    return when(is_string & ~text.startswith(_NUMBER_MARKER), text)


def parse_numeric_field(value: Column, name: str, kind: str = PRICE_TYPE) -> Column:
    """Parse a quoted or unquoted numeric field; see ``parse_number``."""
    return parse_number(field_text(value, name), kind)


def parse_number(text: Column, kind: str = PRICE_TYPE) -> Column:
    """Parse plain or scientific notation as a decimal (half-up); null if invalid or too large."""
    exponent = regexp_extract(text, _EXPONENT_NUMBER, 2).try_cast("double")
    # An exponent beyond this magnitude shifts every digit outside a decimal's 38-digit range.
    max_exponent = length(text) + 40
    return (
        when(text.rlike(_PLAIN_NUMBER), text.try_cast(kind))
        .when(~text.rlike(_EXPONENT_NUMBER), None)
        .when(
            text.rlike("^[^1-9]*[eE]") | (exponent < -max_exponent), lit(0).cast(kind)
        )
        .when(exponent <= max_exponent, text.try_cast(kind))
    )


def is_json_object(document: Column, text: Column) -> Column:
    """Check whether ``text``, parsed into ``document``, is a JSON object."""
    return document.isNotNull() & text.rlike(r"^\s*\{")


def json_type(value: Column) -> Column:
    """Return the JSON type name of ``value``, or ``invalid`` for SQL null."""
    prefix = substring(schema_of_variant(value), 1, 4)
    names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    lookup = create_map(*(lit(text) for entry in names.items() for text in entry))
    type_name = coalesce(try_element_at(lookup, prefix), lit("number"))
    is_tagged_number = (prefix == "STRI") & value.try_cast("string").startswith(
        _NUMBER_MARKER
    )
    return (
        when(value.isNull(), "invalid")
        .when(is_tagged_number, "number")
        .otherwise(type_name)
    )
