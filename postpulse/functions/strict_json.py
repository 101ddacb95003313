"""Strictly typed access to JSON text through Spark's VARIANT type.

``from_json`` is permissive: it coerces 7 to a string and returns null for both missing and
malformed fields. A variant preserves each value's JSON type, so these cases can be distinguished.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

_END_SENTINEL = uuid.uuid4().hex

# Spark's parser rejects the entire document if any number or string exceeds its size limits.
_MAX_STRING_LENGTH = 20_000_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_OR_EXCESS_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+"?)|(\d{100})\d++'
_OVERSIZED_STRING_PATTERN = rf'\G((?:[^"]++|"{_JSON_CHAR_PATTERN}{{0,{_MAX_STRING_LENGTH}}}+")*+)"{_JSON_CHAR_PATTERN}++"'


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a variant for use with ``get``.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the text is
    wrapped in an array that ends with a random sentinel. The sentinel is the second element only
    if the text was exactly one value.

    If parsing fails, it is retried with numbers truncated to 100 digits and oversized strings
    replaced by ``false``. Those values then fail type checks without affecting other fields.
    """

    def parse(json_text: Column) -> Column:
        return try_parse_json(concat(lit("["), json_text, lit(f',"{_END_SENTINEL}"]')))

    sanitized = regexp_replace(text, _STRING_OR_EXCESS_DIGITS_PATTERN, "$1$2")
    sanitized = regexp_replace(sanitized, _OVERSIZED_STRING_PATTERN, "$1false")
    return coalesce(parse(text), parse(sanitized))


def get(document: Column, path: Column | str, ddl: str = "variant") -> Column:
    """Extract a path like ``.posts[2]`` as type ``ddl``; null if missing or the JSON is invalid."""
    is_well_formed = try_variant_get(document, "$[1]", "string") == _END_SENTINEL
    full_path = f"$[0]{path}" if isinstance(path, str) else concat(lit("$[0]"), path)
    return when(is_well_formed, try_variant_get(document, full_path, ddl))


def to_variant_schema(schema: StructType) -> str:
    """Return the DDL for a struct with the field names of ``schema``, each typed as variant."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in schema.names)}>"


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or overflow.

    Quoted numbers and numbers with a fraction or exponent aren't integers. An object becomes a
    struct whose fields are still variants; its keys are case-sensitive.
    """
    if isinstance(data_type, StructType):
        return value.try_cast(to_variant_schema(data_type))
    if isinstance(data_type, StringType):
        return when(schema_of_variant(value) == "STRING", value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        # Casting the JSON text is about twice as fast as casting the variant directly.
        return when(
            schema_of_variant(value) == "BIGINT", to_json(value).try_cast(data_type)
        )
    raise TypeError(f"records cannot have fields of type {data_type.simpleString()}")
