"""Strict JSON parsing and serialization, without the lenient defaults of Spark's parser."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    schema_of_variant,
    size,
    to_json,
    when,
)

from eventlens.functions.columns import let

CORRUPT_RECORD_COLUMN = "_unparsed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_INTEGER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)\z"
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_LONG_OVERFLOW_DIGITS = 20


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with ``from_json``, rejecting single quotes and unquoted ``NaN``."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def extract_top_level_fields(line: Column, keys: Sequence[str]) -> Column:
    """Extract the values of ``keys`` as strings from the JSON object at the start of ``line``.

    Strings are unescaped and other values are returned as JSON text. Duplicate keys use the last
    value. If there is no such object, the struct is null or has ``CORRUPT_RECORD_COLUMN`` set.
    """
    return parse_json(
        line, ", ".join(f"`{key}` string" for key in (*keys, CORRUPT_RECORD_COLUMN))
    )


def extract_fields_preserving_numbers(line: Column, keys: Sequence[str]) -> Column:
    """Call ``extract_top_level_fields``, quoting numeric values first to keep their exact text.

    The parser otherwise turns ``-0`` into ``0`` and round-trips fractions through a double.
    """

    def build_key_pattern(key: str) -> str:
        return "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in key)

    field_pattern = (
        rf'("(?:{"|".join(map(build_key_pattern, keys))})"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
    )
    return extract_top_level_fields(regexp_replace(line, field_pattern, '$1"$2"'), keys)


def is_integer(text: Column) -> Column:
    """Check whether a string is a JSON number without a fraction or an exponent."""
    return text.rlike(_INTEGER_PATTERN)


def parse_bigint(text: Column) -> Column:
    """Parse a JSON number as a bigint, truncating toward zero; null if invalid or on overflow."""
    integer_case = when(is_integer(text), text.try_cast("long"))
    return integer_case.when(text.rlike(_NUMBER_PATTERN), _truncate_toward_zero(text))


def _truncate_toward_zero(number: Column) -> Column:
    """Truncate by shifting the decimal point in the string, which is exact for any exponent."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, i) for i in range(1, 5)
    )
    digits = concat(integer_part, fraction)
    decimal_pos = length(integer_part) + coalesce(exponent.try_cast("double"), lit(0))
    n_digits = least(
        greatest(decimal_pos, lit(0)), length(digits) + _LONG_OVERFLOW_DIGITS
    )
    return concat(
        sign, lit("0"), rpad(digits, n_digits.cast("int"), lit("0"))
    ).try_cast("long")


def parse_document(text: Column, fields: str) -> Column:
    """Parse ``fields`` (a DDL list) from ``text``; null unless it is exactly one JSON object.

    A field with a type mismatch becomes null without affecting other fields. The parser ignores
    trailing content, so the text is wrapped in an array and followed by a sentinel element that
    must also parse correctly.
    """
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":true}]}'))

    def parse_wrapped(item_fields: str) -> Column:
        return parse_json(
            wrapped,
            f"items array<struct<{item_fields}>>, {CORRUPT_RECORD_COLUMN} string",
        )

    def extract_document(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = (size(items) == 2) & get(items, 1)["_end"]
        well_formed = (
            parsed[CORRUPT_RECORD_COLUMN].isNull()
            | parse_wrapped("_end string")[CORRUPT_RECORD_COLUMN].isNull()
        )
        return when(has_sentinel & well_formed, get(items, 0))

    return let(parse_wrapped(f"{fields}, _end boolean"), extract_document)


def build_nested_ddl(types_by_path: Mapping[str, str]) -> str:
    """Build a nested DDL field list from a mapping of dotted paths to data types."""
    leaf_fields, nested_types = [], {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested_types.setdefault(name, {})[subpath] = data_type
        else:
            leaf_fields.append(f"`{name}` {data_type}")
    struct_fields = [
        f"`{name}` struct<{build_nested_ddl(children)}>"
        for name, children in nested_types.items()
    ]
    return ", ".join(leaf_fields + struct_fields)


def string_value(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_literal(value: Column) -> Column:
    """JSON-encode a string or number, escaping only quotes, backslashes and control characters."""
    return btrim(to_json(array(value)), lit("[]"))
