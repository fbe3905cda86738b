"""Column expressions for encoding and decoding Avro JSON.

Avro JSON differs from plain JSON in two ways: a non-null union value is wrapped in its branch's
name, as in ``{"string":"x"}``, and bytes are written as the characters U+0000 to U+00FF.
"""

import operator
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    concat,
    decode,
    encode,
    forall,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    udf,
    when,
)

from eventlens.avro_recursion import is_link, linked, node_types, true_name
from eventlens.avro_schema import (
    Schema,
    branches,
    column_names,
    element,
    is_recursive,
    kind,
    spark_type,
    type_name,
)
from eventlens.functions.avro_values import as_union, union_members
from eventlens.functions.columns import let
from eventlens.functions.json_text import json_literal, parse_json

_BYTES_CHARSET = "ISO-8859-1"

# Spark's parser returns "1" for both 1 and "1". Prefix every string and key before parsing to
# distinguish the two.
_STRING_PREFIX = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# A link is encoded as an object with a duplicate key, which never occurs in a real value.
_LINK_KEY = "@"
_LINK = re.compile(r'\{\s*"@" ?: ?(\d+),\s*"@" ?: ?\d+\n?( *)\}')
# Cap indentation so that output size does not grow quadratically with nesting depth.
_MAX_INDENT = 1000


def to_avro_json(value: Column, schema: Schema, *, indented: bool = False) -> Column:
    """Encode a value as an Avro JSON string.

    Fields follow schema order and map keys are sorted ascending, so equal values produce identical
    JSON. Values of a recursive schema must use the ``flatten_schema`` layout.
    """
    if is_recursive(schema):
        return _encode_recursive(value, schema, indented)
    encoded = _encode_value(value, schema)
    if kind(schema) not in ("record", "union", "array", "map"):
        return json_literal(encoded)
    options = {"ignoreNullFields": "true", "pretty": str(indented).lower()}
    return coalesce(to_json(encoded, options), lit("null"))


def from_avro_json(text: Column, schema: Schema) -> Column:
    """Decode Avro JSON into ``struct<value>``, or null if it does not match the schema.

    The text must be one JSON value with exactly the declared keys and types at every level. Key
    order and whitespace are ignored. For duplicate keys, the last value is used.
    """
    prefixed = regexp_replace(text, _JSON_STRING, f'"{_STRING_PREFIX}$1')
    envelope = concat(lit('{"value":'), prefixed, lit(',"end":0}'))

    def decode_envelope(members: Column) -> Column:
        no_trailing_data = map_keys(members) == lit(["value", "end"])
        return when(
            no_trailing_data, let(members["value"], lambda v: _decode(v, schema))
        )

    return let(_parse_members(envelope), decode_envelope)


def _encode_recursive(flattened: Column, schema: Schema, indented: bool) -> Column:
    """Encode each node natively in Spark. Only inlining the links needs a stack, and so a UDF."""

    def encode_node(node: Column) -> Column:
        members = union_members(node["value"], node_types(schema))
        texts = (
            (m, to_avro_json(m, record, indented=indented)) for record, m in members
        )
        return coalesce(*(when(member.isNotNull(), text) for member, text in texts))

    root = to_avro_json(flattened["value"], linked(schema), indented=indented)
    texts = array_prepend(transform(flattened["nodes"], encode_node), root)
    return udf(_inline_links, useArrow=True)(texts)


def _inline_links(texts: list[str]) -> str:
    """Return the root JSON, ``texts[0]``, with every link replaced by its node's JSON."""
    fragments, stack = [], [("0", "", "")]
    while stack:
        index, indent, suffix = stack.pop()
        if index is None:
            fragments.append(suffix)
            continue
        first, *rest = _LINK.split(
            texts[int(index)].replace("\n", "\n" + indent[:_MAX_INDENT])
        )
        fragments.append(first)
        stack += [(None, None, suffix), *reversed(list(batched(rest, 3)))]
    return "".join(fragments)


def _encode_value(value: Column, schema: Schema) -> Column:
    """Build a column that serializes to the value's Avro JSON when null fields are omitted."""
    match kind(schema):
        case "record" if is_link(schema):
            return struct(*[value["node"].alias(_LINK_KEY)] * 2)
        case "record":
            return struct(*_encode_fields(value, schema))
        case "union":
            wrapped = (
                when(member.isNotNull(), _encode_value(member, branch)).alias(
                    true_name(branch)
                )
                for branch, member in union_members(value, schema)
            )
            return when(value.isNotNull(), struct(*wrapped))
        case "array":
            return transform(value, lambda item: _encode_value(item, element(schema)))
        case "map":
            encoded = transform_values(
                value, lambda _, item: _encode_value(item, element(schema))
            )
            return map_from_entries(array_sort(map_entries(encoded), _compare_keys))
        case "bytes" | "fixed":
            return decode(value, _BYTES_CHARSET)
    return value


def _encode_fields(record: Column, schema: Schema) -> Iterator[Column]:
    """Encode each field, giving nullable ones a duplicate column that emits an explicit null."""
    for field, column in zip(schema["fields"], column_names(schema), strict=True):
        name, value = field["name"], record[column]
        yield _encode_value(value, field["type"]).alias(name)
        if "null" in branches(field["type"]):
            yield when(value.isNull(), F.parse_json(lit("null"))).alias(name)


def _compare_keys(a: Column, b: Column) -> Column:
    return when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)


def _decode(text: Column, schema: Schema) -> Column:
    """Decode ``text``, which is null for JSON null, prefixed for strings and raw JSON otherwise."""
    is_string = text.startswith(_STRING_PREFIX)
    content = _strip_string_prefix(text)
    match kind(schema):
        case "record":
            return let(
                _parse_members(text), lambda members: _decode_record(members, schema)
            )
        case "union":
            null = _wrap_if_valid(
                lit("null" in schema), lit(None).cast(spark_type(schema))
            )
            wrapped = let(
                _parse_members(text), lambda members: _decode_union(members, schema)
            )
            return when(text.isNull(), null).otherwise(wrapped)
        case "array":
            items = parse_json(when(text.startswith("["), text), "array<string>")
            return _decode_elements(items, element(schema))
        case "map":
            return let(
                _parse_members(text), lambda members: _decode_map(members, schema)
            )
        case "string":
            return _wrap_if_valid(is_string, content)
        case "enum":
            return _wrap_if_valid(is_string & content.isin(schema["symbols"]), content)
        case "bytes" | "fixed":
            quantifier = f"{{{schema['size']}}}" if kind(schema) == "fixed" else "*"
            is_valid = is_string & content.rlike(rf"\A[\x00-\xFF]{quantifier}\z")
            return _wrap_if_valid(is_valid, encode(content, _BYTES_CHARSET))
        case "boolean":
            return _wrap_if_valid(text.isin("true", "false"), text == "true")
        case "null":
            return _wrap_if_valid(text.isNull(), lit(None))
    is_non_finite = is_string & content.isin("NaN", "Infinity", "-Infinity")
    number = when(is_non_finite, content).otherwise(text).try_cast(spark_type(schema))
    return _wrap_if_valid(number.isNotNull(), number)


def _decode_record(members: Column, schema: Schema) -> Column:
    types = {field["name"]: field["type"] for field in schema["fields"]}

    def build_record(decoded: Column) -> Column:
        values = struct(*(decoded[name]["value"].alias(name) for name in types))
        return _wrap_if_valid(_all(decoded[name].isNotNull() for name in types), values)

    fields = struct(
        *(_decode_member(members, name, types[name]).alias(name) for name in types)
    )
    return when(_has_exact_keys(members, types), let(fields, build_record))


def _decode_union(members: Column, union: list) -> Column:
    def decode_branch(branch: Schema) -> Column:
        def wrap_in_union(decoded: Column) -> Column:
            return _wrap_if_valid(
                decoded.isNotNull(), as_union(decoded["value"], branch, union)
            )

        name = type_name(branch)
        decoded = let(_decode_member(members, name, branch), wrap_in_union)
        return when(_has_exact_keys(members, [name]), decoded)

    return coalesce(
        *(decode_branch(branch) for branch in union if branch != "null"), lit(None)
    )


def _decode_map(members: Column, schema: Schema) -> Column:
    keys = array_distinct(map_keys(members))
    values = _decode_elements(
        transform(keys, lambda key: _get_last_value(members, key)), element(schema)
    )
    names = transform(keys, _strip_string_prefix)
    return let(
        values,
        lambda v: _wrap_if_valid(v.isNotNull(), map_from_arrays(names, v["value"])),
    )


def _decode_elements(texts: Column, schema: Schema) -> Column:
    decoded = transform(texts, lambda text: _decode(text, schema))
    return let(
        decoded,
        lambda d: _wrap_if_valid(forall(d, lambda item: item.isNotNull()), d["value"]),
    )


def _decode_member(members: Column, name: str, schema: Schema) -> Column:
    return let(
        _get_last_value(members, lit(_STRING_PREFIX + name)),
        lambda text: _decode(text, schema),
    )


def _parse_members(text: Column) -> Column:
    """Parse a JSON object into a map, preserving key order and duplicate keys."""
    return parse_json(when(text.startswith("{"), text), "map<string,string>")


def _get_last_value(members: Column, key: Column) -> Column:
    position = array_position(reverse(map_keys(members)), key)
    return get(reverse(map_values(members)), position.cast("int") - 1)


def _has_exact_keys(members: Column, names: Iterable[str]) -> Column:
    expected = lit(sorted(_STRING_PREFIX + name for name in names)).cast(
        "array<string>"
    )
    return sort_array(array_distinct(map_keys(members))) == expected


def _strip_string_prefix(text: Column) -> Column:
    return substr(text, lit(len(_STRING_PREFIX) + 1))


def _wrap_if_valid(condition: Column, value: Column) -> Column:
    return when(condition, struct(value.alias("value")))


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
