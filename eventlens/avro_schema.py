"""Utilities for resolving and inspecting Avro schemas represented as parsed JSON.

A schema is a primitive type name, a list of union branches or a dict. ``resolve`` normalizes it to
the form the other functions expect: names are fully qualified and named type references are
inlined. The exception is a recursive reference, which is represented by a record without ``fields``.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

Schema = str | list | dict[str, Any]

_SPARK_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
_NAMED_KINDS = ("record", "enum", "fixed")
_ELEMENT_KEYS = {"array": "items", "map": "values"}
_LOGICAL_KEYS = ("logicalType", "precision", "scale")
_NAME = re.compile(r"[^\W\d]\w*")


class SchemaError(ValueError):
    """Raised when a schema is not valid Avro."""


def resolve(schema: Schema, *, logical_types: bool = True) -> Schema:
    """Normalize a schema, dropping docs, aliases and, optionally, logical types."""
    try:
        return _Resolver(logical_types).resolve(schema, namespace="")
    except (AttributeError, KeyError, RecursionError, TypeError) as error:
        raise SchemaError(f"malformed schema: {error!r}") from error


class _Resolver:
    def __init__(self, logical_types: bool) -> None:
        self._kept_keys = _LOGICAL_KEYS if logical_types else ()
        self._defined: dict[str, Schema] = {}
        self._unfinished: dict[str, Schema] = {}

    def resolve(self, schema: Schema, namespace: str) -> Schema:
        if isinstance(schema, str):
            return (
                schema if schema in _SPARK_TYPES else self._look_up(schema, namespace)
            )
        if isinstance(schema, list):
            union = [self.resolve(branch, namespace) for branch in schema]
            type_names = [type_name(branch) for branch in union]
            if (
                not type_names
                or "union" in type_names
                or len(set(type_names)) < len(type_names)
            ):
                raise SchemaError(f"invalid union of {type_names}")
            return union
        schema_kind = schema["type"]
        logical_attrs = {key: schema[key] for key in self._kept_keys if key in schema}
        if schema_kind in _NAMED_KINDS:
            return self._define(schema, namespace, logical_attrs)
        if schema_kind in _ELEMENT_KEYS:
            key = _ELEMENT_KEYS[schema_kind]
            return {"type": schema_kind, key: self.resolve(schema[key], namespace)}
        if logical_attrs and schema_kind in _SPARK_TYPES:
            return {"type": schema_kind, **logical_attrs}
        return self.resolve(schema_kind, namespace)

    def _look_up(self, name: str, namespace: str) -> Schema:
        for candidate in (_full_name(name, namespace), name):
            if definition := self._defined.get(candidate) or self._unfinished.get(
                candidate
            ):
                return definition
        raise SchemaError(f"type {name} is undefined")

    def _define(self, schema: dict, namespace: str, logical_attrs: dict) -> Schema:
        name = _full_name(schema["name"], schema.get("namespace", namespace))
        for part in name.split("."):
            _validate_names([part])
        resolved = {"type": schema["type"], "name": name}
        if "." not in name:
            resolved["namespace"] = ""
        if schema["type"] == "record":
            if "fields" not in schema:
                return self._unfinished[name]
            _validate_names([field["name"] for field in schema["fields"]])
            record_namespace, self._unfinished[name] = name.rpartition(".")[0], dict(
                resolved
            )
            resolved["fields"] = [
                self._field(field, record_namespace) for field in schema["fields"]
            ]
            if _always_contains(resolved, name):
                raise SchemaError(f"no value of {name} would ever end")
        elif schema["type"] == "enum":
            _validate_names(schema["symbols"])
            resolved["symbols"] = list(schema["symbols"])
        elif isinstance(schema["size"], int) and 0 <= schema["size"] < 2**31:
            resolved.update(size=schema["size"], **logical_attrs)
        else:
            raise SchemaError(f"invalid size of {name}")
        if self._defined.setdefault(name, resolved) != resolved:
            raise SchemaError(f"type {name} is defined in two ways")
        return resolved

    def _field(self, field: dict, namespace: str) -> dict:
        default = {"default": field["default"]} if "default" in field else {}
        return {
            "name": field["name"],
            "type": self.resolve(field["type"], namespace),
            **default,
        }


def _always_contains(record: dict, name: str) -> bool:
    child_records = (child for child in child_types(record) if kind(child) == "record")
    return any(
        child["name"] == name or _always_contains(child, name)
        for child in child_records
    )


def _full_name(name: str, namespace: str | None) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def _validate_names(names: list[str]) -> None:
    if len(set(names)) < len(names) or not all(map(_NAME.fullmatch, names)):
        raise SchemaError(f"invalid or repeated names in {names}")


def to_json(schema: Schema, *, defaults: bool = True) -> str:
    """Serialize a resolved schema. With defaults omitted, identical layouts give identical JSON."""
    defined = set()

    def serialize(node: Schema) -> Schema:
        node_kind = kind(node)
        if node_kind == "union":
            return [serialize(branch) for branch in node]
        if node_kind in _ELEMENT_KEYS:
            return {**node, _ELEMENT_KEYS[node_kind]: serialize(element(node))}
        if node_kind in _NAMED_KINDS:
            if node["name"] in defined:
                return node["name"]
            defined.add(node["name"])
        if node_kind == "record":
            return {
                **node,
                "fields": [serialize_field(field) for field in node["fields"]],
            }
        return node

    def serialize_field(field: dict) -> dict:
        return {
            **(field if defaults else {"name": field["name"]}),
            "type": serialize(field["type"]),
        }

    return json.dumps(serialize(schema), separators=(",", ":"))


def kind(schema: Schema) -> str:
    """Return the primitive type name, or one of record, enum, fixed, array, map and union."""
    if isinstance(schema, list):
        return "union"
    return schema if isinstance(schema, str) else schema["type"]


def type_name(schema: Schema) -> str:
    """Return the full name of a named type, or the ``kind`` of any other type."""
    return schema["name"] if kind(schema) in _NAMED_KINDS else kind(schema)


def element(schema: Schema) -> Schema:
    """Return an array's item type or a map's value type."""
    return schema[_ELEMENT_KEYS[kind(schema)]]


def branches(schema: Schema) -> list[Schema]:
    """Return a union's branches, or ``[schema]`` for any other type."""
    return schema if kind(schema) == "union" else [schema]


def non_null_branches(union: list) -> list[Schema]:
    """Return a union's non-null branches, or ``["null"]`` if there are none.

    A union with one non-null branch maps to that branch's Spark type. A union with several maps to
    a struct of ``member0``, ``member1``, ... in which only one field is set.
    """
    return [branch for branch in union if kind(branch) != "null"] or ["null"]


def child_types(schema: Schema) -> list[Schema]:
    """Return a record's field types, a union's branches or a collection's element type."""
    if kind(schema) == "record":
        return [field["type"] for field in schema.get("fields", [])]
    if kind(schema) in _ELEMENT_KEYS:
        return [element(schema)]
    return schema if kind(schema) == "union" else []


def map_child_types(schema: Schema, transform: Callable[[Schema], Schema]) -> Schema:
    """Return the schema with ``transform`` applied to each of its ``child_types``."""
    if kind(schema) == "union":
        return list(map(transform, schema))
    if kind(schema) in _ELEMENT_KEYS:
        return {**schema, _ELEMENT_KEYS[kind(schema)]: transform(element(schema))}
    if child_types(schema):
        return {
            **schema,
            "fields": [{**f, "type": transform(f["type"])} for f in schema["fields"]],
        }
    return schema


def walk_schema(schema: Schema) -> Iterator[Schema]:
    """Yield the schema and all of its nested types, depth first."""
    yield schema
    for child in child_types(schema):
        yield from walk_schema(child)


def named_types(schema: Schema) -> dict[str, Schema]:
    """Return the record, enum and fixed types defined in a schema, keyed by full name."""
    named = (node for node in walk_schema(schema) if kind(node) in _NAMED_KINDS)
    return {node["name"]: node for node in named if not _is_recursive_reference(node)}


def is_recursive(schema: Schema) -> bool:
    """Return whether any record references itself, which no Spark type can fully represent."""
    return any(map(_is_recursive_reference, walk_schema(schema)))


def _is_recursive_reference(schema: Schema) -> bool:
    return kind(schema) == "record" and "fields" not in schema


def column_names(record: Schema) -> list[str]:
    """Return field names, all suffixed by index if any collide under Spark's case insensitivity."""
    names = [field["name"] for field in record["fields"]]
    if len({name.lower() for name in names}) == len(names):
        return names
    return [f"{name}_{index}" for index, name in enumerate(names)]


def spark_type(schema: Schema) -> DataType:
    """Convert an Avro schema to a Spark data type, ignoring logical types."""
    match kind(schema):
        case "record":
            types = map(spark_type, child_types(schema))
            return StructType(list(map(StructField, column_names(schema), types)))
        case "array":
            return ArrayType(spark_type(element(schema)))
        case "map":
            return MapType(StringType(), spark_type(element(schema)))
        case "union":
            types = [spark_type(branch) for branch in non_null_branches(schema)]
            members = [
                StructField(f"member{i}", member) for i, member in enumerate(types)
            ]
            return types[0] if len(types) == 1 else StructType(members)
        case "enum":
            return StringType()
        case "fixed":
            return BinaryType()
        case primitive:
            return _SPARK_TYPES[primitive]
