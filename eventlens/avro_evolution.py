"""Compatibility checks for resolved Avro schemas, and conversion to Spark-readable schemas."""

from eventlens.avro_recursion import wrap_in_record
from eventlens.avro_schema import (
    Schema,
    branches,
    column_names,
    element,
    kind,
    type_name,
    map_child_types,
)

_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
}


class SchemaMismatch(ValueError):
    """Raised when two schemas are incompatible."""


def check_readable(
    writer_schema: Schema, declared: Schema, location: str = "record"
) -> None:
    """Raise ``SchemaMismatch`` unless every value of ``writer_schema`` can be read as ``declared``.

    Fields match by name, extra ones are ignored, missing ones need a default, and numbers widen.
    """
    if kind(declared) == "union":
        targets = {type_name(branch): branch for branch in declared}
        for branch in branches(writer_schema):
            names = (type_name(branch), *_TYPE_PROMOTIONS.get(kind(branch), ()))
            target = next((targets[name] for name in names if name in targets), None)
            if target is None:
                raise SchemaMismatch(f"{location} may be {type_name(branch)}")
            check_readable(branch, target, location)
    elif kind(declared) in _TYPE_PROMOTIONS.get(kind(writer_schema), ()):
        return
    elif (kind(writer_schema), type_name(writer_schema)) != (
        kind(declared),
        type_name(declared),
    ):
        raise SchemaMismatch(
            f"{location} is {type_name(writer_schema)}, not {type_name(declared)}"
        )

    match kind(declared):
        case "record":
            types = {field["name"]: field["type"] for field in writer_schema["fields"]}
            for field in declared["fields"]:
                if field["name"] in types:
                    check_readable(
                        types[field["name"]], field["type"], f"field {field['name']}"
                    )
                elif "default" not in field:
                    raise SchemaMismatch(f"field {field['name']} is missing")
        case "array" | "map":
            check_readable(element(writer_schema), element(declared), location)
        case "enum" if not set(writer_schema["symbols"]) <= set(declared["symbols"]):
            raise SchemaMismatch(f"{location} has undeclared symbols")
        case "fixed" if writer_schema["size"] != declared["size"]:
            raise SchemaMismatch(f"{location} has another size")


def as_record(schema: Schema) -> Schema:
    """Wrap a non-record schema in a record with one ``value`` field, preserving its encoding."""
    return schema if kind(schema) == "record" else wrap_in_record(schema)


def spark_form(schema: Schema) -> Schema:
    """Adapt a schema for Spark without changing its encoding.

    Fields are renamed according to ``column_names``, and empty records get a placeholder field.
    """
    schema = map_child_types(schema, spark_form)
    if kind(schema) != "record":
        return schema
    fields = [
        (
            field
            if field["name"] == name
            else {"aliases": [field["name"]], **field, "name": name}
        )
        for field, name in zip(schema["fields"], column_names(schema), strict=True)
    ]
    return {
        **schema,
        "fields": fields or [{"name": "_no_field_", "type": "null", "default": None}],
    }
