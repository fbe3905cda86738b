"""A finite form for the values of a schema in which a record contains itself.

No column type is deep enough for every such value. So each record that lies within one of its own
type is taken out and appended to a list of *nodes*, and a *link* with its number, counted from 1,
stands in its place. A chain or a tree of any depth then is a row of two levels.
"""

from eventlens.avro_schema import Schema, kind, walk_schema, type_name, map_child_types

_LINK_MARKER = "__link"


def linked(schema: Schema) -> Schema:
    """The schema with a link wherever a record is used within itself."""
    if kind(schema) == "record" and "fields" not in schema:
        number = {"name": "node", "type": "long"}
        return {**schema, "name": schema["name"] + _LINK_MARKER, "fields": [number]}
    return map_child_types(schema, linked)


def node_types(schema: Schema) -> list[Schema]:
    """The ``linked`` records that links can lead to."""
    types = [part for part in walk_schema(linked(schema)) if kind(part) == "record"]
    records = {record["name"]: record for record in types}
    return [
        records[name]
        for name in sorted({true_name(part) for part in filter(is_link, types)})
    ]


def flatten_schema(schema: Schema) -> Schema:
    """A record of the ``linked`` ``value`` and its ``nodes``.

    Each node has its own ``value`` and its ``depth``, the number of records that enclose it.
    """
    node = _build_record("Node", depth="long", value=node_types(schema))
    return _build_record(
        "Row", value=linked(schema), nodes={"type": "array", "items": node}
    )


def wrap_in_record(schema: Schema) -> Schema:
    """A record with the same encoding, whose only field is the ``value``."""
    return _build_record("Row", value=schema)


def is_link(schema: Schema) -> bool:
    """Whether a type stands in for a node."""
    return type_name(schema).endswith(_LINK_MARKER)


def true_name(schema: Schema) -> str:
    """The ``type_name``, and for a link that of the record it leads to."""
    return type_name(schema).removesuffix(_LINK_MARKER)


def _build_record(name: str, **types: Schema) -> Schema:
    fields = [{"name": field, "type": types[field]} for field in types]
    return {"type": "record", "name": f"eventlens.{name}", "fields": fields}
