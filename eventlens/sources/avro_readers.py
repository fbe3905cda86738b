"""Avro reader schemas for Spark, covering a job's target fields plus all remaining fields.

A file is valid only if all its values decode, so fields that no job needs are still read. Using a
separate reader schema per record version would take one scan per version. Instead, extra fields are
aliased to numbered *slots* of their type, and versions with compatible slots share a scan.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column

from eventlens.avro_evolution import as_record
from eventlens.avro_recursion import flatten_schema, wrap_in_record
from eventlens.avro_schema import (
    Schema,
    branches,
    is_recursive,
    kind,
    named_types,
    to_json,
    type_name,
    map_child_types,
)
from eventlens.functions.avro_values import project_to_schema

# Each slot adds overhead to every record in a scan, even if the record's version leaves it null.
_MAX_SHARED_SLOTS = 64


def reduced(schema: Schema, declared: Mapping[str, Schema] | None = None) -> Schema:
    """Replace each record with its ``declared`` definition, or drop its fields if it has none."""
    if kind(schema) == "record":
        return (declared or {}).get(schema["name"], {**schema, "fields": []})
    return map_child_types(schema, partial(reduced, declared=declared))


def to_storage_schema(writer_schema: Schema) -> Schema:
    """Return the record schema Spark sees in a file with this schema, or in its readable copy."""
    return (
        flatten_schema(writer_schema)
        if is_recursive(writer_schema)
        else as_record(writer_schema)
    )


@dataclass
class ReadPlan:
    """A plan for decoding several schema ``versions`` into the ``wanted`` schema in one scan.

    ``slots`` maps each extra field to its slot's type and its number among slots of that type.
    """

    versions: list[str]
    wanted: Schema
    is_wrapped: bool
    core: Schema
    slots: dict[str, tuple[Schema, int]]

    @classmethod
    def of(cls, version: str, writer_schema: Schema, target_schema: Schema) -> Self:
        """Build the read plan for a single schema version."""
        storage_schema = to_storage_schema(writer_schema)
        is_wrapped = storage_schema is not writer_schema and not is_recursive(
            target_schema
        )
        record = (
            wrap_in_record(target_schema)
            if is_wrapped
            else to_storage_schema(target_schema)
        )
        fields = _with_all_fields(storage_schema, record)["fields"]
        n_core = len(record["fields"])
        slots, slot_counts = {}, Counter()
        for field in sorted(fields[n_core:], key=lambda field: field["name"]):
            slot_counts[to_json(field["type"])] += 1
            slots[field["name"]] = field["type"], slot_counts[to_json(field["type"])]
        return cls(
            [version],
            target_schema,
            is_wrapped,
            {**record, "fields": fields[:n_core]},
            slots,
        )

    def admit(self, other: Self) -> bool:
        """Merge in a plan with the same core. Return False on a name conflict or too many slots."""
        slots = self.slots | other.slots
        left, right = (
            named_types([t for t, _ in plan.slots.values()]) for plan in (self, other)
        )
        compatible = (
            self.slots.items() <= slots.items()
            and left.items() <= (left | right).items()
        )
        n_slots = len({repr(slot) for slot in slots.values()})
        if not compatible or n_slots > len(other.slots) + _MAX_SHARED_SLOTS:
            return False
        self.versions, self.slots = self.versions + other.versions, slots
        return True

    @property
    def schema(self) -> Schema:
        """The Avro reader schema: the core fields followed by the slots."""
        fields = {}
        for name, (slot_type, number) in self.slots.items():
            nullable_type = [
                "null",
                *(b for b in branches(slot_type) if kind(b) != "null"),
            ]
            new_field = {
                "name": f"_slot_{len(fields)}_",
                "type": nullable_type,
                "default": None,
            }
            slot = fields.setdefault(
                (to_json(slot_type), number), new_field | {"aliases": []}
            )
            slot["aliases"].append(name)
        return {**self.core, "fields": [*self.core["fields"], *fields.values()]}

    def value(self, row: Column) -> Column:
        """Project a record to the target schema, or to its ``flatten_schema`` form if recursive."""
        if self.is_wrapped:
            return project_to_schema(row, self.schema, wrap_in_record(self.wanted))[
                "value"
            ]
        return project_to_schema(row, self.schema, to_storage_schema(self.wanted))


def merge_read_plans(plans: list[ReadPlan]) -> list[ReadPlan]:
    """Merge compatible read plans using first-fit to reduce the number of scans."""
    groups = defaultdict(list)
    for plan in plans:
        group = groups[to_json(plan.wanted), to_json(plan.core)]
        if not any(existing.admit(plan) for existing in group):
            group.append(plan)
    return [plan for group in groups.values() for plan in group]


def _with_all_fields(storage_schema: Schema, target_schema: Schema) -> Schema:
    """Recursively extend each target record with the stored fields that it omits."""
    stored_types = named_types(storage_schema)
    target_types = named_types(target_schema)

    def add_missing_fields(schema: Schema) -> Schema:
        schema = target_types.get(type_name(schema), schema)
        if kind(schema) == "record":
            names = {field["name"] for field in schema["fields"]}
            stored_fields = stored_types.get(schema["name"], schema).get("fields", [])
            missing_fields = [
                field for field in stored_fields if field["name"] not in names
            ]
            schema = {**schema, "fields": schema["fields"] + missing_fields}
        return map_child_types(schema, add_missing_fields)

    return add_missing_fields(target_schema)
