"""Column expressions for values with a known Avro schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    greatest,
    is_valid_utf8,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)

from eventlens.avro_schema import (
    Schema,
    column_names,
    element,
    kind,
    walk_schema,
    child_types,
    spark_type,
    non_null_branches,
)


def union_members(value: Column, union: list) -> list[tuple[Schema, Column]]:
    """Pair each non-null union branch with the column that holds values of that branch."""
    branches = non_null_branches(union)
    if len(branches) == 1:
        return [(branches[0], value)]
    return [(branch, value[f"member{i}"]) for i, branch in enumerate(branches)]


def as_union(value: Column, branch: Schema, union: list) -> Column:
    """Convert a value of one branch to the union's Spark type."""
    branches = non_null_branches(union)
    if len(branches) == 1:
        return value.cast(spark_type(union))
    members = [
        value if b == branch else lit(None).cast(spark_type(b)) for b in branches
    ]
    return struct(*(member.alias(f"member{i}") for i, member in enumerate(members)))


def project_to_schema(value: Column, schema: Schema, target_schema: Schema) -> Column:
    """Project a value onto ``target_schema``, whose records keep a prefix of the source fields."""
    if schema == target_schema:
        return value
    match kind(target_schema):
        case "array":
            return transform(
                value,
                lambda item: project_to_schema(
                    item, *map(element, (schema, target_schema))
                ),
            )
        case "map":
            value_schemas = element(schema), element(target_schema)
            return transform_values(
                value, lambda _, item: project_to_schema(item, *value_schemas)
            )
        case "union" if len(non_null_branches(target_schema)) == 1:
            return project_to_schema(
                value, *non_null_branches(schema), *non_null_branches(target_schema)
            )
        case "union":
            members = union_members(value, schema)
            targets = non_null_branches(target_schema)
        case _:
            members = zip(
                child_types(schema),
                map(value.getField, column_names(schema)),
                strict=True,
            )
            targets = child_types(target_schema)
    selected = zip(spark_type(target_schema).names, targets, members, strict=False)
    fields = (
        project_to_schema(column, source, target).alias(name)
        for name, target, (source, column) in selected
    )
    return when(value.isNotNull(), struct(*fields))


def has_invalid_utf8(value: Column, schema: Schema) -> Column:
    """Return true if a string or map key at any depth is invalid UTF-8, otherwise false or null."""
    if not any(
        kind(subschema) in ("string", "map") for subschema in walk_schema(schema)
    ):
        return lit(False)

    def any_invalid(items: Column, item_schema: Schema) -> Column:
        return exists(items, lambda item: has_invalid_utf8(item, item_schema))

    match kind(schema):
        case "string":
            return ~is_valid_utf8(value)
        case "array":
            return any_invalid(value, element(schema))
        case "map":
            return any_invalid(map_keys(value), "string") | any_invalid(
                map_values(value), element(schema)
            )
        case "union":
            members = union_members(value, schema)
        case _:
            members = zip(
                child_types(schema),
                map(value.getField, column_names(schema)),
                strict=True,
            )
    return greatest(
        lit(False),
        *(has_invalid_utf8(column, subschema) for subschema, column in members),
    )
