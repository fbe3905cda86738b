"""Merge Avro schemas into as few schemas as possible without changing their values.

Merging can add union branches and enum symbols; anything else that both schemas define must match.
A name identifies a single type throughout a schema, so named types are merged by name regardless
of where they are used.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from eventlens.avro_evolution import SchemaMismatch
from eventlens.avro_schema import (
    Schema,
    kind,
    named_types,
    child_types,
    resolve,
    type_name,
    map_child_types,
)

_ROOT_NAME = ""

# Maps each path (a type name followed by the steps into that type) to its required type signature.
_Constraints = dict[tuple, str]


def merge_schemas(schemas: Sequence[Schema]) -> Schema:
    """Merge schemas into one that accepts all their values and preserves the first's encoding."""
    definitions, expanded_names = {}, set()
    for schema in schemas:
        for name, definition in _collect_definitions(schema).items():
            definitions[name] = _merge_types(
                definitions.get(name, definition), definition
            )

    def expand_references(node: Schema) -> Schema:
        if kind(node) == "record":
            if node["name"] in expanded_names:
                return node["name"]
            expanded_names.add(node["name"])
            node = definitions[node["name"]]
        return map_child_types(node, expand_references)

    return resolve(expand_references(definitions[_ROOT_NAME]))


def group_compatible_schemas(
    schemas: Sequence[Schema], effort: int = 200_000
) -> list[list[int]]:
    """Partition schema indices into the fewest groups that ``merge_schemas`` can each merge.

    This is a graph colouring problem. The search starts with first fit and backtracks until the
    group count is minimal; after ``effort`` steps it returns the best grouping found so far.
    """
    constraints = list(map(_merge_constraints, schemas))
    n_variants = Counter(
        path for path, _ in {item for c in constraints for item in c.items()}
    )
    conflicts = [
        {path: c[path] for path in c if n_variants[path] > 1} for c in constraints
    ]
    order = sorted(range(len(schemas)), key=lambda index: -len(conflicts[index]))
    lower_bound = max(n_variants.values(), default=0)
    groups = defaultdict(list)
    colours = _colour_conflict_graph(
        [conflicts[index] for index in order], lower_bound, effort
    )
    for index, colour in sorted(zip(order, colours, strict=True)):
        groups[colour].append(index)
    return list(groups.values())


def _colour_conflict_graph(
    constraints: list[_Constraints], lower_bound: int, effort: int
) -> list[int]:
    best_colours = []
    best_count = len(constraints) + 1
    stack = [([], [])]
    while stack and best_count > lower_bound and (effort > 0 or not best_colours):
        (colours, groups), effort = stack.pop(), effort - 1
        if len(groups) >= best_count:
            continue
        if len(colours) == len(constraints):
            best_colours, best_count = colours, len(groups)
            continue
        current = constraints[len(colours)]
        for i, group in reversed(list(enumerate([*groups, {}]))):
            if all(
                group.get(path, signature) == signature
                for path, signature in current.items()
            ):
                stack.append(
                    ([*colours, i], [*groups[:i], group | current, *groups[i + 1 :]])
                )
    return best_colours


def _collect_definitions(schema: Schema) -> dict[str, Schema]:
    """Return the root and each named type, replacing nested named types with fieldless records."""
    named = named_types(schema)

    def stub_named(node: Schema) -> Schema:
        if isinstance(node, dict) and "name" in node:
            return {"type": "record", "name": node["name"]}
        return map_child_types(node, stub_named)

    return {_ROOT_NAME: stub_named(schema)} | {
        name: map_child_types(named[name], stub_named) for name in named
    }


def _merge_constraints(schema: Schema) -> _Constraints:
    def walk(node: Schema, path: tuple) -> Iterator[tuple[tuple, str]]:
        yield path, repr(_type_signature(node))
        for index, child in enumerate(child_types(node)):
            step = type_name(child) if kind(node) == "union" else index
            yield from walk(child, (*path, step))

    types = _collect_definitions(schema)
    return dict(
        constraint for name in types for constraint in walk(types[name], (name,))
    )


def _merge_types(first: Schema, second: Schema) -> Schema:
    if _type_signature(first) != _type_signature(second):
        raise SchemaMismatch(f"{type_name(first)} and {type_name(second)} differ")
    if kind(first) == "union":
        by_name = {type_name(branch): branch for branch in first}
        for branch in second:
            by_name[type_name(branch)] = _merge_types(
                by_name.get(type_name(branch), branch), branch
            )
        return list(by_name.values())
    if kind(first) == "enum":
        return {
            **first,
            "symbols": list(dict.fromkeys(first["symbols"] + second["symbols"])),
        }
    second_children = iter(child_types(second))
    return map_child_types(
        first, lambda child: _merge_types(child, next(second_children))
    )


def _type_signature(schema: Schema) -> Schema:
    """Return the attributes that must match for two types to merge, excluding child types."""
    if kind(schema) in ("union", "enum"):
        return [kind(schema), type_name(schema)]
    return map_child_types(schema, lambda _: "null")
