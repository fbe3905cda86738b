"""Locate value boundaries in an Avro block without deserializing; Spark does the decoding.

Two kinds of schema need this. Avro skips a collection that declares its byte size without
inspecting it, so a corrupt length inside it would only surface on allocation and crash the
executor. Recursive records must be flattened to fit in a column, or have their union and enum
indices remapped to a wider schema, which Spark cannot write. Small files with other schemas are
also validated here, which saves a scan.
"""

from collections.abc import Iterable

from eventlens.avro_recursion import is_link, linked, node_types, true_name
from eventlens.avro_schema import (
    Schema,
    element,
    is_recursive,
    kind,
    named_types,
    walk_schema,
    child_types,
)
from eventlens.sources.avro_container import CorruptFileError, encode_long

_FIXED, _NUMBER, _LINK, _RETURN, _BLOCK_END, _SIZED, _UNION, _ITEMS, _NEW_NUMBER = (
    range(9)
)
_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
# Zero-byte items still use memory once decoded, and the block size does not bound their count.
_MAX_EMPTY_ITEMS = 2**24

# A stack of (opcode, argument) steps, executed last to first. The opcodes are defined above.
Steps = list[tuple]
# A byte range to rewrite when copying a value: (start, end, opcode, argument).
Cut = tuple[int, int, int, object]


def needs_layout(schema: Schema) -> bool:
    """Return whether safe decoding needs more validation than Avro's value skipping provides."""
    return is_recursive(schema) or any(
        kind(t) in ("array", "map") for t in walk_schema(schema)
    )


class Layout:
    """Traverses the lengths, counts and union branches of a schema's encoded values, to any depth.

    The ``wider`` schema must contain all of its union branches and enum symbols, in any order.
    """

    def __init__(self, schema: Schema, wider: Schema | None = None) -> None:
        nodes, wider = node_types(schema), wider or schema
        self._node_names = [node["name"] for node in nodes]
        self._wider_types = named_types(wider)
        self._keeps_numbers = True
        self._root = self._steps(linked(schema), wider, 0)
        self._nodes = [self._steps(node, node, 0) for node in nodes]

    def check(self, content: bytes, n_records: int) -> None:
        """Raise ``CorruptFileError`` unless ``content`` holds exactly ``n_records`` values."""
        end = 0
        for _ in range(n_records):
            end, _ = self._walk(content, end)
        if end != len(content):
            raise CorruptFileError("a block does not fit the file's schema")

    def flattened(self, content: bytes, n_records: int) -> bytes:
        """Re-encode a block that has passed ``check`` to match the ``flatten_schema`` output."""
        rows, start = [], 0
        for _ in range(n_records):
            end, cuts = self._walk(content, start)
            rows.append(_apply_cuts(content, start, end, cuts))
            start = end
        return b"".join(rows)

    def renumbered(self, content: bytes, n_records: int) -> bytes:
        """Re-encode a block that has passed ``check`` to match the ``wider`` schema."""
        if self._keeps_numbers:
            return content
        output, start, end = bytearray(), 0, 0
        for _ in range(n_records):
            end, cuts = self._walk(content, end)
            for cut_start, cut_end, opcode, new_value in cuts:
                if opcode == _NEW_NUMBER:
                    output += content[start:cut_start] + encode_long(new_value)
                    start = cut_end
        return bytes(output + content[start:])

    def _steps(self, schema: Schema, wider: Schema, depth: int) -> Steps:
        match kind(schema):
            case "record" if is_link(schema):
                return [(_LINK, (self._node_names.index(true_name(schema)), depth))]
            case "record":
                fields = zip(
                    child_types(schema),
                    child_types(self._wider_types[schema["name"]]),
                    strict=True,
                )
                return [
                    s
                    for pair in reversed(list(fields))
                    for s in self._steps(*pair, depth + 1)
                ]
            case "union":
                indices = _positions(map(true_name, schema), map(true_name, wider))
                pairs = zip(schema, indices, strict=True)
                return self._choice(
                    {i: self._steps(branch, wider[i], depth) for branch, i in pairs}
                )
            case "enum" if schema != (wider := self._wider_types[schema["name"]]):
                indices = _positions(schema["symbols"], wider["symbols"])
                return self._choice({i: [] for i in indices})
            case "array":
                return [(_ITEMS, self._steps(element(schema), element(wider), depth))]
            case "map":
                value_steps = self._steps(element(schema), element(wider), depth)
                return [(_ITEMS, [*value_steps, (_SIZED, None)])]
            case "string" | "bytes":
                return [(_SIZED, None)]
            case "int" | "long" | "enum":
                return [(_NUMBER, None)]
        width = schema["size"] if kind(schema) == "fixed" else _WIDTHS[kind(schema)]
        return [(_FIXED, width)] if width else []

    def _choice(self, branches: dict[int, Steps]) -> Steps:
        """Build a union or enum step from branches in writer order, keyed by wider-schema index."""
        steps_by_index = {}
        for writer_index, (wider_index, steps) in enumerate(branches.items()):
            steps_by_index[writer_index] = (
                steps
                if writer_index == wider_index
                else [*steps, (_NEW_NUMBER, wider_index)]
            )
            self._keeps_numbers &= writer_index == wider_index
        return [(_UNION, steps_by_index)]

    def _walk(self, content: bytes, offset: int) -> tuple[int, list[Cut]]:
        """Skip one encoded value and return its end offset and the byte ranges to rewrite."""
        stack = self._root.copy()
        cuts = []
        n_empty = 0
        branch_offset = offset
        try:
            while stack:
                opcode, argument = stack.pop()
                if opcode == _NUMBER:
                    while content[offset] > 0x7F:
                        offset += 1
                    offset += 1
                elif opcode == _SIZED:
                    length, offset = _read_long(content, offset)
                    offset += length if length >= 0 else len(content)
                elif opcode == _UNION:
                    branch_offset = offset
                    branch_index, offset = _read_long(content, offset)
                    stack += argument[branch_index]
                elif opcode == _FIXED:
                    offset += argument
                elif opcode == _ITEMS:
                    n_items, offset = _schedule_item_block(
                        content, offset, argument, stack, cuts
                    )
                    n_empty += 0 if argument else n_items
                elif opcode == _BLOCK_END:
                    if offset != argument:
                        raise CorruptFileError(
                            "a collection does not have its declared size"
                        )
                elif opcode == _NEW_NUMBER:
                    cuts.append((branch_offset, offset, opcode, argument))
                else:
                    cuts.append((offset, offset, opcode, argument))
                    stack += (
                        [(_RETURN, None), *self._nodes[argument[0]]]
                        if opcode == _LINK
                        else ()
                    )
        except LookupError as error:
            raise CorruptFileError("a block does not fit the file's schema") from error
        if n_empty > _MAX_EMPTY_ITEMS:
            raise CorruptFileError("a collection declares too many items")
        return offset, cuts


def _positions(names: Iterable[str], target_names: Iterable[str]) -> list[int]:
    index_by_name = {name: index for index, name in enumerate(target_names)}
    return [index_by_name[name] for name in names]


def _schedule_item_block(
    content: bytes, start: int, item_steps: Steps, stack: Steps, cuts: list[Cut]
) -> tuple[int, int]:
    """Push the steps for the next array or map block; return its item count and data offset."""
    count, offset = _read_long(content, start)
    if count:
        stack.append((_ITEMS, item_steps))
    if count < 0:
        count, (size, offset) = -count, _read_long(content, offset)
        stack.append((_BLOCK_END, offset + size))
        cuts.append((start, offset, _NEW_NUMBER, count))
    if item_steps and count > len(content) - offset:
        raise CorruptFileError("a collection declares too many items")
    if len(item_steps) == 1 and item_steps[0][0] == _FIXED:
        stack.append((_FIXED, count * item_steps[0][1]))
    elif item_steps:
        stack += item_steps * count
    return count, offset


def _apply_cuts(content: bytes, start: int, end: int, cuts: list[Cut]) -> bytes:
    """Collections lose their declared sizes, which would no longer be true."""
    nodes = [bytearray()]
    node_stack = [(nodes[0], 0)]
    for cut_start, cut_end, opcode, argument in cuts:
        node, depth = node_stack[-1]
        node += content[start:cut_start]
        start = cut_end
        if opcode == _NEW_NUMBER:
            node += encode_long(argument)
        elif opcode == _RETURN:
            node_stack.pop()
        else:
            branch_index, relative_depth = argument
            node += encode_long(len(nodes))
            nodes.append(
                bytearray(
                    encode_long(depth + relative_depth) + encode_long(branch_index)
                )
            )
            node_stack.append((nodes[-1], depth + relative_depth))
    root, *descendants = nodes
    array_block = [encode_long(len(descendants)), *descendants] if descendants else []
    return b"".join([root, content[start:end], *array_block, encode_long(0)])


def _read_long(content: bytes, offset: int) -> tuple[int, int]:
    zigzag = shift = 0
    while (byte := content[offset]) > 0x7F:
        zigzag = zigzag | (byte & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
        if shift > 63:
            raise CorruptFileError("a number is too long")
    zigzag |= byte << shift
    return (zigzag >> 1) ^ -(zigzag & 1), offset + 1
