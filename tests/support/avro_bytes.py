"""A pure-Python reference Avro codec that shares no code with the library.

Values follow Avro's JSON encoding: a union value is ``None`` or ``{branch: value}``,
and bytes are a string of the characters U+0000 to U+00FF.
"""

import io
import json
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa

SYNC = bytes(range(100, 116))

_FLOATS = {"float": "<f", "double": "<d"}
_METADATA = {"type": "map", "values": "bytes"}


class AvroFile(NamedTuple):
    """The decoded contents of a valid Avro container file."""

    schema: dict
    codec: str
    records: list
    schema_text: str

    @property
    def name(self) -> str:
        return label(self.schema)

    @property
    def fields(self) -> dict[str, str]:
        return {field["name"]: kind(field["type"]) for field in self.schema["fields"]}


def kind(schema: Any) -> str:
    if isinstance(schema, list):
        return "union"
    return schema if isinstance(schema, str) else schema["type"]


def label(schema: Any) -> str:
    return (
        schema.get("name", kind(schema)) if isinstance(schema, dict) else kind(schema)
    )


def expand_schema(schema: Any, namespace: str, named_types: dict) -> Any:
    """Fully qualify named types and replace type references with their definitions."""
    if isinstance(schema, list):
        return [expand_schema(branch, namespace, named_types) for branch in schema]
    if isinstance(schema, str):
        return named_types.get(f"{namespace}.{schema}") or named_types.get(
            schema, schema
        )
    schema = dict(schema)
    if "name" in schema:
        if "." not in schema["name"]:
            schema["name"] = (
                f"{schema.get('namespace', namespace)}.{schema['name']}".lstrip(".")
            )
        namespace, named_types[schema["name"]] = (
            schema["name"].rpartition(".")[0],
            schema,
        )
    for key in {"items", "values"} & schema.keys():
        schema[key] = expand_schema(schema[key], namespace, named_types)
    if "fields" in schema:
        fields = schema["fields"]
        schema["fields"] = [
            {**f, "type": expand_schema(f["type"], namespace, named_types)}
            for f in fields
        ]
    return schema


def encode(value: Any, schema: Any) -> bytes:
    match kind(schema):
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            zigzag = (value << 1) ^ (value >> 63)
            groups = [
                zigzag >> shift & 0x7F
                for shift in range(0, zigzag.bit_length() or 1, 7)
            ]
            return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])
        case "float" | "double":
            return struct.pack(_FLOATS[kind(schema)], value)
        case "string" | "bytes":
            content = value.encode("utf-8" if kind(schema) == "string" else "latin-1")
            return encode(len(content), "long") + content
        case "fixed":
            return value.encode("latin-1")
        case "enum":
            return encode(schema["symbols"].index(value), "int")
        case "record":
            return b"".join(
                encode(value[f["name"]], f["type"]) for f in schema["fields"]
            )
        case "union":
            ((branch, branch_value),) = (value or {"null": None}).items()
            index = list(map(label, schema)).index(branch)
            return encode(index, "int") + encode(branch_value, schema[index])
        case "array":
            items = [encode(item, schema["items"]) for item in value]
        case _:
            items = [
                encode(k, "string") + encode(v, schema["values"])
                for k, v in value.items()
            ]
    return (encode(len(items), "long") if items else b"") + b"".join(items) + b"\0"


def decode(stream: io.BytesIO, schema: Any) -> Any:
    def read_exact(length: int) -> bytes:
        content = stream.read(max(length, 0))
        if len(content) != length:
            raise ValueError("cut off")
        return content

    def iter_block_items() -> Iterator[int]:
        while count := decode(stream, "long"):
            block_end = decode(stream, "long") + stream.tell() if count < 0 else None
            yield from range(abs(count))
            if block_end not in (None, stream.tell()):
                raise ValueError("the items do not have their declared size")

    match kind(schema):
        case "null":
            return None
        case "boolean":
            return read_exact(1) == b"\1"
        case "int" | "long":
            zigzag = shift = 0
            while (byte := read_exact(1)[0]) & 0x80:
                zigzag = zigzag | (byte & 0x7F) << shift
                shift = shift + 7
            zigzag |= byte << shift
            return (zigzag >> 1) ^ -(zigzag & 1)
        case "float" | "double":
            fmt = _FLOATS[kind(schema)]
            return struct.unpack(fmt, read_exact(struct.calcsize(fmt)))[0]
        case "string":
            return read_exact(decode(stream, "long")).decode()
        case "bytes":
            return read_exact(decode(stream, "long")).decode("latin-1")
        case "fixed":
            return read_exact(schema["size"]).decode("latin-1")
        case "enum":
            return dict(enumerate(schema["symbols"]))[decode(stream, "int")]
        case "record":
            return {
                field["name"]: decode(stream, field["type"])
                for field in schema["fields"]
            }
        case "union":
            branch = dict(enumerate(schema))[decode(stream, "int")]
            return None if branch == "null" else {label(branch): decode(stream, branch)}
        case "array":
            return [decode(stream, schema["items"]) for _ in iter_block_items()]
    entries = {
        decode(stream, "string"): decode(stream, schema["values"])
        for _ in iter_block_items()
    }
    return dict(sorted(entries.items()))


def compact_json(value: Any) -> str:
    """Serialize to compact JSON, escaping only quotes, backslashes and control characters."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\\\|\\u(....)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )


def deflate(content: bytes) -> bytes:
    return zlib.compress(content, wbits=-zlib.MAX_WBITS)


def decompress(payload: bytes, codec: str) -> bytes:
    if codec == "snappy":
        signed = decode(io.BytesIO(payload), "long")
        return pa.decompress(
            payload[:-4], (signed << 1) ^ (signed >> 63), codec, asbytes=True
        )
    return zlib.decompress(payload, -zlib.MAX_WBITS) if codec == "deflate" else payload


def encode_header(schema: Any, codec: str | None = None) -> bytes:
    metadata = {"avro.schema": json.dumps(schema)} | (
        {"avro.codec": codec} if codec else {}
    )
    return b"Obj\1" + encode(metadata, _METADATA) + SYNC


def encode_block(count: int, content: bytes) -> bytes:
    return encode(count, "long") + encode(len(content), "long") + content + SYNC


def encode_container(
    schema: Any,
    records: list,
    codec: str | None = None,
    compress: Callable[[bytes], bytes] = bytes,
    per_block: int = 3,
) -> bytes:
    """Encode records as a complete Avro container file."""
    encoded = [encode(record, expand_schema(schema, "", {})) for record in records]
    blocks = (encoded[i : i + per_block] for i in range(0, len(encoded), per_block))
    return encode_header(schema, codec) + b"".join(
        encode_block(len(b), compress(b"".join(b))) for b in blocks
    )


def read_container(content: bytes) -> AvroFile | None:
    """Decode an Avro container file, or return None if it is corrupt."""
    stream = io.BytesIO(content)
    try:
        if stream.read(4) != b"Obj\1":
            return None
        metadata = decode(stream, _METADATA)
        sync_marker = stream.read(len(SYNC))
        schema = expand_schema(
            json.loads(metadata["avro.schema"].encode("latin-1")), "", {}
        )
        avro_file = AvroFile(
            schema, metadata.get("avro.codec", "null"), [], metadata["avro.schema"]
        )
        while stream.tell() < len(content):
            count, payload = decode(stream, "long"), decode(stream, "bytes").encode(
                "latin-1"
            )
            block_stream = io.BytesIO(decompress(payload, avro_file.codec))
            avro_file.records.extend(decode(block_stream, schema) for _ in range(count))
            if block_stream.read() or stream.read(len(SYNC)) != sync_marker:
                return None
    except (KeyError, ValueError, zlib.error):
        return None
    return avro_file if len(sync_marker) == len(SYNC) else None


def extract_valid_header(content: bytes) -> bytes | None:
    """Return the file header with its sync marker, or None if it is truncated or invalid."""
    stream = io.BytesIO(content[4:])
    try:
        decode(stream, _METADATA)
    except ValueError:
        return None
    header = content[: 4 + stream.tell() + len(SYNC)]
    return header if read_container(header) else None
