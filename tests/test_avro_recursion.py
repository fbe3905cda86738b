"""Tests for recursive Avro schemas at realistic nesting depths, and for field profiling."""

import bz2
import json
import lzma
import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa

from eventlens.plans.avrofiles.compaction import compact_files
from eventlens.plans.avrofiles.conversion import export_as_json, merge_files
from eventlens.plans.avrofiles.profile import profile_fields
from eventlens.plans.avrofiles.queries import avro_field_profile
from eventlens.schemas import record_schema
from tests.support.avro_bytes import (
    encode_block,
    compact_json,
    encode_container,
    deflate,
    encode,
    encode_header,
    kind,
    label,
    read_container,
)
from tests.support.avro_folders import write_inbox, rejection_reasons
from tests.support.files import text_lines
from tests.support.tables import assert_rows

LINKED_LIST_SCHEMA = record_schema("Left", left_value="int", next=["null", "Left"])
TREE_SCHEMA = record_schema(
    "Tree", left=["null", "Tree"], name="string", right=["null", "Tree"]
)
ENTRY_SCHEMA = record_schema("Entry", inner=["null", "Folder", "Entry"], size="long")
FOLDER_SCHEMA = record_schema("Folder", entries={"type": "map", "values": ENTRY_SCHEMA})
FOREST_SCHEMA = {
    "type": "array",
    "items": record_schema("Bush", twigs={"type": "array", "items": "Bush"}),
}


def make_linked_list_file(length):
    nodes = b"\2".join(encode(n, "int") for n in range(length))
    return encode_header(LINKED_LIST_SCHEMA) + encode_block(1, nodes + b"\0")


def chain_text(length):
    nodes = '{"sample.Left":'.join(f'{{"left_value":{n},"next":' for n in range(length))
    return f"{nodes}null{'}' * (2 * length - 1)}"


def make_random_tree(depth, rng):
    """Build a binary tree in which a randomly chosen subtree reaches the full depth."""
    depths = rng.sample([depth - 1, rng.randrange(depth)], 2)
    left, right = (
        {"sample.Tree": make_random_tree(child_depth, rng)} if child_depth else None
        for child_depth in depths
    )
    return {
        "left": left,
        "name": '{"@":1,"@":1}' if depth == 3 else "é" * depth,
        "right": right,
    }


def folder(depth):
    inner = {"sample.Folder": folder(depth - 1)} if depth else None
    nested_entry = {"sample.Entry": {"inner": inner, "size": depth}}
    return {
        "entries": {
            "z": {"inner": nested_entry, "size": -1},
            "@": {"inner": inner, "size": 2**40},
        }
    }


NESTED_FILES = {
    "trees": encode_container(
        TREE_SCHEMA,
        [make_random_tree(depth, random.Random(depth)) for depth in (1, 5, 20, 20)],
    ),
    "folders": encode_container(FOLDER_SCHEMA, [folder(4), {"entries": {}}]),
    "forest": encode_container(
        FOREST_SCHEMA, [[], [{"twigs": [{"twigs": [{"twigs": []}] * 2}]}] * 2]
    ),
    # One Bush record with two children, encoded in a size-prefixed array block.
    "sized": encode_header(FOREST_SCHEMA)
    + encode_block(1, b"\2" + b"\3\4\0\0\0" + b"\0"),
}


def compute_expected_profile(files):
    occurrences_by_field = defaultdict(list)

    def resolve_union(value, schema):
        if kind(schema) != "union":
            return value, schema
        ((branch_name, branch_value),) = (value or {"null": None}).items()
        return branch_value, next(
            branch for branch in schema if label(branch) == branch_name
        )

    def visit(value, schema, depth):
        value, schema = resolve_union(value, schema)
        if kind(schema) == "record":
            for field in schema["fields"]:
                field_value, field_schema = resolve_union(
                    value[field["name"]], field["type"]
                )
                occurrences_by_field[
                    schema["name"], field["name"], kind(field_schema)
                ].append((depth + 1, field_value))
                visit(field_value, field_schema, depth + 1)
        elif kind(schema) in ("array", "map"):
            for item in value if kind(schema) == "array" else value.values():
                visit(item, schema.get("items", schema.get("values")), depth)

    for file in filter(None, map(read_container, files)):
        for value in file.records:
            visit(value, file.schema, 0)
    measure_by_type = dict.fromkeys(["bytes", "fixed", "array", "map"], len)
    measure_by_type |= {
        "int": int,
        "long": int,
        "string": lambda text: len(text.encode()),
    }
    for (*field, avro_type), occurrences in occurrences_by_field.items():
        depths, values = zip(*occurrences, strict=True)
        has_distinct_count = avro_type not in (
            "null",
            "float",
            "double",
            "record",
            "array",
            "map",
        )
        measurements = (
            sorted(map(measure_by_type[avro_type], values))
            if avro_type in measure_by_type
            else [None]
        )
        n_distinct = len(set(values)) if has_distinct_count else None
        yield *field, avro_type, len(values), max(depths), n_distinct, measurements[
            0
        ], measurements[-1]


def test_exports_linked_lists_of_any_length(spark, tmp_path):
    lengths = 1, 200, 20_000
    pattern = write_inbox(
        tmp_path, **{f"{n}": make_linked_list_file(n) for n in lengths}
    )
    json_df = export_as_json(spark, pattern, f"{tmp_path}/out")
    assert_rows(json_df.select("json_text"), zip(map(chain_text, lengths)))
    written_records = re.split(
        r"\n(?=\{)", "\n".join(text_lines(tmp_path / "out/records"))
    )
    assert {"".join(text.split()) for text in written_records} == set(
        map(chain_text, lengths)
    )


def test_exports_trees_and_mutually_recursive_types(spark, tmp_path):
    # The names of this tree's leaves are deliberately corrupted.
    corrupt_file = encode_container(
        TREE_SCHEMA, [make_random_tree(9, random.Random(0))]
    ).replace(b"\4\xc3", b"\4\xff")
    json_df = export_as_json(
        spark,
        write_inbox(tmp_path, broken=corrupt_file, **NESTED_FILES),
        f"{tmp_path}/out",
    )
    records = (
        record
        for file in NESTED_FILES.values()
        for record in read_container(file).records
    )
    assert_rows(json_df.select("json_text"), zip(map(compact_json, records)))
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/rejected")).keys() == {
        "broken.avro"
    }


def test_pretty_prints_recursive_records_for_every_codec(spark, tmp_path):
    codecs = {
        "deflate": deflate,
        "bzip2": bz2.compress,
        "xz": lzma.compress,
        "zstandard": lambda b: pa.compress(b, "zstd", asbytes=True),
        "snappy": lambda b: pa.compress(b, "snappy", asbytes=True)
        + zlib.crc32(b).to_bytes(4),
    }
    tree = make_random_tree(6, random.Random(1))
    files = {
        name: encode_container(TREE_SCHEMA, [tree], name, compress)
        for name, compress in codecs.items()
    }
    export_as_json(spark, write_inbox(tmp_path, **files), f"{tmp_path}/out")
    expected_lines = json.dumps(
        tree, indent=2, separators=(",", " : "), ensure_ascii=False
    ).split("\n")
    assert text_lines(tmp_path / "out/records") == expected_lines * len(codecs)


def test_scan_with_reader_schema_reads_head_of_long_linked_list(spark, tmp_path):
    merged_df = merge_files(
        spark, write_inbox(tmp_path, a=make_linked_list_file(20_000)), f"{tmp_path}/out"
    )
    assert_rows(merged_df, [((0,), (-1,))])


def test_compaction_preserves_linked_lists_when_schema_adds_union_branch(
    spark, tmp_path
):
    evolved_schema = record_schema(
        "Left", left_value="int", next=["null", "Left", "string"]
    )
    evolved_file = encode_container(
        evolved_schema,
        [{"left_value": 1, "next": {"string": "end"}}],
        "deflate",
        deflate,
    )
    pattern = write_inbox(
        tmp_path,
        a=make_linked_list_file(200),
        b=make_linked_list_file(20_000),
        c=evolved_file,
        d=encode_header(LINKED_LIST_SCHEMA),
    )
    report_df = compact_files(spark, pattern, f"{tmp_path}/out")
    assert_rows(report_df, [("sample.Left", "left_value:int,next:union", 4, 3, 1)])
    json_df = export_as_json(
        spark, f"{tmp_path}/out/sample*/*/part-*", f"{tmp_path}/json"
    )
    expected = [
        chain_text(200),
        chain_text(20_000),
        '{"left_value":1,"next":{"string":"end"}}',
    ]
    assert_rows(json_df.select("json_text"), zip(expected))


def test_profiles_long_linked_list_and_rejects_truncated_file(spark, tmp_path):
    pattern = write_inbox(
        tmp_path,
        a=make_linked_list_file(5000),
        b=make_linked_list_file(2),
        cut=make_linked_list_file(9000)[:-1],
    )
    assert_rows(
        profile_fields(spark, pattern, f"{tmp_path}/out"),
        [
            ("sample.Left", "left_value", "int", 5002, 5000, 5000, 0, 4999),
            ("sample.Left", "next", "record", 5000, 4999, None, None, None),
            ("sample.Left", "next", "null", 2, 5000, None, None, None),
        ],
    )
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/rejected")) == {
        "cut.avro": "cut off"
    }


def test_profiles_nested_and_edge_case_records(spark, tmp_path):
    edge_case_schema = record_schema(
        "Odd",
        a="null",
        A=["null"],
        inner=["null", record_schema("Empty")],
        n=["int", "long"],
    )
    records = [{"a": None, "A": None, "inner": {"sample.Empty": {}}, "n": {"int": 1}}]
    files = NESTED_FILES | {
        "odd": encode_container(edge_case_schema, records),
        "texts": encode_container("string", ["a"]),
    }
    profile_df = profile_fields(
        spark, write_inbox(tmp_path, **files), f"{tmp_path}/out"
    )
    assert_rows(profile_df, compute_expected_profile(files.values()))


def test_profiles_sample_files(spark, tables):
    rows = (
        row for row in tables.rows("avro_files") if row["file_path"].endswith(".avro")
    )
    expected = compute_expected_profile(row["file_bytes"] for row in rows)
    assert_rows(avro_field_profile(spark, tables.path), expected)
