"""Test the Avro jobs against a pure-Python reference decoder. The corrupt files are synthetic."""

import bz2
import json
import lzma
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from eventlens.avro_schema import SchemaError, resolve, to_json
from eventlens.plans.avrofiles import compaction, queries
from eventlens.plans.avrofiles.conversion import (
    export_as_json,
    merge_files,
    sum_equal_records,
)
from eventlens.plans.avrofiles.salvage import salvage_files
from eventlens.schemas import LEFT, LEFT_AND_RIGHT, RIGHT, record_schema
from eventlens.sources.avro_folder import (
    AvroFolder,
    catalog_files,
    scan_avro,
    scan_avro_mixed,
)
from eventlens.sources.listing import list_files
from eventlens.sources.sinks import write_avro
from eventlens.streaming.queries import avro_union_merge_stream
from tests.support.avro_bytes import (
    SYNC,
    encode_block,
    compact_json,
    encode_container,
    deflate,
    encode,
    encode_header,
    read_container,
    extract_valid_header,
)
from tests.support.avro_folders import (
    decoding_scans,
    write_inbox,
    make_left_file,
    rejection_reasons,
)
from tests.support.files import data_files, snapshot, text_lines
from tests.support.odd_rows import GADGET, GADGETS
from tests.support.tables import assert_rows


@pytest.fixture(scope="module")
def listed(tables):
    rows = tables.rows("avro_files")
    return {row["file_path"]: row for row in rows if row["file_path"].endswith(".avro")}


@pytest.fixture(scope="module")
def sound(listed):
    files = {path: read_container(row["file_bytes"]) for path, row in listed.items()}
    return {path: file for path, file in files.items() if file}


def get_left_right_records(valid_files, fill_value):
    """Yield (path, type, left value, right value) for every readable Left or Right record."""
    for path, file in valid_files.items():
        if (file.name, file.fields.get("left_value")) == ("sample.Left", "int"):
            yield from (
                (path, file.name, row["left_value"], fill_value) for row in file.records
            )
        if (file.name, file.fields.get("right_value")) == ("sample.Right", "int"):
            yield from (
                (path, file.name, fill_value, row["right_value"])
                for row in file.records
            )


def test_catalog(spark, tables, listed, sound):
    metadata = {
        p: (f.name, ",".join(f.fields), f.codec, len(f.records))
        for p, f in sound.items()
    }
    expected = [
        (
            path,
            len(row["file_bytes"]),
            path not in sound,
            *metadata.get(path, [None] * 4),
        )
        for path, row in listed.items()
    ]
    assert_rows(queries.avro_scan_inferred(spark, tables.path), expected)


def test_scan_with_reader_schema(spark, tables, sound):
    expected = [
        (
            path,
            r["session_id"],
            r["status"],
            r.get("session_start", False),
            r["timestamp_ms"],
        )
        for path, file in sound.items()
        if file.name == "sample.LogEntry" and "timestamp_ms" in file.fields
        for r in file.records
    ]
    assert_rows(queries.avro_scan(spark, tables.path), expected)


def test_scan_mixed_record_types(spark, tables, sound):
    assert_rows(
        queries.avro_scan_mixed(spark, tables.path), get_left_right_records(sound, None)
    )


def test_merge(spark, tables, sound):
    assert_rows(
        queries.avro_union_merge(spark, tables.path),
        [r[2:] for r in get_left_right_records(sound, -1)],
    )


def test_streaming_merge(spark, tables, sound):
    expected = [
        (path, left, right)
        for path, _, left, right in get_left_right_records(sound, -1)
    ]
    assert_rows(avro_union_merge_stream(spark, tables.path), expected)


def test_record_sums(spark, tables, sound):
    counts = Counter(
        left
        for _, _, left, _ in get_left_right_records(sound, None)
        if left is not None
    )
    expected = [(value * n,) for value, n in counts.items()]
    assert_rows(queries.avro_record_sums(spark, tables.path), expected)


def test_json_export(spark, tables, sound):
    expected = [
        (path, f.name, compact_json(r)) for path, f in sound.items() for r in f.records
    ]
    assert_rows(queries.avro_to_json_export(spark, tables.path), expected)


def test_schema_drift(spark, tables, listed, sound):
    def compute_drift(name, field, field_type):
        types_by_path = {
            path: file.fields.get(field)
            for path, file in sound.items()
            if file.name == name
        }
        paths = [path for path in types_by_path if types_by_path[path] == field_type]
        mtimes = [listed[path]["modified_ms"] for path in paths]
        n_records = sum(len(sound[path].records) for path in paths)
        type_counts = Counter(types_by_path.values())
        return (
            len(paths),
            n_records,
            min(mtimes),
            max(mtimes),
            type_counts.pop(None, 0),
            len(type_counts) > 1,
        )

    keys = {
        (file.name, *field) for file in sound.values() for field in file.fields.items()
    }
    assert_rows(
        queries.avro_schema_drift(spark, tables.path),
        [key + compute_drift(*key) for key in keys],
    )


def test_compaction_report(spark, tables, sound):
    groups = defaultdict(list)
    for file in sound.values():
        groups[file.name, ",".join(map(":".join, file.fields.items()))].append(
            len(file.records)
        )
    expected = [
        (*group, len(counts), sum(counts), 1) for group, counts in groups.items()
    ]
    assert_rows(queries.avro_compaction(spark, tables.path), expected)


def test_compaction_preserves_records_and_inputs_and_reports_corrupt_files(
    spark, tmp_path
):
    gadgets = encode_container(GADGET, GADGETS)
    pattern = write_inbox(tmp_path, a=gadgets, b=gadgets, cut=gadgets[:-1])
    input_snapshot = snapshot(tmp_path / "in")
    compaction.compact_files(spark, pattern, f"{tmp_path}/out")
    (output_file,) = (
        read_container(path.read_bytes()) for path in tmp_path.glob("out/*/*/part-*")
    )
    assert (output_file.name, output_file.records) == ("sample.Gadget", GADGETS * 2)
    assert output_file.fields == read_container(gadgets).fields
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/_rejected")) == {
        "cut.avro": "cut off"
    }
    assert snapshot(tmp_path / "in") == input_snapshot
    with pytest.raises(FileExistsError):
        compaction.compact_files(spark, pattern, f"{tmp_path}/in")


def test_compaction_publishes_nothing_on_record_count_mismatch(
    spark, tmp_path, monkeypatch
):
    def lossy_write(df, *args, **options):
        write_avro(df.filter("left_value > 1"), *args, **options)

    monkeypatch.setattr(compaction, "write_avro", lossy_write)
    with pytest.raises(compaction.RecordCountMismatchError):
        compaction.compact_files(
            spark, write_inbox(tmp_path, a=make_left_file(1, 2)), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_merge_overwrites_output_and_reports_rejection_reasons(spark, tmp_path):
    wrong_type_file = encode_container(
        record_schema("Left", left_value="string"), [{"left_value": "1"}]
    )
    pattern = write_inbox(
        tmp_path, a=make_left_file(*range(10)), empty=b"", texts=wrong_type_file
    )
    for shards in (3, 1):
        merge_files(spark, pattern, f"{tmp_path}/out", shards)
    (output_file,) = (
        read_container(p.read_bytes()) for p in data_files(tmp_path / "out/records")
    )
    assert (output_file.name, len(output_file.records)) == ("sample.LeftAndRight", 10)
    assert {
        "left": {"left_value": 9},
        "right": {"right_value": -1},
    } in output_file.records
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/rejected")) == {
        "empty.avro": "empty file",
        "texts.avro": "field left_value is string, not int",
    }


def test_export_supports_non_record_schemas(spark, tmp_path):
    empty_fields_schema = record_schema(
        "Hollow", none="null", only=["null"], inner=record_schema("Empty"), n="int"
    )
    cases = {
        "texts": ("string", ["[a]", ""]),
        "unions": (["null", "int", "string"], [None, {"int": 1}]),
        "arrays": ({"type": "array", "items": "boolean"}, [[], [True]]),
        "hollow": (
            empty_fields_schema,
            [{"none": None, "only": None, "inner": {}, "n": 1}],
        ),
    }
    pattern = write_inbox(
        tmp_path,
        **{name: encode_container(*content) for name, content in cases.items()},
    )
    json_df = export_as_json(spark, pattern, f"{tmp_path}/out").select("json_text")
    assert_rows(
        json_df, [(compact_json(v),) for _, values in cases.values() for v in values]
    )


def test_export_writes_indented_json(spark, tmp_path):
    export_as_json(
        spark,
        write_inbox(tmp_path, a=encode_container(GADGET, GADGETS)),
        f"{tmp_path}/out",
    )
    lines = text_lines(tmp_path / "out/records")
    assert lines[:2] == ["{", '  "choice" : null,']
    assert json.loads("[" + "\n".join(lines).replace("}\n{", "},{") + "]") == GADGETS


@pytest.mark.parametrize("job", [merge_files, sum_equal_records, export_as_json])
def test_jobs_require_input_and_output_paths(spark, job):
    for paths in (("", "out"), ("in/*", "")):
        with pytest.raises(ValueError, match="is required"):
            job(spark, *paths)


def test_large_files_are_split_across_tasks_but_rejected_in_full(spark, tmp_path):
    valid_file = make_left_file(*range(200))
    undecodable = valid_file + encode_block(2, b"\x80\x01")
    pattern = write_inbox(
        tmp_path, whole=valid_file, cut=valid_file[:-5], undecodable=undecodable
    )
    folder = AvroFolder(list_files(spark, pattern), split_bytes=101)
    assert_rows(folder.values(folder.schemas, LEFT).select("value.*"), zip(range(200)))
    assert rejection_reasons(folder.rejected).keys() == {"cut.avro", "undecodable.avro"}


def test_scan_supports_all_standard_codecs_and_top_level_unions(spark, tmp_path):
    codecs = {
        "null": bytes,
        "deflate": deflate,
        "bzip2": bz2.compress,
        "xz": lzma.compress,
        "zstandard": lambda b: pa.compress(b, "zstd", asbytes=True),
        "snappy": lambda b: pa.compress(b, "snappy", asbytes=True)
        + zlib.crc32(b).to_bytes(4),
    }
    files = {
        name: make_left_file(7, codec=name, compress=compress)
        for name, compress in codecs.items()
    }
    union_records = [
        {"sample.Left": {"left_value": 1}},
        {"sample.Right": {"right_value": 2}},
    ]
    pattern = write_inbox(
        tmp_path, union=encode_container([LEFT, RIGHT], union_records), **files
    )
    scan = scan_avro_mixed(list_files(spark, pattern), {"left": LEFT, "right": RIGHT})
    expected = [(7, None)] * len(codecs) + [(1, None), (None, 2)]
    assert_rows(scan.records.select("left.*", "right.*"), expected)


def test_schema_evolution_promotes_types_and_fills_defaults_recursively(
    spark, tmp_path
):
    writer_schema = record_schema(
        "Box",
        items={"type": "array", "items": record_schema("Item", n="int")},
        note="string",
    )
    item_schema = record_schema(
        "Item", {"unit": "kg"}, n=["null", "double"], unit="string"
    )
    reader_schema = record_schema(
        "Box",
        {"owner": None},
        owner=["null", "string"],
        items={"type": "array", "items": item_schema},
    )
    pattern = write_inbox(
        tmp_path,
        old=encode_container(writer_schema, [{"items": [{"n": 2}], "note": "dropped"}]),
        bare=encode_container(record_schema("Box", note="string"), []),
    )
    scan = scan_avro(list_files(spark, pattern), reader_schema)
    assert_rows(scan.records.drop("file_path"), [(None, [(2.0, "kg")])])
    assert rejection_reasons(scan.rejected) == {"bare.avro": "field items is missing"}


def test_equivalent_schemas_resolve_identically():
    unqualified = {**LEFT, "name": "Left", "doc": "ignored"}
    equivalent = record_schema("Pair", a=unqualified, b="Left") | {
        "name": "Pair",
        "namespace": "sample",
    }
    assert resolve(equivalent) == resolve(
        record_schema("Pair", a=LEFT, b="sample.Left")
    )
    for schema in map(resolve, (equivalent, LEFT_AND_RIGHT, GADGET)):
        assert resolve(json.loads(to_json(schema))) == schema


@pytest.mark.parametrize(
    "schema",
    [
        7,
        {},
        ["int", "int"],
        record_schema("A", a="B"),
        record_schema("A", a="A"),
        record_schema("A", **{"a-b": "int"}),
    ],
)
def test_invalid_schemas_are_rejected(schema):
    with pytest.raises(SchemaError):
        resolve(schema)


def test_corruption_detection_matches_reference_decoder(spark, tmp_path):
    rng, files = random.Random(0), {}
    for gadgets in (GADGETS, [gadget | {"tags": {}} for gadget in GADGETS] * 9):
        for _ in range(500):
            content = bytearray(
                b"".join(encode(gadget, resolve(GADGET)) for gadget in gadgets)
            )
            content[rng.randrange(len(content))] = rng.randrange(256)
            files[f"{len(files)}"] = encode_header(GADGET) + encode_block(
                len(gadgets), bytes(content)
            )
    catalog = catalog_files(list_files(spark, write_inbox(tmp_path, **files)))
    corrupt = rejection_reasons(
        catalog.selectExpr("file_path", "damage AS reason").dropna()
    )
    assert corrupt.keys() == {
        f"{name}.avro" for name in files if not read_container(files[name])
    }


def test_corrupt_lengths_do_not_allocate_memory(spark, tmp_path):
    huge_length = encode(2**31 - 100, "long")
    types = {
        "text": "string",
        "bytes": "bytes",
        "array": {"type": "array", "items": "long"},
    }
    files = {
        name: encode_header(record_schema("R", v=t))
        + encode_block(1, huge_length + b"abc")
        for name, t in types.items()
    }
    files["snappy"] = encode_header(LEFT, "snappy") + encode_block(
        1, b"\xf0\xff\xff\xff\x07" + bytes(8)
    )
    folder = AvroFolder(list_files(spark, write_inbox(tmp_path, **files)))
    assert rejection_reasons(folder.rejected).keys() == {
        f"{name}.avro" for name in files
    }


def test_many_schema_versions_are_read_in_place_in_one_scan(spark, tmp_path):
    def make_versioned_file(n):
        schema = record_schema("Left", **{f"extra{n}": "string"}, left_value="int")
        return encode_container(schema, [{f"extra{n}": "é", "left_value": n}])

    pattern = write_inbox(
        tmp_path, **{f"v{n}": make_versioned_file(n) for n in range(1001)}
    )
    with decoding_scans() as scans:
        records = scan_avro(list_files(spark, pattern), LEFT).records
        assert_rows(records.select("left_value"), zip(range(1001)))
    (paths,) = scans
    assert len(paths) == 1001 and all(f"{tmp_path}/in/v" in path for path in paths)


def test_scan_accepts_large_arrays_of_zero_byte_items(spark, tmp_path):
    schema = record_schema(
        "Left", nulls={"type": "array", "items": "null"}, left_value="int"
    )
    content = encode(2**20 + 1, "long") + b"\0" + encode(5, "int")
    pattern = write_inbox(
        tmp_path,
        a=encode_header(schema) + encode_block(0, b"") + encode_block(1, content),
    )
    assert_rows(
        scan_avro(list_files(spark, pattern), LEFT).records.drop("file_path"), [(5,)]
    )


def make_linked_list(*values):
    tail = {"sample.Left": make_linked_list(*values[1:])} if values[1:] else None
    return {"left_value": values[0], "next": tail}


CASE_COLLISION_SCHEMA = record_schema("Left", left_value="int", Left_Value="string")
LINKED_LIST_SCHEMA = record_schema("Left", left_value="int", next=["null", "Left"])
TREE_SCHEMA = record_schema("Node", children={"type": "array", "items": "Node"})
NUMERIC_UNION_SCHEMA = record_schema(
    "Numbers", whole=["int", "long"], real=["null", "float", "double"]
)
NARROW_NUMERIC_RECORD = {"whole": {"int": 1}, "real": {"float": 1.5}}
SCHEMA_EDGE_CASES = {
    "cased": (CASE_COLLISION_SCHEMA, [{"left_value": 1, "Left_Value": "x"}]),
    "chain": (
        LINKED_LIST_SCHEMA,
        [make_linked_list(2), make_linked_list(*range(3, 9))],
    ),
    "tree": (TREE_SCHEMA, [{"children": [{"children": []}] * 2}]),
    "numbers": (
        NUMERIC_UNION_SCHEMA,
        [NARROW_NUMERIC_RECORD, {"whole": {"long": 1}, "real": {"double": 1.5}}],
    ),
    "fieldless": (record_schema("Nothing"), [{}, {}]),
    "texts": ("string", ["a"]),
}


@pytest.fixture
def unusual(tmp_path):
    return write_inbox(
        tmp_path,
        **{
            name: encode_container(*content)
            for name, content in SCHEMA_EDGE_CASES.items()
        },
    )


def test_edge_case_schemas_are_valid_and_extra_fields_are_ignored(
    spark, unusual, tmp_path
):
    assert_rows(
        catalog_files(list_files(spark, unusual)).select(
            "damage", "fields.name", "n_records"
        ),
        [(None, ["left_value", "Left_Value"], 1), (None, ["left_value", "next"], 2)]
        + [
            (None, ["children"], 1),
            (None, ["whole", "real"], 2),
            (None, [], 2),
            (None, [], 1),
        ],
    )
    assert_rows(
        merge_files(spark, unusual, f"{tmp_path}/out").select("left.*"),
        [(1,), (2,), (3,)],
    )


def test_export_preserves_records_with_edge_case_schemas(spark, unusual, tmp_path):
    json_df = export_as_json(spark, unusual, f"{tmp_path}/out").select(
        "record_name", "json_text"
    )
    assert_rows(
        json_df,
        [
            ("sample.Left", '{"left_value":1,"Left_Value":"x"}'),
            ("sample.Left", '{"left_value":2,"next":null}'),
            ("sample.Left", compact_json(make_linked_list(3, 4, 5, 6, 7, 8))),
            ("sample.Node", '{"children":[{"children":[]},{"children":[]}]}'),
            ("sample.Numbers", '{"whole":{"int":1},"real":{"float":1.5}}'),
            ("sample.Numbers", '{"whole":{"long":1},"real":{"double":1.5}}'),
            *[("sample.Nothing", "{}")] * 2,
            ("string", '"a"'),
        ],
    )


def test_compaction_preserves_edge_case_schemas(spark, unusual, tmp_path):
    report = compaction.compact_files(spark, unusual, f"{tmp_path}/out")
    assert_rows(
        report.filter("record_name = 'sample.Nothing'"),
        [("sample.Nothing", "", 1, 2, 1)],
    )
    output_files = [
        read_container(path.read_bytes()) for path in tmp_path.glob("out/*/*/part-*")
    ]
    actual = {
        to_json(resolve(json.loads(file.schema_text))): file.records
        for file in output_files
    }
    assert actual == {
        to_json(resolve(schema)): values
        for schema, values in SCHEMA_EDGE_CASES.values()
    }


def test_compaction_merges_unions_and_enums_but_not_other_types(spark, tmp_path):
    def make_box(union, symbol, item_type, value):
        level = {"type": "enum", "name": "sample.Level", "symbols": [symbol]}
        schema = record_schema(
            "Box", v=union, level=level, items={"type": "array", "items": item_type}
        )
        return schema, [{"v": value, "level": symbol, "items": [1]}]

    boxes = [
        make_box(["null", "int"], "LOW", "int", {"int": 1}),
        make_box(["string", "long"], "HIGH", "int", {"long": 2}),
        make_box(["null", "int"], "LOW", "long", None),
    ]
    files = {f"{n}": encode_container(*content) for n, content in enumerate(boxes)}
    pattern = write_inbox(
        tmp_path,
        unused=encode_header(make_box(["null"], "LOW", "boolean", None)[0]),
        **files,
    )
    report = compaction.compact_files(spark, pattern, f"{tmp_path}/out")
    assert_rows(report, [("sample.Box", "v:union,level:enum,items:array", 4, 3, 2)])
    output_files = (
        read_container(path.read_bytes()) for path in tmp_path.glob("out/*/*/part-*")
    )
    actual = sorted(
        compact_json(value) for file in output_files for value in file.records
    )
    assert actual == sorted(compact_json(value) for _, (value,) in boxes)


def test_salvage_report(spark, tables, listed, sound):
    def compute_salvage_stats(content):
        header = extract_valid_header(content)
        if not header:
            return None, 0, 0, len(content)
        blocks = [
            block + header[-16:]
            for block in content[len(header) :].split(header[-16:])[:-1]
        ]
        valid_blocks = [
            (len(block), file)
            for block in blocks
            if (file := read_container(header + block))
        ]
        lost_bytes = len(content) - len(header) - sum(size for size, _ in valid_blocks)
        return (
            read_container(header).name,
            len(valid_blocks),
            sum(len(f.records) for _, f in valid_blocks),
            lost_bytes,
        )

    expected = [
        (p, *compute_salvage_stats(row["file_bytes"]))
        for p, row in listed.items()
        if p not in sound
    ]
    assert_rows(queries.avro_salvage(spark, tables.path), expected)


def test_salvage_recovers_valid_blocks_and_skips_corrupt_blocks(spark, tmp_path):
    corrupt_blocks = [
        encode_block(2, b"\2"),
        encode_block(1, b"\2\4"),
        encode_block(1, b"\2\2")[:3] + SYNC,
    ]
    valid_blocks = [encode_block(2, encode(n, "int") * 2) for n in range(4)]
    mixed = encode_header(LEFT) + b"".join(
        a + b for a, b in zip(valid_blocks, [*corrupt_blocks, b"cut"], strict=True)
    )
    pattern = write_inbox(
        tmp_path,
        mixed=mixed,
        sound=make_left_file(9),
        headless=encode_header(LEFT)[:-1],
    )
    input_snapshot = snapshot(tmp_path / "in")
    for split_bytes in (50, 10_000):
        report = salvage_files(spark, pattern, f"{tmp_path}/out", split_bytes).drop(
            "file_path"
        )
        lost_bytes = len(b"".join(corrupt_blocks)) + 3
        assert_rows(
            report,
            [
                ("sample.Left", 4, 8, lost_bytes),
                (None, 0, 0, len(encode_header(LEFT)) - 1),
            ],
        )
    ((source, name),) = spark.read.parquet(f"{tmp_path}/out").collect()
    (file,) = (tmp_path / "out/recovered").iterdir()
    assert source.endswith("/mixed.avro") and file.name == name
    values = [row["left_value"] for row in read_container(file.read_bytes()).records]
    assert (
        values == [0, 0, 1, 1, 2, 2, 3, 3]
        and snapshot(tmp_path / "in") == input_snapshot
    )
