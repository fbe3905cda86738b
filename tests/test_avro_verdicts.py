"""All jobs validate Avro files consistently, in one decoding pass. Corrupt files are synthetic."""

import json
import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, raise_error

from eventlens import session
from eventlens.avro_schema import resolve
from eventlens.plans.avrofiles.conversion import export_as_json, merge_files
from eventlens.plans.avrofiles.salvage import salvage_files
from eventlens.schemas import LEFT, record_schema
from eventlens.sources import avro_headers
from eventlens.sources.avro_container import CorruptFileError
from eventlens.sources.avro_folder import AvroFolder, scan_as_written, scan_avro
from eventlens.sources.avro_layout import Layout
from eventlens.sources.listing import list_files
from tests.support.avro_bytes import (
    encode_block,
    encode_container,
    deflate,
    encode,
    encode_header,
)
from tests.support.avro_folders import (
    decoding_scans,
    write_inbox,
    make_left_file,
    rejection_reasons,
)
from tests.support.odd_rows import GADGET, GADGETS
from tests.support.tables import assert_rows

LEVEL_ENUM_SCHEMA = {"type": "enum", "name": "sample.Level", "symbols": ["LOW", "HIGH"]}
STRING_ARRAY_SCHEMA = {"type": "array", "items": "string"}
ENCODED_HUGE_LENGTH = encode(2**31 - 100, "long")


def encode_sized_block(count, encoded_items):
    """Encode a collection as a single block prefixed with its size in bytes."""
    return (
        encode(-count, "long")
        + encode(len(encoded_items), "long")
        + encoded_items
        + b"\0"
    )


def make_left_file_with_extra_field(extra_type, extra_bytes):
    """Build a file with one Left record: value 1, plus an extra field holding the given bytes."""
    return encode_header(
        record_schema("Left", left_value="int", extra=extra_type)
    ) + encode_block(1, b"\2" + extra_bytes)


CORRUPT_FILES = {
    "symbol": make_left_file_with_extra_field(LEVEL_ENUM_SCHEMA, encode(7, "int")),
    "text": make_left_file_with_extra_field("string", b"\2\xff"),
    "endless": make_left_file_with_extra_field("string", ENCODED_HUGE_LENGTH + b"abc"),
    "nested": make_left_file_with_extra_field(
        ["null", record_schema("Inner", level=LEVEL_ENUM_SCHEMA)],
        b"\2" + encode(7, "int"),
    ),
    "length": make_left_file_with_extra_field(
        STRING_ARRAY_SCHEMA, encode_sized_block(1, ENCODED_HUGE_LENGTH + b"abc")
    ),
    "count": make_left_file_with_extra_field(
        {"type": "array", "items": "long"}, encode_sized_block(2**31 - 100, b"\2")
    ),
    "nulls": make_left_file_with_extra_field(
        {"type": "array", "items": "null"}, ENCODED_HUGE_LENGTH + b"\0"
    ),
    "surplus": make_left_file_with_extra_field("int", b"\2\2"),
    "garbage": make_left_file(1, codec="deflate", compress=deflate)
    + encode_block(0, b"garbage"),
}
VALID_FILES = {
    "plain": make_left_file(5),
    "sized": make_left_file_with_extra_field(
        STRING_ARRAY_SCHEMA, encode_sized_block(2, b"\2a\2b")
    ),
    "hollow": make_left_file(6, codec="deflate", compress=deflate)
    + encode_block(0, deflate(b"")),
}


@pytest.mark.parametrize("small_file_bytes", [0, 1000], ids=["large", "small"])
def test_all_jobs_exclude_files_the_catalog_marks_corrupt(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(avro_headers, "_SMALL_FILE_BYTES", small_file_bytes)
    pattern = write_inbox(tmp_path, **CORRUPT_FILES, **VALID_FILES)
    corrupt_names = {f"{name}.avro" for name in CORRUPT_FILES}
    files_df = list_files(spark, pattern)
    assert rejection_reasons(AvroFolder(files_df).rejected).keys() == corrupt_names
    scan = scan_avro(files_df, LEFT)
    assert rejection_reasons(scan.rejected).keys() == corrupt_names
    assert_rows(scan.records.select("left_value"), [(1,), (5,), (6,)])
    assert_rows(
        export_as_json(spark, pattern, f"{tmp_path}/out").select("json_text"),
        zip(
            [
                '{"left_value":1,"extra":["a","b"]}',
                '{"left_value":5}',
                '{"left_value":6}',
            ]
        ),
    )


@pytest.mark.parametrize(
    ("setting", "size"), [("openCostInBytes", 1), ("maxPartitionBytes", 2040)]
)
def test_detects_trailing_bytes_at_split_boundary_alongside_larger_file(
    spark, tmp_path, setting, size
):
    valid_block = encode_block(1000, b"\2" * 1000)
    corrupt_file = (
        encode_header(LEFT)
        + valid_block
        + encode_block(999, b"\2" * 1000)
        + valid_block * 6
    )
    larger_file = encode_header(record_schema("Other", n="int")) + valid_block * 80
    files_df = list_files(
        spark, write_inbox(tmp_path, surplus=corrupt_file, larger=larger_file)
    )
    with session.settings(spark, {f"spark.sql.files.{setting}": str(size)}):
        assert rejection_reasons(AvroFolder(files_df).rejected).keys() == {
            "surplus.avro"
        }


def test_decodes_many_small_files_with_about_one_task_per_core(spark, tmp_path):
    files_df = list_files(
        spark, write_inbox(tmp_path, **{f"n{n}": make_left_file(n) for n in range(300)})
    )
    records_df = scan_avro(files_df, LEFT).records
    assert records_df.count() == 300
    assert len(records_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1


def test_concurrent_folder_reads_preserve_session_config(spark, tmp_path):
    files_df = list_files(spark, write_inbox(tmp_path, a=make_left_file(1)))
    original_conf = spark.conf.getAll
    session.run_concurrently(spark, [partial(AvroFolder, files_df)] * 6)
    assert spark.conf.getAll == original_conf


def test_salvage_reports_corrupt_zero_record_block_and_corrupt_length(spark, tmp_path):
    pattern = write_inbox(
        tmp_path, garbage=CORRUPT_FILES["garbage"], length=CORRUPT_FILES["length"]
    )
    report_df = salvage_files(spark, pattern, f"{tmp_path}/out").drop("file_path")
    assert_rows(report_df, [("sample.Left", 1, 1, 25), ("sample.Left", 0, 0, 30)])


def test_validates_pruned_nested_fields(spark, tmp_path):
    def make_box_schema(item_schema):
        return record_schema(
            "Box", items={"type": "map", "values": ["null", "int", item_schema]}
        )

    writer_schema = make_box_schema(record_schema("Item", note="string", n="int"))
    items = {"k": {"sample.Item": {"note": "é", "n": 2}}, "l": None}
    valid_file = encode_container(writer_schema, [{"items": items}])
    pattern = write_inbox(
        tmp_path, sound=valid_file, broken=valid_file.replace("é".encode(), b"\xff\xff")
    )
    scan = scan_avro(
        list_files(spark, pattern), make_box_schema(record_schema("Item", n="long"))
    )
    assert rejection_reasons(scan.rejected).keys() == {"broken.avro"}
    assert_rows(
        scan.records.select(explode("items")), [("k", (None, (2,))), ("l", None)]
    )


def test_reads_schema_versions_with_conflicting_definitions_separately(spark, tmp_path):
    extra_fields = [
        ({"a": "string", "b": "string"}, {"a": "", "b": ""}),
        ({"b": "string", "c": "string"}, {"b": "", "c": ""}),
        ({"a": "long"}, {"a": 2**40}),
        ({"d": LEVEL_ENUM_SCHEMA}, {"d": "HIGH"}),
        ({"e": LEVEL_ENUM_SCHEMA | {"symbols": ["OTHER"]}}, {"e": "OTHER"}),
    ]
    files = {
        f"v{n}": encode_container(
            record_schema("Left", **types, left_value="int"),
            [values | {"left_value": n}],
        )
        for n, (types, values) in enumerate(extra_fields)
    }
    scan = scan_avro(list_files(spark, write_inbox(tmp_path, **files)), LEFT)
    assert_rows(scan.records.select("left_value"), zip(range(len(extra_fields))))


@pytest.mark.parametrize("job", [merge_files, export_as_json])
def test_validates_and_reads_each_file_in_one_decoding_pass(spark, tmp_path, job):
    pattern = write_inbox(
        tmp_path,
        a=make_left_file(1, 2),
        b=make_left_file_with_extra_field("string", b"\2a"),
    )
    with decoding_scans() as scans:
        result_df = job(spark, pattern, f"{tmp_path}/out")
    assert sorted(path[-6:] for paths in scans for path in paths) == [
        "a.avro",
        "b.avro",
    ]
    write_inbox(tmp_path, a=b"", b=b"")
    assert result_df.count() == 3


def test_does_not_collect_per_file_counts_or_validation_results(
    spark, tmp_path, monkeypatch
):
    files_df = list_files(spark, write_inbox(tmp_path, **CORRUPT_FILES, **VALID_FILES))
    original_collect = type(files_df).collect
    collected_file_rows = []

    def spy_collect(df):
        rows = original_collect(df)
        collected_file_rows.extend(row for row in rows if ".avro" in str(row))
        return rows

    monkeypatch.setattr(type(files_df), "collect", spy_collect)
    scan_avro(files_df, LEFT)
    assert {tuple(row.asDict()) for row in collected_file_rows} == {
        ("version", "is_copy", "read_path")
    }


def test_bisection_isolates_file_that_fails_entire_scan(spark, tmp_path):
    # Python accepts a superscript in a name, but the JVM Avro parser does not.
    unparsable_header = encode_container(
        record_schema("Left", left_value="int") | {"name": "sample.L²"}, []
    )
    files = {f"{n}": make_left_file(n) for n in range(3)} | {
        "odd": unparsable_header + encode_block(1, b"\2")
    }
    json_df = export_as_json(spark, write_inbox(tmp_path, **files), f"{tmp_path}/out")
    assert_rows(
        json_df.select("json_text"), [(f'{{"left_value":{n}}}',) for n in range(3)]
    )
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/rejected")).keys() == {
        "odd.avro"
    }


def test_propagates_errors_unrelated_to_input_files(spark, tmp_path):
    def project_with_error(value, schema):
        return [raise_error("the disk is full").cast("string").alias("text")]

    with pytest.raises(Exception, match="the disk is full"):
        scan_as_written(
            list_files(spark, write_inbox(tmp_path, a=make_left_file(1))),
            project_with_error,
            "text string",
        )


def test_excessively_nested_schema_does_not_block_other_files(spark, tmp_path):
    def make_nested_array_file(depth):
        schema = '{"type":"array","items":' * depth + '"int"' + "}" * depth
        return encode_header(json.loads(schema)) + encode_block(1, b"\0")

    pattern = write_inbox(
        tmp_path,
        sound=make_left_file(1),
        deep=make_nested_array_file(20),
        endless=make_nested_array_file(900),
    )
    json_df = export_as_json(spark, pattern, f"{tmp_path}/out")
    assert_rows(json_df.select("json_text"), [('{"left_value":1}',), ("[]",)])
    assert rejection_reasons(spark.read.parquet(f"{tmp_path}/out/rejected")).keys() == {
        "endless.avro"
    }


@given(st.integers(0, 2**32))
@settings(deadline=None)
def test_layout_check_accepts_only_exact_length_content(seed):
    rng, schema = random.Random(seed), resolve(GADGET)
    records = rng.choices(GADGETS, k=rng.randint(1, 5))
    content = b"".join(encode(record, schema) for record in records)
    Layout(schema).check(content, len(records))
    for corrupt_content in (content[: rng.randrange(len(content))], content + b"\0"):
        with pytest.raises(CorruptFileError):
            Layout(schema).check(corrupt_content, len(records))
