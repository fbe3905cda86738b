"""Test that schema versions merge into the fewest possible schemas. All schemas are synthetic."""

import io
import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.avro_evolution import SchemaMismatch
from eventlens.avro_merging import group_compatible_schemas, merge_schemas
from eventlens.avro_schema import resolve
from eventlens.plans.avrofiles.compaction import compact_files
from eventlens.schemas import record_schema
from eventlens.sources.avro_layout import Layout
from tests.support.avro_bytes import (
    compact_json,
    encode_container,
    decode,
    encode,
    read_container,
)
from tests.support.avro_folders import write_inbox
from tests.support.tables import assert_rows

# The conflict graph is a path, so two groups suffice. First-fit puts the first two schemas in the
# same group and so needs three.
CHAINED_SCHEMA_CONFLICTS = [
    {"a": "int", "b": "int"},
    {"c": "int", "d": "int"},
    {"a": "long", "e": "int"},
    {"c": "long", "e": "long"},
    {"b": "long"},
    {"d": "long"},
]


def make_level_enum(*symbols):
    return {"type": "enum", "name": "sample.Level", "symbols": list(symbols)}


def make_array_fields_schema(item_types):
    """Build a record schema where the given fields are nullable arrays and the rest are null."""
    types = dict.fromkeys("abcde", ["null"])
    types |= {
        name: ["null", {"type": "array", "items": item_type}]
        for name, item_type in item_types.items()
    }
    return record_schema("Lists", **types)


def can_merge(schemas):
    try:
        return not schemas or bool(merge_schemas(schemas))
    except SchemaMismatch:
        return False


def read_sorted_records(files):
    return sorted(
        compact_json(value) for file in files for value in read_container(file).records
    )


def assert_compacted(spark, directory, files, n_files_out):
    pattern = write_inbox(directory, **{str(n): file for n, file in enumerate(files)})
    report = compact_files(spark, pattern, f"{directory}/out").select(
        "n_files_in", "n_files_out"
    )
    assert_rows(report, [(len(files), n_files_out)])
    output_files = [
        path.read_bytes() for path in directory.glob("out/sample*/*/part-*")
    ]
    assert read_sorted_records(output_files) == read_sorted_records(files)


@given(
    st.lists(
        st.dictionaries(st.sampled_from("abcde"), st.sampled_from(["int", "long"]))
    )
)
@settings(deadline=None, max_examples=60)
def test_schema_group_count_is_minimal(versions):
    schemas = [
        resolve(make_array_fields_schema(item_types)) for item_types in versions[:6]
    ]
    groups = group_compatible_schemas(schemas)
    assert sorted(n for group in groups for n in group) == list(range(len(schemas)))
    assert all(can_merge([schemas[n] for n in group]) for group in groups)
    candidate_ids = range(len(groups) - 1)
    for assignment in (
        product(candidate_ids, repeat=len(schemas)) if candidate_ids else ()
    ):
        candidate_groups = (
            [
                s
                for s, assigned_id in zip(schemas, assignment, strict=True)
                if assigned_id == group_id
            ]
            for group_id in candidate_ids
        )
        assert not all(map(can_merge, candidate_groups))


def test_search_finds_fewer_groups_than_first_fit():
    schemas = [
        resolve(make_array_fields_schema(item_types))
        for item_types in CHAINED_SCHEMA_CONFLICTS
    ]
    assert len(group_compatible_schemas(schemas, effort=0)) == 3
    assert group_compatible_schemas(schemas) == [[0, 3, 5], [1, 2, 4]]


def test_compaction_minimizes_file_count_for_conflicting_schemas(spark, tmp_path):
    def make_file(item_types):
        value = dict.fromkeys("abcde") | dict.fromkeys(
            item_types, {"array": [len(item_types)]}
        )
        return encode_container(make_array_fields_schema(item_types), [value])

    assert_compacted(spark, tmp_path, list(map(make_file, CHAINED_SCHEMA_CONFLICTS)), 2)


def test_named_type_is_merged_across_different_fields(spark, tmp_path):
    first_schema = record_schema("Pair", a=["null", make_level_enum("LOW")], b=["null"])
    second_schema = record_schema(
        "Pair", a=["null"], b=["null", make_level_enum("HIGH")]
    )
    files = [
        encode_container(first_schema, [{"a": {"sample.Level": "LOW"}, "b": None}]),
        encode_container(second_schema, [{"a": None, "b": {"sample.Level": "HIGH"}}]),
    ]
    assert_compacted(spark, tmp_path, files, 1)


def test_recursive_schemas_merge_regardless_of_union_and_enum_order(spark, tmp_path):
    def make_file(symbols, branches, tail):
        value = {"level": symbols[0], "next": tail}
        for symbol in symbols * 20:
            value = {"level": symbol, "next": {"sample.Chain": value}}
        return encode_container(
            record_schema("Chain", level=make_level_enum(*symbols), next=branches),
            [value] * 3,
        )

    files = [
        make_file(["LOW", "HIGH"], ["null", "Chain"], None),
        make_file(
            ["HIGH", "NONE", "LOW"], ["Chain", "string", "null"], {"string": "end"}
        ),
        encode_container(
            record_schema("Chain", level=make_level_enum("X"), next=["null"]),
            [{"level": "X", "next": None}],
        ),
        encode_container(
            record_schema(
                "Chain", level=make_level_enum("X") | {"name": "Other"}, next=["null"]
            ),
            [],
        ),
    ]
    assert_compacted(spark, tmp_path, files, 1)


@given(st.integers(0, 2**32))
@settings(deadline=None, max_examples=30)
def test_index_remapping_handles_array_block_size_changes(seed):
    rng = random.Random(seed)
    symbols = [f"S{n}" for n in range(200)]
    source_schema, target_schema = (
        {
            "type": "array",
            "items": rng.sample(
                ["null", "int", make_level_enum(*rng.sample(symbols, 200))], 3
            ),
        }
        for _ in range(2)
    )
    values = [
        None,
        {"int": 7},
        *({"sample.Level": s} for s in rng.choices(symbols, k=20)),
    ]
    encoded_items = b"".join(encode(value, source_schema["items"]) for value in values)
    content = (
        encode(-len(values), "long")
        + encode(len(encoded_items), "long")
        + encoded_items
        + b"\0"
    )
    stream = io.BytesIO(
        Layout(resolve(source_schema), resolve(target_schema)).renumbered(
            content * 2, 2
        )
    )
    assert [
        decode(stream, target_schema),
        decode(stream, target_schema),
        stream.read(),
    ] == [values, values, b""]
