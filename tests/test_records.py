"""Test record serialization to and from JSON and sharded Avro files."""

import json

import pytest
from pyspark.sql.functions import col, lit

from eventlens.avro_schema import resolve
from eventlens.functions.avro_json import from_avro_json, to_avro_json
from eventlens.plans.joblogs.parsing import MESSAGE_COLUMNS
from eventlens.plans.records import queries
from eventlens.plans.records.conversion import decode_json_texts, with_json_text
from eventlens.schemas import JOB_LOG_MESSAGE, LEFT, LEFT_AND_RIGHT, RIGHT
from eventlens.sources.scratch import stage
from eventlens.sources.sinks import read_avro, write_avro
from eventlens.sources.tables import read_table
from tests.support.avro_bytes import compact_json, kind
from tests.support.files import data_files
from tests.support.odd_rows import GADGET, GADGETS
from tests.support.tables import assert_rows, make_df

BIT_WIDTHS = {"int": 32, "long": 64}


def leaves(value, schema):
    """Flatten parsed JSON into its primitive values, raising ValueError on a schema mismatch."""
    match kind(schema), value:
        case "record", dict() if value.keys() == {
            field["name"] for field in schema["fields"]
        }:
            return [
                leaf
                for f in schema["fields"]
                for leaf in leaves(value[f["name"]], f["type"])
            ]
        case "union", dict() if list(value) == schema[1:]:
            return leaves(value[schema[1]], schema[1])
        case ("union", None) | ("string", str()):
            return [value]
        case (("int" | "long"), int()) if not isinstance(value, bool):
            if max(value, ~value).bit_length() < BIT_WIDTHS[schema]:
                return [value]
    raise ValueError(value)


def decode_record_texts(tables, schema):
    for row in tables.rows("record_texts"):
        if row["record_type"] == schema["name"]:
            try:
                yield row["text_id"], leaves(json.loads(row["json_text"] or ""), schema)
            except ValueError:
                yield row["text_id"], None


def test_flat_and_nested_records_are_decoded_strictly(spark, tables):
    both_sides, expected = ["left", "right"], []
    for schema, sides in [
        (LEFT, ["left"]),
        (RIGHT, ["right"]),
        (LEFT_AND_RIGHT, both_sides),
    ]:
        for text_id, values in decode_record_texts(tables, schema):
            values_by_side = dict(zip(sides, values, strict=True)) if values else {}
            expected.append(
                (
                    text_id,
                    schema["name"],
                    bool(values_by_side),
                    *map(values_by_side.get, both_sides),
                )
            )
    assert_rows(queries.records_from_json(spark, tables.path), expected)


def test_messages_are_decoded_strictly(spark, tables):
    expected = [
        (text_id, bool(values), *(values or [None] * len(MESSAGE_COLUMNS)))
        for text_id, values in decode_record_texts(tables, JOB_LOG_MESSAGE)
    ]
    assert_rows(queries.job_messages_from_json(spark, tables.path), expected)


def test_messages_are_encoded_with_wrapped_unions(spark, tables):
    def wrap_union(value):
        return (
            None
            if value is None
            else {"long" if isinstance(value, int) else "string": value}
        )

    def encode_message(row):
        return compact_json({name: wrap_union(row[name]) for name in MESSAGE_COLUMNS})

    expected = [
        (m["job_id"], m["received_ms"], encode_message(m))
        for m in tables.rows("job_messages")
    ]
    assert_rows(queries.records_to_json(spark, tables.path), expected)


def test_message_json_round_trip(spark, tables):
    messages_df = read_table(spark, tables.path, "job_messages").select(MESSAGE_COLUMNS)
    record_type = lit(JOB_LOG_MESSAGE["name"]).alias("record_type")
    json_df = with_json_text(messages_df, JOB_LOG_MESSAGE).select(
        record_type, "json_text"
    )
    assert_rows(
        decode_json_texts(json_df, [JOB_LOG_MESSAGE]).select(MESSAGE_COLUMNS),
        messages_df,
    )


def test_json_round_trip_for_all_avro_types(spark):
    schema = resolve(GADGET)
    json_rows = [(json.dumps(gadget, indent=1, sort_keys=True),) for gadget in GADGETS]
    json_df = make_df(spark, json_rows, "text string")
    decoded_df = stage(
        json_df.select(from_avro_json(col("text"), schema).alias("decoded")), "gadgets"
    )
    encoded_df = decoded_df.select(to_avro_json(col("decoded.value"), schema))
    assert_rows(encoded_df, [(compact_json(gadget),) for gadget in GADGETS])


def test_encodes_plain_json_without_schema(spark):
    df = with_json_text(make_df(spark, [(10, None)], "a int, b string"))
    assert df.first().json_text == '{"a":10,"b":null}'


def test_sharded_sink_writes_same_records_for_any_shard_count(spark, tables):
    expected_table = tables.stated("widen_variants")
    totals = (
        expected_table.num_rows,
        *(sum(column.to_pylist()) for column in expected_table.columns),
    )
    auto_sharded, *explicitly_sharded = sorted(
        queries.sharded_sink(spark, tables.path).collect()
    )
    assert auto_sharded[2:] == totals
    assert explicitly_sharded == [(1, 1, *totals), (8, 8, *totals)]


def test_write_avro_replaces_old_shards_and_rejects_negative_shard_count(
    spark, tmp_path
):
    df = make_df(spark, zip(range(100)), "left_value int")
    for num_shards in (5, 2):
        write_avro(df, str(tmp_path), LEFT, shards=num_shards)
        assert len(data_files(tmp_path)) == num_shards
    with pytest.raises(ValueError, match="negative"):
        write_avro(df, str(tmp_path), LEFT, shards=-1)
    assert_rows(read_avro(spark, str(tmp_path)), df)
