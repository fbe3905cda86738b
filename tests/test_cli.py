import json
import time

import pytest

from eventlens.cli import main
from eventlens.functions.times import DAY_MS, MINUTE_MS, SECOND_MS
from eventlens.plans.joblogs.summary_table import SummaryTable
from eventlens.schemas import LEFT, record_schema
from eventlens.sources.sinks import read_avro
from eventlens.streaming.sessions import CurrentSessions
from tests.support.avro_bytes import encode_container
from tests.support.files import data_files, write_files
from tests.support.tables import assert_rows, make_table_df

SESSION_ENTRY = {
    "session_id": "s",
    "status": "opened",
    "session_start": True,
    "timestamp_ms": 5,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args, source="in"):
        main(
            [
                *args,
                "--input",
                str(tmp_path / source),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return str(tmp_path / "out")

    return run_command


def test_summarize_logs(spark, tmp_path, run):
    # A synthetic log with one deliberately malformed line.
    write_files(
        tmp_path,
        {"in/a.log": b'{"job_id":"j","timestamp_ms":1,"job_status":"a"}\n{bad\n'},
    )
    output_path = run("summarize-logs", "--permissive")
    assert_rows(
        spark.read.parquet(f"{output_path}/summaries").select("job_status.*"),
        [(1, "a")],
    )


def test_update_summaries_defers_incomplete_week(spark, tmp_path, run):
    tomorrow_ms = int(time.time()) * SECOND_MS + DAY_MS
    message = {"job_id": "j", "job_status": "a", "timestamp_ms": 0}
    messages = (
        message | {"received_ms": received_ms} for received_ms in (0, tomorrow_ms)
    )
    make_table_df(spark, "job_messages", *messages).write.parquet(f"{tmp_path}/in")
    assert SummaryTable(spark, run("update-summaries")).batch_ids == [0]


def test_store_and_expire_messages(spark, tmp_path, run):
    messages = ({"received_ms": days * DAY_MS} for days in range(5))
    make_table_df(spark, "job_messages", *messages).write.parquet(f"{tmp_path}/in")
    log_path = run("store-messages")
    main(["expire-messages", "--log", log_path, "--retention", "1d"])
    assert_rows(spark.read.parquet(log_path).select("arrival_day"), [(3,), (4,)])


def test_profile_avro(spark, tmp_path, run):
    write_files(
        tmp_path,
        {"in/a.avro": encode_container(LEFT, [{"left_value": n} for n in (3, 3, -1)])},
    )
    profile_df = spark.read.parquet(
        f"{run('profile-avro', source='in/*.avro')}/profile"
    )
    assert_rows(profile_df, [("sample.Left", "left_value", "int", 3, 1, 2, -1, 3)])


def test_window_sessions_with_custom_duration_and_period(spark, tmp_path, run):
    make_table_df(spark, "session_entries", SESSION_ENTRY).write.parquet(
        f"{tmp_path}/in"
    )
    output_path = run("window-sessions", "--duration", "1h", "--period", "45m")
    sessions_df = spark.read.parquet(f"{output_path}/sessions")
    assert_rows(sessions_df.select("window_start_ms"), [(-45 * MINUTE_MS,), (0,)])


def test_merge_avro_into_shards(spark, tmp_path, run):
    write_files(
        tmp_path, {"in/a.avro": encode_container(LEFT, [{"left_value": 3}] * 10)}
    )
    output_path = run("merge-avro", "--shards", "2", source="in/*.avro")
    assert_rows(read_avro(spark, f"{output_path}/records"), [((3,), (-1,))] * 10)
    assert len(data_files(tmp_path / "out/records")) == 2


def test_transfer_copies_non_conflicting_files_and_fails_if_incomplete(tmp_path, run):
    write_files(tmp_path, {"in/a/twin": b"1", "in/b/twin": b"2", "in/a/sole": b"3"})
    with pytest.raises(SystemExit, match="2 files were not copied"):
        run("transfer", source="in/*/*")
    assert (tmp_path / "out/sole").read_bytes() == b"3"
    run("transfer", "--resume", source="in/a/*")
    assert (tmp_path / "out/twin").read_bytes() == b"1"


def test_transfer_fails_when_no_files_match(tmp_path, run):
    write_files(tmp_path, {"in/a": b"1"})
    with pytest.raises(SystemExit, match="no file matches"):
        run("transfer", source="in")


def test_loads_record_types_from_schema_files(spark, tmp_path, run):
    price_schema = record_schema("shop.Price", cents="int")
    offer_schema = record_schema("shop.Offer", price="Price")
    schema_files = {
        "price.avsc": json.dumps(price_schema).encode(),
        "offer.avsc": json.dumps(offer_schema).encode(),
    }
    write_files(
        tmp_path,
        schema_files
        | {"in/a.avro": encode_container(price_schema, [{"cents": 3}] * 2)},
    )
    options = [f"--schema={tmp_path / name}" for name in schema_files]
    assert_rows(
        read_avro(spark, run("sum-avro", options[0], source="in/*") + "/records"),
        [(6,)],
    )
    merged_df = read_avro(
        spark, run("merge-avro", *options, source="in/*") + "/records"
    )
    assert_rows(merged_df.select("price.cents"), [(3,), (3,)])


def test_salvage_avro(spark, tmp_path, run):
    # A synthetic file, deliberately truncated.
    write_files(
        tmp_path, {"in/a.avro": encode_container(LEFT, [{"left_value": 3}] * 7)[:-1]}
    )
    report_df = spark.read.parquet(run("salvage-avro", source="in/*") + "/report")
    assert_rows(report_df.select("n_blocks", "n_records"), [(2, 6)])


def test_stream_once_processes_input_and_stops(spark, tmp_path, run):
    make_table_df(spark, "session_entries", SESSION_ENTRY).write.parquet(
        f"{tmp_path}/in"
    )
    output_path = run("stream", "sessions", "--once")
    assert_rows(CurrentSessions(spark, output_path).read(), [("s", 5, 5, "opened")])
    assert not spark.streams.active


def test_runs_query_by_name(spark, tables, run):
    output_path = run("query", "sum_by_record", source=tables.path)
    assert_rows(
        spark.read.parquet(f"{output_path}/sum_by_record"),
        tables.stated("sum_by_record"),
    )


@pytest.mark.parametrize(
    "line",
    [
        "merge-avro --input in",
        "export-avro --output out",
        "window-report --input in --output out --period 0h",
        "query unknown --input in --output out",
    ],
)
def test_rejects_incomplete_or_invalid_commands(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
