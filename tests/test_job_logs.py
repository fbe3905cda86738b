import gzip
import json
from collections import Counter
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from eventlens.functions.times import DAY_MS, WEEK_MS
from eventlens.plans.joblogs.archive import (
    MessageArchive,
    archive_raw_lines,
    read_raw_lines,
)
from eventlens.plans.joblogs.messages import REQUEST, split_messages
from eventlens.plans.joblogs.parsing import MESSAGE_COLUMNS, parse_lines
from eventlens.plans.joblogs.publishing import publish_as_json, summarize_log_files
from eventlens.plans.joblogs.summary import summarize_jobs
from eventlens.plans.joblogs.summary_table import SummaryTable
from tests.support.avro_bytes import read_container
from tests.support.files import (
    SimulatedCrash,
    data_files,
    snapshot,
    stopping_before_commit,
    text_lines,
    write_files,
)
from tests.support.tables import assert_rows, make_table_df

# Synthetic log lines, some of them deliberately malformed.
JOB_CREATED_JSON = json.dumps(
    {
        "job_id": "1",
        "project_id": "demo",
        "timestamp_ms": 5,
        REQUEST: {"job": {}},
        "extra": 1,
    }
)
JOB_SUCCEEDED_JSON = (
    '{"job_id":"1","timestamp_ms":9,"workflow_status":"SUCCEEDED","job_status":""}'
)
MALFORMED_LINES = [
    None,
    "",
    " ",
    "{bad",
    '[{"job_id":"1"}]',
    '"text"',
    "{'job_id':'1'}",
    '{job_id:"1"}',
    '{"job_id":"1",}',
    '{"job_id":"1","other":NaN}',
    '{"job_id":"1","other":01}',
    '{"job_id":"1","other":[1,}',
    '{"job_id":"1","other":"\\q"}',
    '{"job_id":"raw\ttab"}',
    '/* comment */{"job_id":"1"}',
]


def make_log_lines_df(spark, *raw_lines, received_ms=0, first_id=0):
    rows = (
        {"line_id": line_id, "received_ms": received_ms, "raw_line": raw_line}
        for line_id, raw_line in enumerate(raw_lines, first_id)
    )
    return make_table_df(spark, "job_log_lines", *rows)


def make_message(job_id="1", time=None, week=0, **fields):
    return {
        "job_id": job_id,
        "timestamp_ms": time,
        "received_ms": week * WEEK_MS,
        **fields,
    }


def creation(project_id, time=None, week=0):
    return make_message(time=time, week=week, project_id=project_id, **{REQUEST: ""})


def test_parses_lines_into_messages(spark):
    assert_rows(
        parse_lines(
            make_log_lines_df(spark, JOB_CREATED_JSON, JOB_SUCCEEDED_JSON)
        ).select(MESSAGE_COLUMNS),
        [
            ("demo", "1", None, None, 5, None, '{"job":{}}'),
            (None, "1", None, "", 9, "SUCCEEDED", None),
        ],
    )


def test_flags_lines_that_are_not_standard_json_objects_as_malformed(spark):
    parsed_df = parse_lines(make_log_lines_df(spark, *MALFORMED_LINES), permissive=True)
    assert_rows(
        parsed_df.select("malformed", "job_id"), [(True, None)] * len(MALFORMED_LINES)
    )


def test_parser_matches_keys_exactly_keeps_last_duplicate_and_ignores_trailing_text(
    spark,
):
    job_id_by_line = {
        ' {"job_id":"a"} trailing {': "a",
        '{"job_id":"a"}{"job_id":"b"}': "a",
        '{"job_id":"a","job_id":null}': None,
        '{"Job_Id":"a","nested":{"job_id":"b"}}': None,
        '{"job\\u005fid":"\\u00e9\\n "}': "é\n ",
        '{"job_id":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"job_id":false,"_unparsed":"x"}': "false",
    }
    parsed_df = parse_lines(make_log_lines_df(spark, *job_id_by_line))
    assert_rows(parsed_df.select("raw_line", "job_id"), job_id_by_line.items())


def test_truncates_timestamps_toward_zero_without_rounding(spark):
    numbers = ["12", "-0", "1.9", "-1.9", "0.5", "1.7e12", "17E-1", "0e999", "1e-999"]
    numbers += ["1709251200000.99999999", "9007199254740993.5", "9223372036854775807.9"]
    numbers += ["-9223372036854775808", "-9223372036854775808.5"]
    invalid_values = [
        "null",
        "true",
        "[1]",
        "{}",
        '"x"',
        '""',
        '" 1"',
        '"+1"',
        '"01"',
        '"1."',
        '"1\\n"',
    ]
    invalid_values += ["9223372036854775808", "1e19", "1e999", '"1e99999999999"']
    timestamps = {
        text: int(Decimal(number))
        for number in numbers
        for text in (number, f'"{number}"')
    }
    timestamps |= dict.fromkeys(invalid_values)
    expected = {
        f'{{"timestamp_ms": {text}}}': timestamp_ms
        for text, timestamp_ms in timestamps.items()
    }
    parsed_df = parse_lines(make_log_lines_df(spark, *expected))
    assert_rows(parsed_df.select("raw_line", "timestamp_ms"), expected.items())


def test_strict_parsing_fails_even_if_the_line_would_be_filtered_out(spark):
    with pytest.raises(PySparkException, match="malformed job log line: {bad"):
        summarize_jobs(
            parse_lines(make_log_lines_df(spark, JOB_CREATED_JSON, "{bad"))
        ).count()


def test_routes_single_message_to_all_three_outputs(spark):
    complete_message = creation("p", time=1) | {
        "job_status": "a",
        "workflow_status": "b",
    }
    incomplete_messages = [
        complete_message | {"job_id": None},
        make_message(job_status="untimed"),
    ]
    outputs = split_messages(
        make_table_df(spark, "job_messages", complete_message, *incomplete_messages)
    )
    assert_rows(outputs.creation, [("1", "p", 1)])
    assert_rows(outputs.job_status, [("1", 1, "a")])
    assert_rows(outputs.workflow_status, [("1", 1, "b")])


def test_summary_nests_latest_job_and_workflow_status(spark):
    messages_df = make_table_df(
        spark,
        "job_messages",
        creation("demo"),
        make_message(
            time=1, job_status="waiting", project_id="ignored", job_name="ignored"
        ),
        make_message(time=2, job_status="over"),
        make_message(time=1, workflow_status="open"),
        make_message(time=2, workflow_status="closed"),
        make_message("tied", 0, job_status="b"),
        make_message("tied", 0, job_status="a"),
        make_message("untimed", job_status="a"),
    )
    assert_rows(
        summarize_jobs(messages_df),
        [
            ("1", "demo", None, True, (2, "over"), (2, "closed")),
            ("tied", None, None, False, (0, "b"), None),
        ],
    )


def test_project_id_comes_from_earliest_timestamped_creation(spark):
    creations_df = make_table_df(
        spark, "job_messages", creation("a"), creation("b", 5), creation("c", 3)
    )
    assert summarize_jobs(creations_df).first().project_id == "c"


def test_publishes_log_files_only_if_valid_or_in_permissive_mode(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    logs_dir.mkdir()
    (logs_dir / "a.log").write_text(f"{JOB_CREATED_JSON}\r\n")
    summarize_log_files(spark, str(logs_dir), str(output_dir))
    published_snapshot = snapshot(output_dir)

    (logs_dir / "b.log").write_text(f"{{bad\n{JOB_SUCCEEDED_JSON}")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="malformed job log line"
    ):
        summarize_log_files(spark, str(logs_dir), str(output_dir))
    assert snapshot(output_dir) == published_snapshot

    summaries_df = summarize_log_files(
        spark, str(logs_dir), str(output_dir), permissive=True
    )
    assert_rows(summaries_df, [("1", "demo", None, True, (9, ""), (9, "SUCCEEDED"))])
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("raw_line"), [("{bad",)]
    )


def test_published_json_has_one_line_per_job(spark, tmp_path):
    summaries_df = summarize_jobs(
        make_table_df(spark, "job_messages", make_message(time=5, job_status="a\nb"))
    )
    (published_row,) = publish_as_json(summaries_df, str(tmp_path)).collect()
    assert text_lines(tmp_path) == [published_row.json_text]
    expected_status = {"sample.JobStatus": {"timestamp_ms": 5, "status": "a\nb"}}
    assert json.loads(published_row.json_text)["job_status"] == expected_status


def test_summary_table_resumes_after_crash_and_applies_each_batch_exactly_once(
    spark, tmp_path
):
    messages_df = make_table_df(
        spark,
        "job_messages",
        creation("p", time=9),
        make_message(time=20, week=1, job_status="new"),
        make_message(time=10, week=2, job_status="late"),
        creation("p", time=3, week=2),
        creation("other", time=5, week=3),
    )
    with stopping_before_commit(batch_id=1), pytest.raises(SimulatedCrash):
        SummaryTable(spark, str(tmp_path)).catch_up(messages_df)
    table = SummaryTable(spark, str(tmp_path))
    assert_rows(table.read(), [("1", "p", None, True, None, None, 0)])

    table.catch_up(messages_df)
    committed_snapshot = snapshot(tmp_path)
    table.catch_up(messages_df)
    table.apply(
        make_table_df(spark, "job_messages", make_message(time=99, job_status="again")),
        1,
    )
    assert snapshot(tmp_path) == committed_snapshot
    assert table.batch_ids == [0, 1, 2, 3]
    assert_rows(table.read(), [("1", "p", None, True, (20, "new"), None, 1)])


def test_archives_raw_lines_unchanged_and_overwrites_on_rerun(spark, tmp_path):
    archive_raw_lines(
        make_log_lines_df(spark, "old", received_ms=5 * DAY_MS), str(tmp_path)
    )
    lines_df = make_log_lines_df(
        spark, ' "é", ', "", None, "a\nb", "a\r", received_ms=-1
    )
    archive_raw_lines(lines_df, str(tmp_path))
    assert_rows(
        read_raw_lines(spark, str(tmp_path)), [(-DAY_MS, ' "é", '), (-DAY_MS, "")]
    )
    assert sorted(text_lines(tmp_path / f"lines/day_start_ms={-DAY_MS}")) == [
        "",
        ' "é", ',
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/set_aside").select("line_id"),
        [(2,), (3,), (4,)],
    )


def test_archive_appends_late_messages_to_existing_partitions_exactly_once(
    spark, tmp_path
):
    first_batch_df = make_log_lines_df(spark, JOB_CREATED_JSON, "{bad")
    second_batch_df = make_log_lines_df(
        spark, JOB_SUCCEEDED_JSON, "{}", "{worse", received_ms=WEEK_MS, first_id=2
    )
    with stopping_before_commit(1, table=tmp_path.name), pytest.raises(SimulatedCrash):
        MessageArchive(spark, str(tmp_path)).catch_up(
            first_batch_df.union(second_batch_df)
        )
    archive = MessageArchive(spark, str(tmp_path))
    assert_rows(archive.days(), [(0, 1, 1, 1, 1)])

    archive.load(second_batch_df, 1)
    archive.load(second_batch_df, 1)
    assert_rows(archive.days(), [(0, 2, 1, 1, 2), (None, 1, 0, 0, 1)])
    assert_rows(archive.quarantined(), [(1, "{bad"), (4, "{worse")])
    files = [
        read_container(path.read_bytes()) for path in data_files(tmp_path / "messages")
    ]
    assert Counter(row["line_id"] for file in files for row in file.records) == {
        0: 1,
        2: 1,
        3: 1,
    }


def test_parses_edge_case_numbers_and_escaped_keys_exactly(spark):
    line = '{"job_id":-0,"project_id":0,"timestamp\\u005Fms":9007199254740993.5}'
    parsed_df = parse_lines(make_log_lines_df(spark, line)).select(
        "job_id", "project_id", "timestamp_ms"
    )
    assert_rows(parsed_df, [("-0", "0", 9007199254740993)])


def test_archived_lines_preserve_leading_byte_order_mark(spark, tmp_path):
    lines_by_day = [
        ["\ufeffa", "a", "\ufeffa"],
        ["\ufeff\ufeffb"],
        ["\ufeff"],
        ["c", "\ufeffc"],
    ]
    expected = [
        (day * DAY_MS, line) for day, lines in enumerate(lines_by_day) for line in lines
    ]
    rows = (
        {"line_id": 1, "received_ms": received_ms, "raw_line": line}
        for received_ms, line in expected
    )
    archive_raw_lines(
        make_table_df(spark, "job_log_lines", *rows).coalesce(1), f"{tmp_path}/a b"
    )
    assert_rows(read_raw_lines(spark, f"{tmp_path}/a b"), expected)


def test_line_with_byte_order_mark_is_malformed_anywhere_in_file(spark, tmp_path):
    content = f"\ufeff{JOB_SUCCEEDED_JSON}\r\n\ufeff{JOB_SUCCEEDED_JSON}\n{JOB_CREATED_JSON}".encode()
    write_files(
        tmp_path / "logs", {"a.log": content, "b.log.gz": gzip.compress(content)}
    )
    summaries_df = summarize_log_files(
        spark, f"{tmp_path}/logs", f"{tmp_path}/out", permissive=True
    )
    assert_rows(summaries_df.select("has_create", "workflow_status"), [(True, None)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine_df.select("raw_line"), [(f"\ufeff{JOB_SUCCEEDED_JSON}",)] * 4
    )
