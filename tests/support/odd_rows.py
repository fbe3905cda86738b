"""Synthetic edge-case test data, including deliberately corrupted lines and files.

Covers nulls, ties, duplicates, hot keys, pre-epoch timestamps and special characters.
"""

import json
import random

from eventlens.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from eventlens.schemas import (
    JOB_LOG_MESSAGE,
    LEFT,
    LEFT_AND_RIGHT,
    LOG_ENTRY,
    RIGHT,
    field_names,
    record_schema,
)
from tests.support.avro_bytes import (
    encode_block,
    encode_container,
    deflate,
    encode,
    encode_header,
)

MARCH_MS = 1_709_251_200_000

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "é",
    'q"\\/',
    "x,y:z\n\t\x1f",
    "\uffff",
    "\U0001f600",
]

GADGET = record_schema(
    "Gadget",
    choice=["null", "string", "long", LEFT],
    tags={"type": "map", "values": {"type": "array", "items": ["null", "bytes"]}},
    code={"type": "fixed", "name": "Code", "size": 2},
    level={"type": "enum", "name": "Level", "symbols": ["LOW", "HIGH"]},
    day={"type": "int", "logicalType": "date"},
    weight="double",
    works="boolean",
)
_TAGS = {
    text: [None, {"bytes": '\0\xff"'}] if text else []
    for text in sorted(EDGE_CASE_TEXTS)
}
GADGETS = [
    {"choice": choice, "tags": _TAGS if choice else {}}
    | {
        "code": "\x7f\x80",
        "level": "HIGH",
        "day": 3,
        "weight": 0.5,
        "works": not choice,
    }
    for choice in (
        None,
        {"string": "[x]"},
        {"long": 5},
        {"sample.Left": {"left_value": 1}},
    )
]

_FIRST_ID = 10**9
_PATHS = ["", *(f"store://{name}" for name in "abcdefghijkl")]
_WORKFLOW_STATUSES = [
    "SUCCEEDED",
    "FAILED",
    "CANCELLED",
    "ACTIVE",
    "failed",
    "unfinished",
    "",
]
_SESSION_STATUSES = [
    "editing",
    "submitted",
    "done",
    "error",
    "Editing",
    *EDGE_CASE_TEXTS[-2:],
    "",
]
_DELAYS = [
    0,
    0,
    5,
    MINUTE_MS,
    -HOUR_MS,
    -HOUR_MS - 1,
    6 * HOUR_MS,
    6 * HOUR_MS + 1,
    8 * DAY_MS,
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    messages = _job_messages(rng)
    return {
        "job_messages": messages,
        "job_log_lines": _job_log_lines(messages[:300]),
        "session_entries": _session_entries(rng),
        "series_points": [_random_timestamps(rng) for _ in range(300)]
        + [_random_timestamps(rng)] * 600,
        "mixed_records": _mixed_records(rng),
        "record_texts": _record_texts(),
        "avro_files": _avro_files(),
        **_transfer_tables(),
    }


def make_creation_request(
    name: object = "nightly", source: object = None, target: object = None
) -> str:
    """Build a JSON job creation request with the given name and input and output paths."""
    environment = {"options": {"input": source, "output": target}}
    return json.dumps({"job": {"name": name, "workflow": {"environment": environment}}})


def _random_timestamps(rng: random.Random) -> dict:
    base_ms = rng.choice([MARCH_MS, MARCH_MS, MARCH_MS, -DAY_MS])
    event_ms = base_ms + rng.randrange(140) * 30 * MINUTE_MS + rng.choice([0, 0, 1, -1])
    return {"timestamp_ms": event_ms, "received_ms": event_ms + rng.choice(_DELAYS)}


def _job_messages(rng: random.Random) -> list[dict]:
    def sample_or_none(probability: float, values: list) -> object:
        return rng.choice(values) if rng.random() < probability else None

    def make_message() -> dict:
        name = rng.choice(["nightly", ""])
        valid = make_creation_request(
            name, sample_or_none(0.7, _PATHS), sample_or_none(0.7, _PATHS)
        )
        requests = [valid] * 12 + [
            "",
            "[]",
            "{}",
            valid[:-1],
            f"{valid} x",
            '{"job":null}',
        ]
        job_ids = [None, *EDGE_CASE_TEXTS, *(f"job-{i}" for i in range(250))]
        row = _random_timestamps(rng) | {
            "job_id": "hot" if rng.random() < 0.3 else rng.choice(job_ids),
            "project_id": sample_or_none(
                0.9, ["p", "p", "p", "", "\uffff", "\U0001f600"]
            ),
            "job_name": sample_or_none(0.1, EDGE_CASE_TEXTS),
            "job_status": sample_or_none(0.5, EDGE_CASE_TEXTS),
            "workflow_status": sample_or_none(0.5, _WORKFLOW_STATUSES),
            "create_workflow_job_request": sample_or_none(0.3, requests),
        }
        return row | {"timestamp_ms": None} if rng.random() < 0.05 else row

    messages = [make_message() for _ in range(1500)]
    hot_key_row = {
        "job_id": "hot",
        "job_status": "a",
        "timestamp_ms": MARCH_MS,
        "received_ms": MARCH_MS,
    }
    redelivered = [
        row | {"received_ms": row["received_ms"] + 20 * DAY_MS} for row in messages[:50]
    ]
    return messages + [hot_key_row] * 600 + redelivered + _recurring_runs()


def _recurring_runs() -> list[dict]:
    """Build runs with a 10 ms median duration, one at exactly 3x the median and one just above."""
    start = {
        "project_id": "p",
        "create_workflow_job_request": make_creation_request("hourly"),
    }
    return [
        {
            "job_id": f"run-{i}",
            "timestamp_ms": MARCH_MS + offset_ms,
            "received_ms": MARCH_MS,
        }
        | payload
        for i, duration_ms in enumerate([1, 9, 10, 11, 30, 31])
        for offset_ms, payload in [
            (0, start),
            (duration_ms, {"workflow_status": "SUCCEEDED"}),
        ]
    ]


def _job_log_lines(messages: list[dict]) -> list[dict]:
    lines = [
        (row["received_ms"], json.dumps(row, ensure_ascii=False)) for row in messages
    ]
    edge_case_lines = [
        None,
        "",
        "  ",
        "plain text",
        "[1]",
        "12",
        "null",
        "{}",
        '{"job_id":"cut',
        "{'job_id':'quoted'}",
        '{"job_id":"cr","job_status":"a","timestamp_ms":"12"}\r',
        ' { "job_id" : 7 , "job_status" : true , "timestamp_ms" : -1.9 } ',
        '{"job_id":"a","job_id":"b","workflow_status":"x","timestamp_ms":1e3}',
        '{"JOB_ID":"upper","create_workflow_job_request":{"job":{"job_id":"inner"}}}',
        '{"job_id":"huge","job_status":"a","timestamp_ms":9223372036854775808}',
    ]
    lines += [
        (MARCH_MS + day * DAY_MS, text) for day in (1, 0) for text in edge_case_lines
    ]
    return [
        {"line_id": _FIRST_ID + i, "received_ms": received_ms, "raw_line": text}
        for i, (received_ms, text) in enumerate(lines)
    ]


def _session_entries(rng: random.Random) -> list[dict]:
    def make_entry() -> dict:
        session_ids = [*EDGE_CASE_TEXTS, *(f"visitor-{i}" for i in range(60))]
        return _random_timestamps(rng) | {
            "session_id": "kiosk" if rng.random() < 0.3 else rng.choice(session_ids),
            "status": rng.choice(_SESSION_STATUSES),
            "session_start": rng.random() < 0.12,
        }

    entries = [make_entry() for _ in range(1200)]
    return entries + entries[:50] + [entries[0]] * 600


def _mixed_records(rng: random.Random) -> list[dict]:
    types = [
        "sample.Left",
        "sample.Right",
        "sample.left",
        "legacy.Left",
        "sample.Left ",
        "",
    ]
    values = [None, 0, -1, 2**31 - 1, -(2**31)]
    return [
        {
            "record_type": name,
            "left_value": rng.choice(values),
            "right_value": rng.choice(values),
        }
        for name in rng.choices(types, k=300)
    ]


def _record_texts() -> list[dict]:
    values = [
        "0",
        "-0",
        "2147483647",
        "-2147483648",
        "2147483648",
        "9223372036854775808",
        "01",
    ]
    values += [
        "1.0",
        "1e2",
        '"1"',
        '"s"',
        '"\\"\\u00e9"',
        '""',
        "null",
        "true",
        "[1]",
        "{}",
        "NaN",
    ]
    left_texts = [f'{{"left_value": {value}}}' for value in values] + [
        '\n{ "left\\u005fvalue" :\t1 }\r\n',
        '{"left_value":"x","left_value":2}',
        '{"left_value":2,"left_value":null}',
        '{"left_value":1,"extra":null}',
        '{"LEFT_VALUE":1}',
        "{'left_value':1}",
        '{"left_value":1} x',
        '{"left_value":1}}',
        '{"left_value":1},"end":0}',
        '{"left_value":1',
        '[{"left_value":1}]',
        '"{\\"left_value\\":1}"',
        "{}",
        "null",
        "",
    ]
    nested_texts = [
        f'{{"right":{{"right_value":2}},"left":{left}}}' for left in left_texts
    ]
    unions = [
        f'{{"{branch}":{value}}}' for branch in ("long", "string") for value in values
    ]
    unions += [*values, '{"int":1}', '{"long":1,"string":""}', '{"null":null}']
    all_null_json = json.dumps(dict.fromkeys(field_names(JOB_LOG_MESSAGE)))
    messages = [
        f'{all_null_json[:-1]},"{key}":{union}}}'
        for key in ("job_id", "timestamp_ms")
        for union in unions
    ]
    texts_by_type = {
        "sample.Left": [None, *left_texts],
        "sample.LeftAndRight": nested_texts,
        "sample.JobLogMessage": ['{"job_id":null}', *messages],
        "sample.left": left_texts[:1],
    }
    pairs = [(name, text) for name in texts_by_type for text in texts_by_type[name]]
    return [
        {"text_id": _FIRST_ID + i, "record_type": name, "json_text": text}
        for i, (name, text) in enumerate(pairs)
    ]


def _avro_files() -> list[dict]:
    left_records = [
        {"left_value": value} for value in (1, 1, 2, 3, -1, 2**31 - 1, 2**31 - 1)
    ]
    valid_file = encode_container(LEFT, left_records)
    entry = {"session_id": "é", "status": "", "session_start": True, "timestamp_ms": -5}
    old_entry_schema = record_schema(
        "LogEntry", timestamp_ms="int", status="string", session_id="string"
    )
    no_timestamp_schema = record_schema(
        "LogEntry", session_id="string", status="string"
    )
    nullable_left_schema = record_schema("Left", left_value=["null", "int"])
    files = {
        "sound.avro": valid_file,
        "_hidden #1 100%+[é].avro": encode_container(
            LEFT, left_records, "deflate", deflate
        ),
        ".avro": encode_container(
            {**LEFT, "name": "Left", "namespace": "sample", "doc": "x"}, left_records
        ),
        "no blocks.avro": encode_header(RIGHT),
        "right.avro": encode_container(
            RIGHT, [{"right_value": value} for value in range(11, 20)]
        ),
        "wide.avro": encode_container(
            LEFT_AND_RIGHT, [{"left": left_records[0], "right": {"right_value": 2}}]
        ),
        "legacy.avro": encode_container({**LEFT, "name": "legacy.Left"}, left_records),
        "long.avro": encode_container(
            record_schema("Left", left_value="long"), left_records
        ),
        "nullable.avro": encode_container(nullable_left_schema, [{"left_value": None}]),
        "entries.avro": encode_container(LOG_ENTRY, [entry] * 2),
        "old entries.avro": encode_container(old_entry_schema, [entry]),
        "untimed entries.avro": encode_container(no_timestamp_schema, [entry]),
        "gadgets.avro": encode_container(GADGET, GADGETS),
        "empty.avro": b"",
        "text.avro": b"not an Avro file",
        "cut header.avro": valid_file[:30],
        "cut block.avro": valid_file[:-20],
        "cut marker.avro": valid_file[:-1],
        "wrong marker.avro": valid_file[:-1] + b"?",
        "bad deflate.avro": encode_header(LEFT, "deflate")
        + encode_block(1, b"\xff\xff\xff"),
        "short block.avro": valid_file + encode_block(2, b"\x80\x01"),
        "long block.avro": valid_file + encode_block(1, b"\x02\x04"),
        "huge text.avro": encode_header(LOG_ENTRY)
        + encode_block(1, encode(2**31 - 100, "long")),
        "not UTF-8.avro": encode_header(LOG_ENTRY) + encode_block(1, b"\x02\xff\0\0\0"),
        "no such branch.avro": encode_header(nullable_left_schema)
        + encode_block(1, b"\x01\0"),
        "upper.AVRO": valid_file,
        "unfinished.avro.tmp": valid_file,
    }
    return [
        {
            "file_path": f"inbox/day {i % 3}/{name}",
            "file_bytes": content,
            "modified_ms": i - 5,
        }
        for i, (name, content) in enumerate(files.items())
    ]


def _transfer_tables() -> dict[str, list[dict]]:
    sources = {
        "/in/a.bin": b"\0\xff\r\n",
        "/in/.hidden": b"hidden",
        "/in/_empty": b"",
        "/in/100% #1+[é]_\\.txt": b"odd name",
        "/in/unreadable": None,
        "/in/unreadable too": None,
        "/in/same": b"same",
        "/in/short": b"short and more",
        "/in/stale": b"new",
        "/in/longer": b"long",
        "/in/deep/a.bin": b"one",
        "/in/deeper/a.bin": b"two",
        "/in/deep/\U0001f600": b"one character",
        "/IN/upper": b"upper",
    }
    requests = [
        ("ftp://odd.example/in/*", "odd"),
        ("ftp://odd.example/in/s*", "odd/"),
        ("ftp://odd.example/in/dee*/a.bin", "odd/clash"),
        ("ftp://odd.example/*/deep/?", "odd/single"),
        ("ftp://odd.example/in/100% #1+[é]_\\.*", "odd/literal"),
        ("ftp://odd.example/in/%", "odd/none"),
        ("ftp://odd.example/in/sam_", "odd/none"),
        ("ftp://odd.example", "odd/none"),
        ("FTP://odd.example/in/*", "odd/none"),
    ]
    targets = {
        "odd/same": b"same",
        "odd/short": b"short",
        "odd/stale": b"old",
        "odd/longer": b"longer",
        "odd/.hidden": b"",
        "odd/unreadable": b"left over",
        "odd/clash/a.bin": b"left over",
        "odd/stray": b"stray",
    }
    return {
        "remote_files": [
            {"server": "odd.example", "source_path": path, "file_bytes": content}
            | ({"listed_bytes": 1, "modified_ms": -i} if i % 2 else {})
            for i, (path, content) in enumerate(sources.items())
        ],
        "transfer_requests": [
            {"request_id": _FIRST_ID + i, "input_uri": uri, "output_dir": output_dir}
            for i, (uri, output_dir) in enumerate(requests)
        ],
        "target_files": [
            {"target_path": path, "file_bytes": b} for path, b in targets.items()
        ],
    }
