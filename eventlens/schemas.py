"""Avro schemas for the records that the jobs read and write."""

from typing import Any

from eventlens.avro_schema import Schema

NAMESPACE = "sample"

_OPTIONAL_STRING = ["null", "string"]
_OPTIONAL_LONG = ["null", "long"]


def record_schema(
    name: str, defaults: dict[str, Any] | None = None, /, **fields: Schema
) -> Schema:
    """Build an Avro record schema, prefixing an unqualified ``name`` with ``NAMESPACE``."""
    field_defs = [{"name": field, "type": schema} for field, schema in fields.items()]
    for field in field_defs:
        if defaults and field["name"] in defaults:
            field["default"] = defaults[field["name"]]
    full_name = name if "." in name else f"{NAMESPACE}.{name}"
    return {"type": "record", "name": full_name, "fields": field_defs}


def field_names(schema: Schema) -> list[str]:
    """Return a record schema's field names in order."""
    return [field["name"] for field in schema["fields"]]


LEFT = record_schema("Left", left_value="int")
RIGHT = record_schema("Right", right_value="int")
LEFT_AND_RIGHT = record_schema("LeftAndRight", left=LEFT, right=RIGHT)

LOG_ENTRY = record_schema(
    "LogEntry",
    {"session_start": False},
    session_id="string",
    status="string",
    session_start="boolean",
    timestamp_ms="long",
)

WINDOW_POINTS = record_schema(
    "WindowPoints",
    timestamps_ms={"type": "array", "items": "long"},
    max_timestamp_ms="long",
)

_MESSAGE_FIELDS = {
    "project_id": _OPTIONAL_STRING,
    "job_id": _OPTIONAL_STRING,
    "job_name": _OPTIONAL_STRING,
    "job_status": _OPTIONAL_STRING,
    "timestamp_ms": _OPTIONAL_LONG,
    "workflow_status": _OPTIONAL_STRING,
    "create_workflow_job_request": _OPTIONAL_STRING,
}
JOB_LOG_MESSAGE = record_schema("JobLogMessage", **_MESSAGE_FIELDS)
ARCHIVED_MESSAGE = record_schema(
    "ArchivedJobLogMessage", line_id="long", **_MESSAGE_FIELDS
)

JOB_STATUS = record_schema("JobStatus", timestamp_ms="long", status="string")
WORKFLOW_STATUS = record_schema("WorkflowStatus", timestamp_ms="long", status="string")
JOB_SUMMARY = record_schema(
    "JobSummary",
    project_id=_OPTIONAL_STRING,
    job_id=_OPTIONAL_STRING,
    job_name=_OPTIONAL_STRING,
    job_status=["null", JOB_STATUS],
    workflow_status=["null", WORKFLOW_STATUS],
)

TRANSFER_RESULT = record_schema(
    "TransferResult",
    server="string",
    source_path="string",
    target_path="string",
    status="string",
    copied_bytes=_OPTIONAL_LONG,
    sha256=_OPTIONAL_STRING,
    error=_OPTIONAL_STRING,
)
