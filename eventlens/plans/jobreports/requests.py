"""Extraction of job details from the nested JSON request in job creation messages."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    transform,
    try_add,
)

from eventlens.functions.columns import once
from eventlens.functions.json_text import (
    build_nested_ddl,
    parse_document,
    parse_json,
    string_value,
)
from eventlens.operators.keyed import aggregate_by
from eventlens.plans.joblogs.messages import REQUEST, creation, has_job, is_creation

_STEPS_PATH = "job.workflow.runnable_workflow.steps"
_ENVIRONMENT_PATH = "job.workflow.environment"


class _DetailSpec(NamedTuple):
    """The JSON path, parsed data type and conversion function for a request detail."""

    path: str
    parsed_as: str = "variant"
    convert: Callable[[Column], Column] = string_value


def _extract_from_each(json_objects: Column, key: str, data_type: str) -> Column:
    """Parse ``key`` from each element separately, so a malformed one cannot affect the rest."""
    return transform(
        json_objects, lambda text: parse_json(text, f"{key} {data_type}")[key]
    )


def _sum_workers(pools: Column) -> Column:
    def add_null_safe(total: Column, workers: Column) -> Column:
        return coalesce(try_add(total, workers), total, workers)

    return aggregate(
        _extract_from_each(pools, "num_workers", "bigint"),
        lit(None).cast("long"),
        add_null_safe,
    )


_DETAIL_SPECS = {
    "job_name": _DetailSpec("job.name"),
    "n_steps": _DetailSpec(
        _STEPS_PATH, "array<string>", lambda steps: array_size(steps).cast("long")
    ),
    "step_types": _DetailSpec(
        _STEPS_PATH,
        "array<string>",
        lambda steps: _extract_from_each(steps, "type", "string"),
    ),
    "streaming": _DetailSpec(
        f"{_ENVIRONMENT_PATH}.streaming", "boolean", lambda flag: flag
    ),
    "sdk_version": _DetailSpec(f"{_ENVIRONMENT_PATH}.user_agent.version"),
    "input_path": _DetailSpec(f"{_ENVIRONMENT_PATH}.options.input"),
    "output_path": _DetailSpec(f"{_ENVIRONMENT_PATH}.options.output"),
    "n_workers": _DetailSpec(
        f"{_ENVIRONMENT_PATH}.worker_pools", "array<string>", _sum_workers
    ),
}


def unpack_request(df: DataFrame, *detail_names: str) -> DataFrame:
    """Replace the request column with the named details, parsing only those in a single pass.

    A detail is null if its path is missing or the request is not a single JSON object.
    """
    specs = {name: _DETAIL_SPECS[name] for name in detail_names}
    schema_ddl = build_nested_ddl(
        {spec.path: spec.parsed_as for spec in specs.values()}
    )
    detail_cols = (
        spec.convert(col(f"_request.{spec.path}")).alias(name)
        for name, spec in specs.items()
    )
    passthrough_cols = [
        name for name in df.columns if name not in (REQUEST, *detail_names)
    ]
    parsed_df = df.withColumn(
        "_request", once(parse_document(col(REQUEST), schema_ddl))
    )
    return parsed_df.select(*passthrough_cols, *detail_cols)


def earliest_requests(messages: DataFrame) -> DataFrame:
    """Return the ``project_id`` and request from each job's earliest creation message."""
    creations = messages.filter(has_job() & is_creation()).select(
        "job_id", creation(REQUEST).alias("first")
    )
    earliest_creations = aggregate_by(
        creations, ["job_id"], F.min("first").alias("first")
    )
    return earliest_creations.select("job_id", "first.project_id", f"first.{REQUEST}")


def request_details(messages: DataFrame) -> DataFrame:
    """Return each created job's project, name, size and data paths."""
    detail_names = (name for name in _DETAIL_SPECS if name != "step_types")
    return unpack_request(earliest_requests(messages), *detail_names)
