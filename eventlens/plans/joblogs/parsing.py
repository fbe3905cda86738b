"""Parse JSON log lines into typed job log messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    raise_error,
    struct,
    when,
)

from eventlens.functions.columns import let, once
from eventlens.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_integer,
    extract_fields_preserving_numbers,
    extract_top_level_fields,
    parse_bigint,
)
from eventlens.plans.joblogs.messages import REQUEST, is_creation
from eventlens.schemas import JOB_LOG_MESSAGE, field_names

MESSAGE_COLUMNS = field_names(JOB_LOG_MESSAGE)

_KEYS = [name for name in MESSAGE_COLUMNS if name != "job_name"]
_TIME = "timestamp_ms"


def parse_lines(
    lines: DataFrame, column: str = "raw_line", *, permissive: bool = False
) -> DataFrame:
    """Add ``malformed`` and the message columns to a batch or streaming DataFrame of log lines.

    A line is malformed unless it begins with a complete JSON object. By default a malformed line
    fails the job; in permissive mode it is flagged and its message columns are null.

    Each column is read from the top-level key of the same name, except ``job_name``, which is
    always null. Other keys are ignored. Missing keys and JSON nulls become null, empty strings are
    preserved, and nested values are returned as JSON text. The timestamp may be a number or a
    numeric string, and is truncated toward zero.
    """
    line = col(column)
    parse_error = raise_error(concat_ws(" ", lit("malformed job log line:"), line))

    def parse_with_fallback(fields: Column) -> Column:
        """Build the message, reparsing the few lines whose numbers may have been normalized."""
        needs_reparse = greatest(
            ~is_integer(fields[_TIME]), *(fields[key] == "0" for key in _KEYS)
        )
        return let(
            when(needs_reparse, extract_fields_preserving_numbers(line, _KEYS)),
            lambda n: build_message(fields, n),
        )

    def build_message(fields: Column, raw_numbers: Column) -> Column:
        values = {
            k: when(fields[k] == "0", raw_numbers[k]).otherwise(fields[k])
            for k in _KEYS
        }
        values["job_name"] = lit(None).cast("string")
        values[_TIME] = parse_bigint(coalesce(raw_numbers[_TIME], fields[_TIME]))
        parsed = when(
            fields.isNotNull() & fields[CORRUPT_RECORD_COLUMN].isNull(),
            struct(*(values[name].alias(name) for name in MESSAGE_COLUMNS)),
        )
        return parsed if permissive else parsed.otherwise(parse_error)

    return lines.withColumn(
        "_message",
        once(let(extract_top_level_fields(line, _KEYS), parse_with_fallback)),
    ).select(*lines.columns, col("_message").isNull().alias("malformed"), "_message.*")


def drop_large_fields(parsed: DataFrame, column: str = "raw_line") -> DataFrame:
    """Null out the raw text of valid lines and replace request payloads with empty strings."""
    malformed_text = when(col("malformed"), col(column))
    return parsed.withColumns(
        {column: malformed_text, REQUEST: when(is_creation(), "")}
    )
