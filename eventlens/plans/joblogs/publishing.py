"""Jobs that publish job summaries for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    inline,
    spark_partition_id,
    struct,
    when,
)

from eventlens.functions.avro_json import to_avro_json
from eventlens.operators.keyed import aggregate_by
from eventlens.plans.joblogs.messages import has_content, has_job
from eventlens.plans.joblogs.parsing import parse_lines
from eventlens.plans.joblogs.summary import (
    as_summaries,
    state_aggregates,
    state_columns,
)
from eventlens.schemas import JOB_SUMMARY
from eventlens.sources.scratch import stage
from eventlens.sources.sinks import write_parquet, write_text
from eventlens.sources.storage import require_paths
from eventlens.sources.text_lines import restore_byte_order_marks


def summarize_log_files(
    spark: SparkSession, input_path: str, output_path: str, *, permissive: bool = False
) -> DataFrame:
    """Summarize text files of JSON log lines, overwrite the stored summaries and return them.

    Writes a ``summaries`` table and a ``quarantine`` table of malformed lines. Without
    ``permissive``, a malformed line fails the job before the output is modified.
    """
    require_paths(input_path=input_path, output_path=output_path)
    raw_lines = spark.read.schema("raw_line string").text(input_path)
    lines = restore_byte_order_marks(raw_lines, input_path, "raw_line")
    aggregated = stage(
        _states_and_malformed(parse_lines(lines, permissive=permissive)), "states"
    )
    malformed_lines = aggregated.filter(~has_job()).select(
        inline(array_repeat("line", "copies"))
    )
    write_parquet(malformed_lines, f"{output_path}/quarantine")
    summaries = as_summaries(aggregated.filter(has_job()).drop("line", "copies"))
    write_parquet(summaries, f"{output_path}/summaries")
    return spark.read.parquet(f"{output_path}/summaries")


def _states_and_malformed(messages: DataFrame) -> DataFrame:
    """Compute job states and count the ``copies`` of each malformed ``line`` in one aggregation.

    Duplicates are counted per input partition to avoid skew when a heavily duplicated line is
    expanded again for writing.
    """
    is_malformed = col("malformed")
    records = messages.filter(is_malformed | (has_job() & has_content())).select(
        "job_id",
        *state_columns(),
        when(is_malformed, struct("file_path", "raw_line")).alias("line"),
        when(is_malformed, spark_partition_id()).alias("task"),
    )
    row_count = count("*").alias("copies")
    aggregated = aggregate_by(
        records, ["job_id", "line", "task"], *state_aggregates(), row_count
    ).drop("task")
    return aggregated.withColumn("copies", when(~has_job(), col("copies")).cast("int"))


def publish_as_json(summaries: DataFrame, output_path: str) -> DataFrame:
    """Write each summary as one line in Avro's JSON encoding; return ``job_id, json_text``."""
    json_text = to_avro_json(struct("*"), JOB_SUMMARY)
    serialized = stage(
        summaries.select("job_id", json_text.alias("json_text")), "summary-texts"
    )
    write_text(serialized.select("json_text"), output_path)
    return serialized
