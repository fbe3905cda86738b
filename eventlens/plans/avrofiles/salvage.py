"""Recovery of intact blocks from corrupt Avro files, which all other jobs reject entirely."""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from eventlens.avro_schema import type_name
from eventlens.sources.avro_container import Block, CorruptFileError, open_container
from eventlens.sources.avro_folder import catalog_files
from eventlens.sources.avro_headers import (
    SPLIT_BYTES,
    split_into_byte_ranges,
    parse_header_schema,
)
from eventlens.sources.listing import list_files
from eventlens.sources.scratch import scratch_path, stage
from eventlens.sources.sinks import write_parquet
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tasks import Row, map_partitions, repartition_by_file_size

_RUN_SCHEMA = (
    "file_path string, record_name string, header_bytes bigint, start bigint, "
    "blocks array<struct<start:bigint,end:bigint,n_records:bigint>>"
)


def salvage_files(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Copy the valid blocks of corrupt files into new files and return a per-file recovery report.

    A block starts after any occurrence of the sync marker from a valid header. It is valid if it has
    its declared size, ends with the marker and decodes to exactly its declared record count. The
    report has ``n_blocks`` (valid blocks), ``n_records`` (records read back from them) and
    ``lost_bytes`` (bytes in neither a valid block nor a valid header).

    Overwrites any existing output with a table that maps each source ``file_path`` to the ``name``
    of a file in the ``recovered`` subfolder. The source files are not modified.
    """
    require_paths(input_pattern=input_pattern, output_path=output_path)
    catalog_df = catalog_files(list_files(spark, input_pattern))
    corrupt_df = catalog_df.filter(col("damage").isNotNull()).select(
        "file_path", "size_bytes"
    )
    runs = stage(
        map_partitions(
            split_into_byte_ranges(corrupt_df, split_bytes),
            _scan_block_runs,
            _RUN_SCHEMA,
        ),
        "runs",
    )
    valid_runs_df = stage(
        _find_valid_runs(runs.filter(size("blocks") > 0)), "good-runs"
    )

    write_parquet(
        valid_runs_df.select("file_path", _run_file_name().alias("name")), output_path
    )
    recovered_df = _validate_runs(
        valid_runs_df, f"{Storage(spark).qualify(output_path)}/recovered"
    )
    totals_df = recovered_df.groupBy("file_path").agg(
        F.sum(size("blocks")).alias("n_blocks"),
        F.sum("n_records").alias("n_records"),
        F.sum(_run_bytes()).alias("block_bytes"),
    )
    headers_df = runs.filter(col("start") == 0).select(
        "file_path", "record_name", "header_bytes"
    )
    lost_bytes = (col("size_bytes") - col("header_bytes") - col("block_bytes")).alias(
        "lost_bytes"
    )
    report_df = (
        corrupt_df.join(headers_df, "file_path", "left")
        .join(totals_df, "file_path", "left")
        .fillna(0)
    )
    return report_df.select(
        "file_path", "record_name", "n_blocks", "n_records", lost_bytes
    )


def _scan_block_runs(ranges: Iterator[Row]) -> Iterator[Row]:
    """Yield one *run* per readable byte range: the candidate blocks found in that range."""
    for row in ranges:
        with suppress(CorruptFileError), open_container(row["file_path"]) as file:
            yield row | {
                "record_name": type_name(parse_header_schema(file.schema_text)),
                "header_bytes": file.header_bytes,
                "blocks": list(file.framed_blocks(row["start"], row["end"])),
            }


def _find_valid_runs(runs: DataFrame) -> DataFrame:
    """Filter each run down to the blocks that decode successfully.

    Most runs decode as a whole, so only the failed runs are retried block by block.
    """
    spark = runs.sparkSession
    columns = ["file_path", "start", "blocks"]
    validation_df = _validate_runs(runs, scratch_path(spark, "runs"))
    valid_runs_df = validation_df.filter("sound").select(columns)
    failed_runs_df = validation_df.filter("NOT sound")
    if failed_runs_df.isEmpty():
        return valid_runs_df
    single_blocks_df = failed_runs_df.withColumn(
        "blocks", explode(transform("blocks", lambda b: array(b)))
    )
    valid_blocks_df = _validate_runs(
        single_blocks_df, scratch_path(spark, "blocks")
    ).filter("sound")
    sorted_blocks = sort_array(flatten(collect_list("blocks"))).alias("blocks")
    return valid_runs_df.union(
        valid_blocks_df.groupBy("file_path", "start").agg(sorted_blocks)
    )


def _validate_runs(runs: DataFrame, folder: str) -> DataFrame:
    """Write each run to a file and read it back to get its validity (``sound``) and ``n_records``."""
    named_runs_df = runs.select(
        "file_path", "start", "blocks", _run_file_name().alias("excerpt")
    )
    schema = f"{named_runs_df.schema.toDDL()}, size_bytes bigint, modified_ms bigint"
    written_df = map_partitions(
        repartition_by_file_size(named_runs_df, _run_bytes()),
        partial(_write_runs, folder),
        schema,
    )
    written_df = stage(written_df, "excerpts")
    files_df = written_df.select(
        col("excerpt").alias("file_path"), "size_bytes", "modified_ms"
    )
    validation_df = catalog_files(files_df).select(
        col("file_path").alias("excerpt"), isnull("damage").alias("sound"), "n_records"
    )
    return written_df.join(validation_df, "excerpt")


def _write_runs(folder: str, runs: Iterator[Row]) -> Iterator[Row]:
    for run in runs:
        path = f"{folder}/{run['excerpt']}"
        with open_container(run["file_path"]) as file:
            size_bytes = file.excerpt((Block(**block) for block in run["blocks"]), path)
        yield run | {"excerpt": path, "size_bytes": size_bytes}


def _run_file_name() -> Column:
    return format_string(
        "%s-%d.avro", sha2("file_path", 256), get("blocks", 0)["start"]
    )


def _run_bytes() -> Column:
    return aggregate(
        "blocks",
        lit(0).cast("long"),
        lambda acc, block: acc + block["end"] - block["start"],
    )
