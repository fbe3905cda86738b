"""Read text files line by line, preserving a leading byte order mark (BOM, U+FEFF).

Spark's reader strips the BOM only from the first line of a file. It is restored here so that a
line's content does not depend on its position in the file.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from eventlens.functions.paths import decode_file_path
from eventlens.sources.file_access import open_decompressed
from eventlens.sources.scratch import stage
from eventlens.sources.tasks import Row, map_partitions

_BOM = "\ufeff"


def restore_byte_order_marks(df: DataFrame, path: str, line_col: str) -> DataFrame:
    """Restore BOMs in ``line_col`` and add ``file_path`` to a scan of the text files at ``path``.

    Tasks get the file paths from a second, metadata-only scan.
    """
    lines = df.select("*", "_metadata.file_path")
    partition_cols = ["file_path", line_col]
    files = df.sparkSession.read.format("binaryFile").load(path)
    files = files.select(decode_file_path(col("_metadata.file_path")).alias("path"))
    first_lines = map_partitions(
        files, _read_first_lines_with_bom, "path string, first_line binary"
    )
    if first_lines.isEmpty():
        return lines

    first_lines = stage(first_lines, "first-lines")
    matches_first_line = (decode_file_path(col("file_path")) == col("path")) & (
        col(line_col).cast("binary") == col("first_line")
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(line_col)
    )
    restored = concat(when(row_number == 1, _BOM).otherwise(""), line_col)
    matched = lines.join(first_lines, matches_first_line, "left_semi").withColumn(
        line_col, restored
    )
    return lines.join(first_lines, matches_first_line, "left_anti").union(matched)


def _read_first_lines_with_bom(files: Iterator[Row]) -> Iterator[Row]:
    for file in files:
        with open_decompressed(file["path"]) as stream:
            if stream.read(len(_BOM.encode())) == _BOM.encode():
                yield file | {
                    "first_line": re.match(rb"[^\r\n]*", stream.readline())[0]
                }
