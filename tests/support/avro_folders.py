"""Helpers for creating Avro input directories and recording how they are scanned."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from eventlens.schemas import LEFT
from eventlens.sources import avro_decoding
from tests.support.avro_bytes import encode_container
from tests.support.files import write_files


def make_left_file(*values: int, **options: object) -> bytes:
    """Encode the values as an Avro container file with the ``LEFT`` schema."""
    return encode_container(
        LEFT, [{"left_value": value} for value in values], **options
    )


def write_inbox(base_dir: Path, **files: bytes) -> str:
    """Write each file as ``in/NAME.avro`` and return a glob pattern matching them."""
    write_files(
        base_dir / "in", {f"{name}.avro": content for name, content in files.items()}
    )
    return f"{base_dir}/in/*.avro"


def rejection_reasons(rejected_df: DataFrame) -> dict[str, str]:
    """Return rejection reasons keyed by file name."""
    return {
        row.file_path.rpartition("/")[2]: row.reason for row in rejected_df.collect()
    }


@contextmanager
def decoding_scans() -> Iterator[list[list[str]]]:
    """Record the paths of each scan that decodes values, ignoring scans that skip them."""
    original_scan = avro_decoding._scan_paths
    scans = []

    def scan_spy(spark, paths, record, tolerant):
        if paths and record is not avro_decoding._EMPTY_RECORD_SCHEMA:
            scans.append(list(paths))
        return original_scan(spark, paths, record, tolerant)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(avro_decoding, "_scan_paths", scan_spy)
        yield scans
