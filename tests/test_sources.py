"""Test file listing, batch tables and scratch storage."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, isnull, lit, raise_error

from eventlens.functions.paths import relative_to
from eventlens.session import run_concurrently, settings
from eventlens.sources.batch_tables import AppendTable, KeyedTable
from eventlens.sources.file_access import split_uri
from eventlens.sources.listing import list_files
from eventlens.sources.scratch import RollingStage, scratch_path, scratch_scope, stage
from eventlens.sources.sinks import write_parquet
from eventlens.sources.storage import Storage
from tests.support.files import (
    SimulatedCrash,
    snapshot,
    stopping_before_commit,
    write_files,
)
from tests.support.tables import assert_rows, make_df

FILE_PATHS = [
    "a.x",
    ".x",
    "_b.x",
    "a.X",
    "d/a.x",
    "d/[a].x",
    "e%20#/a.x",
    "d/e/f/g/a.x",
]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*.x", ["a.x", ".x", "_b.x"]),
        ("?/[a].x", ["d/[a].x"]),
        ("e%20#/a.x", ["e%20#/a.x"]),
        ("**/a.x", ["a.x", "d/a.x", "e%20#/a.x", "d/e/f/g/a.x"]),
        ("missing/*", []),
    ],
)
def test_list_files_includes_empty_and_hidden_files(spark, tmp_path, pattern, expected):
    write_files(tmp_path, dict.fromkeys(FILE_PATHS, b""))
    files_df = list_files(spark, f"{tmp_path}/{pattern}")
    assert_rows(
        files_df.select(relative_to("file_path", f"file:{tmp_path}")), zip(expected)
    )


def test_write_parquet_overwrites_partial_output_but_not_unrelated_files(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {"mine/notes.txt": b"keep", "out/_temporary/0/x": b"", "out/part-0": b""},
    )
    for path in ("mine", "mine/notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), f"{tmp_path}/{path}")
    assert (tmp_path / "mine/notes.txt").read_bytes() == b"keep"
    write_parquet(spark.range(1), f"{tmp_path}/out")
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(0,)])


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/out")
    write_files(tmp_path, {"out/_notes.txt": b"keep"})
    previous_output = snapshot(tmp_path / "out")
    write_parquet(
        spark.read.parquet(f"{tmp_path}/out").filter("id = 2"), f"{tmp_path}/out/"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(2,)])
    assert [
        snapshot(backup_dir) for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [previous_output]


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    write_parquet(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(Exception, match="halfway"):
        write_parquet(
            spark.range(1).filter(isnull(raise_error("halfway"))), f"{tmp_path}/out"
        )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(0,)])


def test_list_files_distributes_deep_subtree_across_tasks(spark, tmp_path):
    write_files(tmp_path, {f"a/b/c/d/e/{i}/file": b"" for i in range(40)})
    files_df = list_files(spark, f"{tmp_path}/**/file")
    files_per_task = Counter(files_df.select(input_file_name()).collect()).values()
    assert sum(files_per_task) == 40 and max(files_per_task) < 30


def test_list_files_stages_one_table_for_nested_single_child_directories(
    spark, tmp_path
):
    write_files(tmp_path, {f"{'lone/' * 12}{i}/file": b"" for i in range(3)})
    files_df = list_files(spark, f"{tmp_path}/**/file")
    assert files_df.count() == 3
    assert (
        len({part_file.rpartition("/")[0] for part_file in files_df.inputFiles()}) == 1
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), "id bigint")

    with stopping_before_commit(-5), pytest.raises(SimulatedCrash):
        open_table().append(spark.range(100), -5)
    assert open_table().read().isEmpty()
    for _ in range(2):
        open_table().append(spark.range(2), -5)
    assert_rows(open_table().read(), [(0,), (1,)])


def test_append_table_is_plain_parquet_partitioned_by_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (10, 9):
        table.append(spark.range(batch_id, 11), batch_id)
    assert table.batch_ids == [9, 10]
    assert_rows(spark.read.parquet(str(tmp_path)), [(9, 9), (10, 9), (10, 10)])
    assert_rows(table.read_batch(10).union(table.read_batch(11)), [(10,)])


def test_keyed_table_reads_latest_row_per_key_without_shuffle_or_aggregation(
    spark, tmp_path, capsys
):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=2)
    batches = {
        5: [("a", 9), ("b", 9), (None, 9)],
        6: [],
        7: [(None, 7)],
        -1: [("a", None)],
    }
    for batch_id, rows in [*batches.items(), (5, [("b", 0)])]:
        table.upsert(make_df(spark, rows, schema), batch_id)
    assert_rows(table.read(), [("a", None), ("b", 9), (None, 7)])
    assert table.batch_ids == [-1, 5, 6, 7]
    table.read().explain()
    assert not re.search("Exchange|Aggregate", capsys.readouterr().out)
    with pytest.raises(ValueError, match="bucket_of_2"):
        KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=3).read()


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    def make_batch(*range_args, n):
        return spark.range(*range_args).withColumn("n", lit(n))

    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(make_batch(16_000, n=0), 0)
    with stopping_before_commit(1), pytest.raises(SimulatedCrash):
        table.upsert(make_batch(16_000, n=1), 1)
    assert table.read().filter("n > 0").isEmpty()
    table.upsert(make_batch(7, 8, n=2), 1)
    assert_rows(table.read().groupBy("n").count(), [(0, 15_999), (2, 1)])
    (rewritten_bucket,) = tmp_path.glob("*_batch_id=1/bucket*")
    assert 800 < spark.read.parquet(str(rewritten_bucket)).count() < 1200


def test_upsert_evicts_rows_only_when_expiry_condition_is_true(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], buckets=1)
    for batch_id, cutoff in enumerate([None, None, 1, 1]):
        table.upsert(
            spark.range(batch_id, batch_id + 1), batch_id, col("id") < lit(cutoff)
        )
    assert_rows(table.read(), [(1,), (2,), (3,)])


def test_writer_limits_history_and_deletes_only_its_own_batches(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "id bigint", ["id"], history=2)

    open_table().upsert(spark.range(1), 0)
    writer = open_table()
    for batch_id, n_rows in enumerate([9, 1, 1, 1, 1], 1):
        previous_df = writer.read()
        writer.upsert(spark.range(n_rows), batch_id)
    assert writer.batch_ids == [0, 1, 4, 5]
    assert_rows(writer.read().union(previous_df), [(n,) for n in range(9)] * 2)
    assert [batch_dir[-2:] for batch_dir in writer.superseded_folders()] == ["=0", "=4"]


def test_rolling_stage_keeps_only_latest_state(spark):
    rolling_stage = RollingStage("state")
    initial_df = rolling_stage(spark.range(3))
    initial_files = [Path(split_uri(file)[2]) for file in initial_df.inputFiles()]
    assert_rows(rolling_stage(initial_df.filter("id > 0")), [(1,), (2,)])
    assert not any(map(Path.exists, initial_files))


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_data(spark):
    def get_first_input_file(df):
        return Path(split_uri(df.inputFiles()[0])[2])

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "any").startswith(Storage(spark).qualify(checkpoint_dir))
    unscoped_file = get_first_input_file(stage(spark.range(1), "lasting"))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(stage(spark.range(1), "passing"))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "77", "spark.eventlens.madeUp": "x"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        run_concurrently(spark, [lambda: 1, lambda: 1 // 0])
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
