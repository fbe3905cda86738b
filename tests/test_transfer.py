from hashlib import sha256

import pytest
from pyspark import cloudpickle

from eventlens.plans.transfer import queries
from eventlens.plans.transfer.copying import resume, transfer, transfer_pattern
from eventlens.plans.transfer.manifest import plan_transfer
from eventlens.plans.transfer.servers import TableBackedServers
from tests.support import fake_ftp
from tests.support.avro_bytes import read_container
from tests.support.files import data_files, snapshot, write_files
from tests.support.tables import (
    Tables,
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    make_table_df,
)

cloudpickle.register_pickle_by_value(fake_ftp)


def make_transfer_requests_df(spark, *uri_dir_pairs):
    rows = (
        {"request_id": i, "input_uri": uri, "output_dir": output_dir}
        for i, (uri, output_dir) in enumerate(uri_dir_pairs)
    )
    return make_table_df(spark, "transfer_requests", *rows)


def make_stored_servers(spark, files):
    rows = (
        {"server": "s", "source_path": path, "file_bytes": b}
        for path, b in files.items()
    )
    return TableBackedServers(make_table_df(spark, "remote_files", *rows))


@pytest.mark.parametrize("client", [fake_ftp.FakeFtp, fake_ftp.LegacyFakeFtp])
def test_ftp_downloads_are_atomic(spark, tmp_path, client):
    write_files(tmp_path, {"broken.bin": b"earlier", "data.bin": b"earlier"})
    results_df = transfer_pattern(
        spark, "ftp://files.example/pub/?/*.bin", str(tmp_path), client
    )

    data = fake_ftp.FILES["/pub/a/data.bin"]
    assert_rows(
        results_df.select("source_path", "status", "copied_bytes", "sha256"),
        [
            ("/pub/a/data.bin", "copied", len(data), sha256(data).hexdigest()),
            ("/pub/b/.empty.bin", "copied", 0, sha256().hexdigest()),
            ("/pub/b/broken.bin", "failed", None, None),
            ("/pub/b/denied.bin", "failed", None, None),
        ],
    )
    target_files = {
        path.name: path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
    }
    assert target_files == {
        "data.bin": data,
        ".empty.bin": b"",
        "broken.bin": b"earlier",
    }
    manifest = [
        read_container(path.read_bytes()) for path in data_files(tmp_path / "_manifest")
    ]
    assert sum(len(file.records) for file in manifest) == 4


def test_transfer_is_idempotent_and_rejects_conflicts_and_path_traversal(
    spark, tmp_path
):
    servers = make_stored_servers(
        spark, {"/a/twin": b"1", "/b/twin": b"2", "/a/sole": b"3"}
    )
    requests_df = make_transfer_requests_df(
        spark, ("ftp://s/*/*", "out"), ("ftp://s/a/sole", "../outside")
    )
    for _ in range(2):
        results_df = transfer(
            requests_df, servers, f"{tmp_path}/site/root", f"{tmp_path}/manifest"
        )
        non_conflicting = [("out/sole", "copied"), ("../outside/sole", "failed")]
        assert_rows(
            results_df.select("target_path", "status"),
            non_conflicting + [("out/twin", "conflict")] * 2,
        )
        assert snapshot(tmp_path / "site") == {"root/out/sole": b"3"}


def test_resume_writes_only_missing_or_stale_files(spark, tmp_path):
    sources = {"right": b"new", "stale": b"new", "missing": b""}
    servers = make_stored_servers(
        spark, {f"/{name}": content for name, content in sources.items()}
    )
    requests_df = make_transfer_requests_df(spark, ("ftp://s/*", "out/"))
    output_dir = tmp_path / "out"
    write_files(output_dir, {"right": b"new", "stale": b"old", "stray": b"old"})
    original_stat = (output_dir / "right").stat()

    def resume_and_get_actions():
        resume(requests_df, servers, str(tmp_path), f"{tmp_path}/log")
        return dict(
            spark.read.parquet(f"{tmp_path}/log")
            .select("target_path", "action")
            .collect()
        )

    assert resume_and_get_actions() == {
        "out/right": "kept",
        "out/stale": "replaced",
        "out/missing": "copied",
    }
    assert set(resume_and_get_actions().values()) == {"kept"}
    assert snapshot(output_dir) == sources | {"stray": b"old"}
    assert (output_dir / "right").stat().st_mtime_ns == original_stat.st_mtime_ns


def test_unwritable_target_does_not_block_other_transfers(spark, tmp_path):
    write_files(tmp_path, {"out/folder/inside": b"kept"})
    servers = make_stored_servers(
        spark, dict.fromkeys(["/folder", "/" + "long" * 100, "/fine"], b"x")
    )
    log_df = resume(
        make_transfer_requests_df(spark, ("ftp://s/*", "out")),
        servers,
        str(tmp_path),
        f"{tmp_path}/l",
    )
    assert_rows(log_df.select("action"), zip(["failed", "failed", "copied"]))
    assert snapshot(tmp_path / "out") == {"folder/inside": b"kept", "fine": b"x"}


def test_plan_transfer_reports_invalid_and_unmatched_requests(spark, tmp_path):
    requests_df = make_transfer_requests_df(
        spark, ("ftp://s/a", "out"), ("ftp://s/b", "out"), ("s/a", "out")
    )
    plan_transfer(
        requests_df,
        make_stored_servers(spark, {"/a": b""}).listing(requests_df),
        str(tmp_path),
    )
    report_df = spark.read.parquet(str(tmp_path)).select("request_id", "state")
    assert_rows(report_df, enumerate(["matched", "no_match", "invalid"]))


@pytest.mark.parametrize(("job", "outcome"), [(transfer, "status"), (resume, "action")])
def test_equivalent_target_paths_conflict(spark, tmp_path, job, outcome):
    requests_df = make_transfer_requests_df(
        spark, ("ftp://s/1/*", "out"), ("ftp://s/2/*", "./out//")
    )
    servers = make_stored_servers(spark, {"/1/a": b"1", "/2/a": b"2", "/2/b": b"3"})
    results_df = job(requests_df, servers, f"{tmp_path}/to", f"{tmp_path}/log")
    assert_rows(
        results_df.select("target_path", outcome),
        [("out/a", "conflict"), ("./out//a", "conflict"), ("./out//b", "copied")],
    )
    assert snapshot(tmp_path / "to") == {"out/b": b"3"}


def test_parent_directory_segments_resolve_to_same_target(spark, tmp_path):
    dir_pairs = [
        ("1", "out"),
        ("2", "out/x/y/../.."),
        ("2", "else/../out"),
        ("2", "out/../../to"),
    ]
    requests_df = make_transfer_requests_df(
        spark,
        *((f"ftp://s/{source}/*", output_dir) for source, output_dir in dir_pairs),
    )
    servers = make_stored_servers(spark, {"/1/a": b"1", "/2/a": b"2", "/2/b": b"3"})
    write_files(tmp_path / "to", {"out/b": b"0"})
    log_df = resume(requests_df, servers, f"{tmp_path}/to", f"{tmp_path}/log")
    assert_rows(
        log_df.select("target_path", "action"),
        [(f"{output_dir}/a", "conflict") for _, output_dir in dir_pairs[:3]]
        + [(f"{output_dir}/b", "replaced") for _, output_dir in dir_pairs[1:3]]
        + [("out/../../to/a", "failed"), ("out/../../to/b", "failed")],
    )
    assert snapshot(tmp_path / "to") == {"out/b": b"3"}


@parametrize_queries(queries.transfer_files, queries.transfer_resume)
def test_equivalent_target_paths_match_reference_sql(spark, tmp_path, query):
    dir_pairs = [
        ("1", "out"),
        ("2", "./out//"),
        ("2", "else/../out"),
        ("1", "../../out"),
    ]
    sources = {"/1/a": b"1", "/2/a": b"2", "/2/b": b"3", "/2/c": b"4", "/2/d": None}
    existing_targets = {"x/../out/a": b"0", "out//b": b"3", "./out/d": b""}
    tables = Tables.create(
        tmp_path,
        transfer_requests=[
            {
                "request_id": i,
                "input_uri": f"ftp://s/{source}/*",
                "output_dir": output_dir,
            }
            for i, (source, output_dir) in enumerate(dir_pairs)
        ],
        remote_files=[
            dict(server="s", source_path=p, file_bytes=b) for p, b in sources.items()
        ],
        target_files=[
            dict(target_path=p, file_bytes=b) for p, b in existing_targets.items()
        ],
    )
    assert_matches_sql(spark, tables, query)
