"""Opening files from inside a task: local disks, HDFS, object stores and FTP servers."""

import ftplib
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from functools import cache
from typing import NamedTuple, Self
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

Consumer = Callable[[bytes], object]
FtpClient = Callable[[], ftplib.FTP]

CHUNK_BYTES = 2**20

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FTP_TIMEOUT_SECONDS = 60
_FTP_UNAVAILABLE = "550"


class Entry(NamedTuple):
    """One name in a folder."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified_ms: int | None


class Fingerprint(NamedTuple):
    """The length and the SHA-256, in lower-case hex, of some content."""

    size_bytes: int
    sha256: str


def compute_fingerprint(read: Callable[[Consumer], None]) -> Fingerprint:
    """Fingerprint the chunks that ``read`` hands to its argument."""
    digest, size = hashlib.sha256(), 0

    def consume(chunk: bytes) -> None:
        nonlocal size
        size += len(chunk)
        digest.update(chunk)

    read(consume)
    return Fingerprint(size, digest.hexdigest())


def split_uri(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and path. ``%``, ``#`` and ``?`` are ordinary characters of the path."""
    match = _URI.fullmatch(uri)
    if not match:
        raise ValueError(f"{uri} is not an absolute URI")
    return match[1], match[2] or "", match[3] or "/"


def safe_join(root: str, relative_path: str) -> str:
    """The URI of a path within ``root``. Paths come from data, so none may lead out of it."""
    resolved = posixpath.normpath(relative_path.lstrip("/"))
    if resolved.partition("/")[0] in (".", ".."):
        raise ValueError(f"{relative_path} leaves its folder")
    return f"{root.rstrip('/')}/{resolved}"


class FileAccess:
    """One task's access to files by URI. FTP connections are reused until the ``with`` ends."""

    def __init__(self, ftp_client: FtpClient = ftplib.FTP) -> None:
        self._ftp_client = ftp_client
        self._connections: dict[str, ftplib.FTP] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._connections:
            self._connections.popitem()[1].close()

    def entries(self, folder: str) -> list[Entry]:
        """What a folder holds, hidden and empty files included; nothing if it does not exist."""
        scheme, server, path = split_uri(folder)
        if scheme != "ftp":
            return _list_storage_entries(*_locate(folder))
        with suppress(FileNotFoundError), self._ftp(server) as connection:
            return _list_ftp_entries(connection, path)
        return []

    def read(self, uri: str, consume: Consumer) -> None:
        """Hand a file's content to ``consume`` in chunks."""
        scheme, server, path = split_uri(uri)
        if scheme == "ftp":
            with self._ftp(server) as connection:
                connection.retrbinary(f"RETR {path}", consume, CHUNK_BYTES)
            return
        with open_seekable(uri) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                consume(chunk)

    @contextmanager
    def _ftp(self, server: str) -> Iterator[ftplib.FTP]:
        """An anonymous, passive connection. One that may be out of step is not used again."""
        connection = self._connections.pop(server, None)
        try:
            if connection is None:
                connection, address = self._ftp_client(), urlsplit(f"//{server}")
                connection.connect(
                    address.hostname, address.port or 0, _FTP_TIMEOUT_SECONDS
                )
                connection.login()
                connection.set_pasv(True)
            yield connection
            self._connections[server] = connection
        except (ftplib.Error, EOFError) as error:
            failure = (
                FileNotFoundError
                if str(error).startswith(_FTP_UNAVAILABLE)
                else OSError
            )
            raise failure(f"{server}: {error!r}") from error
        finally:
            if connection is not None and server not in self._connections:
                connection.close()


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a stored file for reading at any position."""
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def open_decompressed(uri: str) -> io.BufferedReader:
    """Open a stored file at its start, unpacking it if its extension is that of a codec."""
    file_system, path = _locate(uri)
    return io.BufferedReader(file_system.open_input_stream(path))


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its real name only once it is complete."""
    file_system, path = _locate(uri)
    folder = posixpath.dirname(path)
    partial = f"{folder}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(partial, None, CHUNK_BYTES) as stream:
            yield stream
        file_system.move(partial, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(partial)
        raise


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = split_uri(uri)
    file_system, prefix = _get_file_system(
        _ARROW_SCHEMES.get(scheme, scheme), authority
    )
    return file_system, prefix.rstrip("/") + path


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def _list_storage_entries(file_system: fs.FileSystem, folder: str) -> list[Entry]:
    return [
        Entry(
            info.base_name,
            not info.is_file,
            info.size,
            info.mtime_ns and info.mtime_ns // 10**6,
        )
        for info in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    ]


def _list_ftp_entries(connection: ftplib.FTP, folder: str) -> list[Entry]:
    try:
        listing = list(connection.mlsd(folder))
    except ftplib.error_perm as error:
        if str(error).startswith(_FTP_UNAVAILABLE):
            raise
        names = {posixpath.basename(name) for name in connection.nlst(folder)} - {
            ".",
            "..",
        }
        connection.voidcmd("TYPE I")
        return [_probe_ftp_entry(connection, folder, name) for name in sorted(names)]
    return [
        entry for name, facts in listing if (entry := _parse_mlsd_entry(name, facts))
    ]


def _parse_mlsd_entry(name: str, facts: dict[str, str]) -> Entry | None:
    kind = facts.get("type", "").lower()
    if kind not in ("file", "dir"):
        return None
    size_bytes = int(facts["size"]) if "size" in facts else None
    modified_ms = (
        _parse_ftp_timestamp_ms(facts["modify"]) if "modify" in facts else None
    )
    return Entry(name, kind == "dir", size_bytes, modified_ms)


def _probe_ftp_entry(connection: ftplib.FTP, folder: str, name: str) -> Entry:
    """Older servers list bare names. What has no size there is taken for a folder."""
    try:
        return Entry(name, False, connection.size(posixpath.join(folder, name)), None)
    except ftplib.error_perm:
        return Entry(name, True, None, None)


def _parse_ftp_timestamp_ms(stamp: str) -> int:
    moment = datetime.strptime(stamp.partition(".")[0], "%Y%m%d%H%M%S").replace(
        tzinfo=UTC
    )
    return int(moment.timestamp()) * 1000
