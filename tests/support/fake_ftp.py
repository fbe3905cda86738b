"""A fake FTP client that serves in-memory test files without opening a connection."""

import ftplib
from collections.abc import Callable, Iterator

FILES = {
    "/pub/a/data.bin": bytes(range(256)) * 5000,
    "/pub/a/notes.txt": b"not requested",
    "/pub/b/.empty.bin": b"",
    "/pub/b/broken.bin": b"the connection drops after this",
    "/pub/b/denied.bin": b"never sent",
}


class FakeFtp:
    """A fake FTP client that asserts downloads use anonymous login and passive mode."""

    def __init__(self) -> None:
        self._steps = []

    def connect(self, host: str, port: int, timeout: float) -> None:
        self._steps.append(host)

    def login(self) -> None:
        self._steps.append("anonymous")

    def set_pasv(self, passive: bool) -> None:
        self._steps.append(passive)

    def close(self) -> None:
        self._steps.clear()

    def mlsd(self, directory: str) -> Iterator[tuple[str, dict]]:
        yield ".", {"type": "cdir"}
        for name in self.nlst(directory):
            content = FILES.get(f"{directory}/{name}")
            facts = (
                {"type": "dir"}
                if content is None
                else {"type": "file", "size": len(content)}
            )
            yield name, facts | {"modify": "20240301000000.5"}

    def nlst(self, directory: str) -> list[str]:
        relative_paths = (
            path[len(directory) + 1 :]
            for path in FILES
            if path.startswith(f"{directory}/")
        )
        return sorted({path.partition("/")[0] for path in relative_paths})

    def retrbinary(
        self, command: str, callback: Callable[[bytes], object], size: int
    ) -> None:
        assert self._steps == ["files.example", "anonymous", True]
        if "denied" in command:
            raise ftplib.error_perm("550 Permission denied")
        content = FILES[command.removeprefix("RETR ")]
        for start in range(0, len(content), size):
            callback(content[start : start + size])
        if "broken" in command:
            raise EOFError


class LegacyFakeFtp(FakeFtp):
    """Simulates a legacy server that lacks MLSD and lists names without metadata."""

    def mlsd(self, directory: str) -> Iterator[tuple[str, dict]]:
        raise ftplib.error_perm("500 Unknown command")

    def voidcmd(self, command: str) -> None:
        assert command == "TYPE I"

    def size(self, path: str) -> int:
        if path not in FILES:
            raise ftplib.error_perm("550 Not a plain file")
        return len(FILES[path])
