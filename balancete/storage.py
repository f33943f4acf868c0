"""Files that tasks open themselves, on any file system that pyarrow knows."""

from __future__ import annotations

import io
from urllib.parse import quote

import pyarrow.fs as pafs

RANGE_BYTES = 1 << 20


class StorageError(Exception):
    """The file system failed, which says nothing about the file's contents."""


def filesystem_of(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path``, as Spark writes paths, and the path there."""
    if "://" not in path:
        return pafs.LocalFileSystem(), path.removeprefix("file:")
    scheme, _, rest = path.partition("://")
    return pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{quote(rest, safe='/:@')}")


class _Ranges(io.RawIOBase):
    """A stored file, read where it is asked for."""

    def __init__(self, path: str):
        self.path, self.at, self.file = path, 0, None
        try:
            filesystem, place = filesystem_of(path)
            self.file = filesystem.open_input_file(place)
            self.size = self.file.size()
        except OSError as error:
            raise StorageError(f"cannot open {path}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        at = offset + (0, self.at, self.size)[whence]
        if at < 0:
            raise OSError(f"{at} is before the start of {self.path}")
        self.at = at
        return at

    def readinto(self, buffer: memoryview) -> int:
        wanted = max(min(len(buffer), self.size - self.at), 0)
        try:
            data = self.file.read_at(wanted, self.at) if wanted else b""
        except OSError as error:
            raise StorageError(f"cannot read {self.path}") from error
        if len(data) < wanted:
            raise StorageError(f"{self.path} became shorter while it was read")
        buffer[:wanted] = data
        self.at += wanted
        return wanted

    def close(self) -> None:
        if self.file:
            self.file.close()
        super().close()


def open_ranges(path: str) -> io.BufferedReader:
    """``path`` opened for reading; only the ranges asked for are fetched, whatever the file's size.

    Raises StorageError, never OSError, where the file system fails.
    """
    return io.BufferedReader(_Ranges(path), RANGE_BYTES)
