"""Executor-side file I/O on shared storage, for formats that Spark's readers and writers do not support."""

from __future__ import annotations

import hashlib
import zlib
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem

_GZIP_WBITS = 31


def _locate(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


class GzipMemberWriter:
    """Writes a file of independently readable gzip members.

    Data goes to a hidden temporary file that is renamed once complete, by default to its content hash. A retried or
    speculative task therefore never corrupts the output of another attempt.
    """

    def __init__(self, folder: str, level: int):
        self._system, self._folder = _locate(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._level = level
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str, stem: str | None = None) -> str:
        """Close and rename the temporary file, and return its final name."""
        self._stream.close()
        name = (stem or self._digest.hexdigest()[:24]) + suffix
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


class GzipMemberReader:
    """Reads byte ranges from the files in a directory, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._system, self._folder = _locate(folder)
        self._name = self._file = None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Decompress the gzip member at ``offset``, reading to the end of the file if ``length`` is omitted."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(
            self._file.read_at(length or self._file.size() - offset, offset),
            _GZIP_WBITS,
        )

    def close(self) -> None:
        """Close the open file, if there is one."""
        if self._file is not None:
            self._file.close()
        self._name = self._file = None
