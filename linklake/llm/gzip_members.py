"""Read and write multi-member gzip files, with random access to each member by byte range."""

import gzip
from contextlib import AbstractContextManager

import pyarrow as pa

from linklake.common.storage import build_uri, resolve, unique_name


class MemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over once a file reaches `max_bytes`.

    File names are unique, so a retried or speculative task never overwrites another task's output.
    A file is only considered committed once a committed table references it.
    """

    def __init__(self, folder: str, suffix: str, max_bytes: float, level: int = 4):
        self._folder = folder
        self._suffix = suffix
        self._max_bytes = max_bytes
        self._level = level
        self._stream: pa.NativeFile | None = None
        self._name, self._size = "", 0

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, offset and compressed length."""
        if self._stream is None or self._size >= self._max_bytes:
            self.__exit__()
            self._name, self._size = unique_name() + self._suffix, 0
            filesystem, path = resolve(build_uri(self._folder, self._name))
            self._stream = filesystem.open_output_stream(
                path, None, buffer_size=1 << 20
            )
        member = gzip.compress(content, self._level, mtime=0)
        self._stream.write(member)
        self._size += len(member)
        return self._name, self._size - len(member), len(member)

    def __exit__(self, *exc_info) -> None:
        if self._stream is not None:
            self._stream.close()


class GzipMemberReader(AbstractContextManager):
    """Reads gzip members from files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._folder = folder
        self._file: pa.NativeFile | None = None
        self._name = ""

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member. Raises an error if the member is corrupt."""
        if name != self._name:
            self.__exit__()
            filesystem, path = resolve(build_uri(self._folder, name))
            self._file, self._name = filesystem.open_input_file(path), name
        return gzip.decompress(self._file.read_at(length, offset))

    def __exit__(self, *exc_info) -> None:
        if self._file is not None:
            self._file.close()
