"""Read and write a store's files from within a single task."""

import ctypes
import errno
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from linklake.common import storage

NO_PATH = "no_path"
ABSENT = "absent"
UNREADABLE = "unreadable"
PRESENT = "present"

# Error codes indicating that a key is not a valid file path.
INVALID_KEY_ERRNOS = (
    errno.EINVAL,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
)

CHUNK_BYTES = 1 << 20


class FileReader(Protocol):
    """Interface for reading files by key within a task."""

    def state(self, key: str | None) -> str:
        """Return the file's state without reading it."""

    def open(self, key: str) -> pa.NativeFile:
        """Open the file for random access."""

    def chunks(self, key: str) -> Iterator[bytes]:
        """Yield the file's content in chunks."""


class Folder:
    """A per-task handle to a file store. Writes require `partial_folder`, relative to the root.

    Keys are used verbatim as paths. A key that isn't a plain relative path could escape the root
    or collide with another key, so it is reported as absent and accessing it raises `OSError`.
    """

    def __init__(
        self,
        root: str,
        partial_folder: str | None = None,
        filesystem: FileSystem | None = None,
    ):
        self._root = root
        self._fs, self._base = storage.resolve(root, filesystem)
        self._is_object_store = storage.is_object_store(root)
        self._partial = f"{self._base}/{partial_folder}/{uuid.uuid4().hex}"
        self._serial = count()
        self._folders: set[str] = set()

    def path(self, key: str) -> str:
        """Validate the key and return its file system path."""
        if "\0" in key or not {"", ".", ".."}.isdisjoint(key.split("/")):
            raise OSError(errno.EINVAL, "The key is not a plain relative path")
        return f"{self._base}/{key}"

    def state(self, key: str | None) -> str:
        """Return the file's state without reading it. A non-empty folder is reported as absent."""
        if key is None:
            return NO_PATH
        try:
            file_type = self._fs.get_file_info(self.path(key)).type
            if file_type == FileType.Directory and storage.may_have_entries(
                f"{self._root}/{key}"
            ):
                return ABSENT
        except OSError as exc:
            return ABSENT if exc.errno in INVALID_KEY_ERRNOS else UNREADABLE
        return {FileType.File: PRESENT, FileType.NotFound: ABSENT}.get(
            file_type, UNREADABLE
        )

    def open(self, key: str) -> pa.NativeFile:
        """Open the file for random access."""
        return self._fs.open_input_file(self.path(key))

    def chunks(self, key: str) -> Iterator[bytes]:
        """Yield the file's content in chunks of at most `CHUNK_BYTES`."""
        with self.open(key) as file:
            size = file.size()
            for start in range(0, size, CHUNK_BYTES):
                yield file.read(min(CHUNK_BYTES, size - start))

    def write(self, key: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Atomically create or overwrite the file and return its size and SHA-256."""
        path, chunks = self.path(key), iter(chunks)
        # Most source failures are immediate, so prefetch before opening the output stream.
        chunks = chain(list(islice(chunks, 2)), chunks)
        if self._is_object_store:
            return self._upload(path, chunks)
        temp_path = self._with_folder(f"{self._partial}/{next(self._serial)}")
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            size_and_digest = measure(chunks, stream.write)
        self._fs.move(temp_path, self._with_folder(path))
        return size_and_digest

    def rename(self, key: str, new_key: str) -> None:
        """Move a file to another key, overwriting any existing file."""
        self._fs.move(self.path(key), self._with_folder(self.path(new_key)))

    def write_unreadable(self, key: str) -> None:
        """Create an empty folder as a placeholder for an unreadable file."""
        self._fs.create_dir(self.path(key))

    def _upload(self, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Upload an object directly to its final path. It is visible once the stream is closed."""
        stream = self._fs.open_output_stream(path, compression=None)
        try:
            size_and_digest = measure(chunks, stream.write)
        except BaseException:
            # `pyarrow` can't abort an upload and closes streams on garbage collection. Leak a
            # reference on purpose so the partial upload is never committed.
            ctypes.pythonapi.Py_IncRef(ctypes.py_object(stream))
            raise
        stream.close()
        return size_and_digest

    def _with_folder(self, path: str) -> str:
        parent_dir = path.rpartition("/")[0]
        if parent_dir not in self._folders:
            self._fs.create_dir(parent_dir)
            self._folders.add(parent_dir)
        return path


def measure(
    chunks: Iterable[bytes], on_chunk: Callable | None = None
) -> tuple[int, str]:
    """Return the size and SHA-256 of a byte stream, passing each chunk to `on_chunk` if given."""
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if on_chunk:
            on_chunk(chunk)
    return size, digest.hexdigest()
