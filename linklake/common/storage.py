"""Helpers for storage locations accessible to both Spark and Python workers.

A location is a Spark-compatible URI (`s3a://`, `gs://`, `hdfs://`, `file:`). A path without a
scheme refers to a file system mounted at that path on every node. Workers read S3 credentials from
the default AWS provider chain. The endpoint of an S3-compatible store defaults to
`AWS_ENDPOINT_URL`.
"""

import os
import re
import uuid
from contextlib import suppress
from datetime import UTC, datetime

from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.S
)


def build_uri(root: str, *parts: str) -> str:
    """Join `parts` onto `root`, with an explicit scheme so the default file system is not used."""
    uri = root if _URI_PATTERN.fullmatch(root) else f"file:{os.path.abspath(root)}"
    return "/".join([uri.rstrip("/"), *parts])


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def is_mounted(uri: str) -> bool:
    """Return whether the URI is on a mounted file system rather than behind a network API."""
    return build_uri(uri).startswith("file:")


def is_s3(uri: str) -> bool:
    """Return whether the URI points to S3 or an S3-compatible store."""
    return build_uri(uri).startswith(("s3:", "s3a:"))


def is_object_store(uri: str) -> bool:
    """Return whether the URI is in an object store, where writes are atomic and renames copy."""
    return is_s3(uri) or build_uri(uri).startswith("gs:")


def connect_s3(endpoint: str | None = None, region: str | None = None) -> fs.FileSystem:
    """Create a client for S3 or the compatible store at `endpoint`, serializable for tasks."""
    endpoint = endpoint or os.environ.get("AWS_ENDPOINT_URL")
    return fs.S3FileSystem(
        endpoint_override=endpoint, region=region, allow_bucket_creation=True
    )


def resolve(
    uri: str, filesystem: fs.FileSystem | None = None
) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and a path within it, using `filesystem` if provided."""
    scheme, authority, path = _URI_PATTERN.fullmatch(build_uri(uri)).groups(default="")
    if scheme == "file":
        return filesystem or fs.LocalFileSystem(), path
    if filesystem or is_s3(uri):
        return filesystem or connect_s3(), authority + path
    filesystem, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, base_path.rstrip("/") + path


def list_folder(uri: str, filesystem: fs.FileSystem | None = None) -> list[fs.FileInfo]:
    """List a directory non-recursively, sorted by name. A missing directory is treated as empty."""
    filesystem, path = resolve(uri, filesystem)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def may_have_entries(uri: str) -> bool:
    """Return False if a mounted directory is missing or empty.

    Remote directories always return True, because checking them would require a full listing.
    """
    if not is_mounted(uri):
        return True
    with suppress(FileNotFoundError), os.scandir(resolve(uri)[1]) as entries:
        return any(entries)
    return False


def file_info(uri: str, filesystem: fs.FileSystem | None = None) -> fs.FileInfo:
    """Return the type and size of the entry at the URI."""
    filesystem, path = resolve(uri, filesystem)
    return filesystem.get_file_info(path)


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at the URI."""
    return file_info(uri).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    """Create a directory or bucket if it does not exist."""
    filesystem, path = resolve(uri)
    filesystem.create_dir(path)


def write_bytes(uri: str, content: bytes) -> None:
    """Write bytes to a single small file."""
    filesystem, path = resolve(uri)
    with filesystem.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def read_bytes(uri: str) -> bytes:
    """Read a single small file into memory."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()
