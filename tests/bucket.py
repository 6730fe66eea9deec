"""A fake object store backed by a local directory, so every task can access it without a server."""

import io
import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs


def make_fake_bucket(folder: Path) -> fs.FileSystem:
    """Create a bucket that stores objects in `folder/objects` and logs moves in `folder/copies`."""
    for subdir in ("objects", "copies"):
        (folder / subdir).mkdir(parents=True)
    return fs.PyFileSystem(_FakeBucketHandler(folder))


class _FakeUploadStream(io.BytesIO):
    """Commits whatever was written as an object when the stream is closed, as in S3."""

    def __init__(self, target: Path):
        super().__init__()
        self._target = target

    def close(self):
        if not self.closed:
            self._target.parent.mkdir(parents=True, exist_ok=True)
            self._target.write_bytes(self.getvalue())
        super().close()


class _FakeBucketHandler(fs.FileSystemHandler):
    def __init__(self, folder: Path):
        self._folder = folder
        self._objects = fs.SubTreeFileSystem(
            str(folder / "objects"), fs.LocalFileSystem()
        )

    def get_type_name(self):
        return "bucket"

    def normalize_path(self, path):
        return path

    def get_file_info(self, paths):
        return self._objects.get_file_info(paths)

    def create_dir(self, path, recursive):
        self._objects.create_dir(path)

    def delete_dir(self, path):
        self._objects.delete_dir(path)

    def delete_file(self, path):
        self._objects.delete_file(path)

    def move(self, source, target):
        (self._folder / "copies" / uuid.uuid4().hex).write_text(target)
        self._objects.move(source, target)

    def open_input_file(self, path):
        return self._objects.open_input_file(path)

    def open_output_stream(self, path, metadata):
        return pa.PythonFile(
            _FakeUploadStream(self._folder / "objects" / path), mode="w"
        )

    get_file_info_selector, open_input_stream = get_file_info, open_input_file
    copy_file = delete_dir_contents = delete_root_dir_contents = open_append_stream = (
        None
    )
