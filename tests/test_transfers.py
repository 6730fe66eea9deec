import errno
import gc
import os
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import pytest
from pyspark import cloudpickle

from linklake import Workspace
from linklake.common.storage import connect_s3
from linklake.sources.files import FileStore
from linklake.sources.folder import CHUNK_BYTES, Folder
from linklake.sources.packed import PackedStore
from linklake.sources.transfers import ContentColumnSource, transfer
from tests.awkward import SAFE_NAMES
from tests.bucket import make_fake_bucket
from tests.sites import FakeResponse, Sites
from tests.support import assert_rows, digest, read_files, make_df, collect_rows

FILES_SCHEMA = "key string, content binary"


@pytest.fixture
def store(tmp_path):
    return FileStore(str(tmp_path / "deep" / "store"))


def test_transfer_preserves_file_names_and_content(spark, store, tmp_path):
    files = {f"in/{name}": name.encode() for name in SAFE_NAMES}
    files |= {"in/empty": b"", "in/large": bytes(range(256)) * (CHUNK_BYTES // 100)}
    files_df = make_df(spark, files.items(), FILES_SCHEMA)
    store.unpack(files_df, "key")
    target_store = FileStore(str(tmp_path / "copy"))
    transfers_df = files_df.selectExpr("key", "key AS source")

    receipts_df = transfer(transfers_df, store, "source", target_store, "key").rows

    assert read_files(store.root) == read_files(target_store.root) == files
    expected = [(key, len(content), digest(content)) for key, content in files.items()]
    assert_rows(receipts_df.select("key", "n_bytes", "sha256"), expected)
    assert_rows(
        target_store.scan(transfers_df, "key").select("key", "n_bytes", "sha256"),
        expected,
    )


def test_unsafe_or_ambiguous_key_fails_only_its_row(spark, store, tmp_path):
    invalid_keys = [
        "../a",
        "../../a",
        f"{tmp_path}/a",
        "./a",
        "a/",
        "b/../a",
        "",
        "n\0",
        "x" * 300,
    ]
    files_df = make_df(
        spark, [(key, key.encode()) for key in ["a", *invalid_keys]], FILES_SCHEMA
    )

    errors = dict(
        collect_rows(
            transfer(files_df, ContentColumnSource(), "key", store, "key").rows,
            "key",
            "error",
        )
    )

    assert errors["a"] is None and all(
        errors[key].startswith("storage:") for key in invalid_keys
    )
    assert store.unpack(files_df, "key") == len(invalid_keys)
    assert read_files(tmp_path) == {"deep/store/a": b"a"}
    states = dict(collect_rows(store.probe(files_df.select("key"), "key")))
    assert states == {"a": "present"} | dict.fromkeys(invalid_keys, "absent")


def test_long_key_is_stored_at_literal_path(spark, store):
    files = {"/".join(["d" * 100] * 9): b"long", "_escaped.zip": b"plain"}
    transfer(
        make_df(spark, files.items(), FILES_SCHEMA),
        ContentColumnSource(),
        "key",
        store,
        "key",
    )
    assert read_files(store.root) == files


def test_probe_reports_file_states(spark, store):
    store.unpack(
        make_df(spark, [("a1", b""), ("bad", None), ("folder/a", b"")], FILES_SCHEMA),
        "key",
    )
    expected = {
        "a1": "present",
        "bad": "unreadable",
        "a*": "absent",
        "A1": "absent",
        None: "no_path",
    }
    expected |= {"folder": "absent", "a1/a": "absent"}
    keys_df = make_df(spark, [(key,) for key in expected], "key string")
    assert dict(collect_rows(store.probe(keys_df, "key"))) == expected


def test_transfer_overwrites_files_and_unreadable_entries(spark, store):
    store = PackedStore(store.root, make_df(spark, [("b", None)], FILES_SCHEMA))
    store.unpack(make_df(spark, [("a", b"old and long")], FILES_SCHEMA), "key")
    files_df = make_df(spark, [("a", b"new"), ("b", b"new")], FILES_SCHEMA)
    transfer(files_df, ContentColumnSource(), "key", store, "key")
    assert read_files(store.root) == {"a": b"new", "b": b"new"}
    assert (
        collect_rows(store.scan(files_df.select("key"), "key"), "sha256")
        == [(digest(b"new"),)] * 2
    )


def test_write_error_fails_only_its_row(spark, store):
    store.unpack(make_df(spark, [("folder/a", b"")], FILES_SCHEMA), "key")
    files_df = make_df(spark, [("folder", b"1"), ("file", b"2")], FILES_SCHEMA)
    errors = dict(
        collect_rows(
            transfer(files_df, ContentColumnSource(), "key", store, "key").rows,
            "key",
            "error",
        )
    )
    assert errors["folder"].startswith("storage:") and errors["file"] is None


def test_object_store_write_leaves_no_extra_copies_or_partial_objects(tmp_path):
    def yield_chunks_then_fail(n_chunks):
        yield from [b"part"] * n_chunks
        raise ConnectionResetError

    folder = Folder("s3a://lake", "_partial", make_fake_bucket(tmp_path))
    assert folder.write("small", [b"whole"]) == (5, digest(b"whole"))
    assert folder.write("large", [b"in ", b"many ", b"parts"]) == (
        13,
        digest(b"in many parts"),
    )

    for key, n_chunks in product(["small", "large", "new"], range(4)):
        with pytest.raises(ConnectionResetError):
            folder.write(key, yield_chunks_then_fail(n_chunks))
    gc.collect()
    expected = {"objects/lake/small": b"whole", "objects/lake/large": b"in many parts"}
    assert read_files(tmp_path) == expected


def test_workspace_uses_configured_endpoint_and_region(spark, tmp_path):
    # The endpoint is a placeholder; no requests are sent to it.
    s3_options = {"endpoint": "store.example:9000", "region": "eu-south-2"}
    workspace = Workspace.at(
        spark, str(tmp_path), lake_root="s3a://lake/in", **s3_options
    )
    assert workspace.lake.filesystem == connect_s3(**s3_options)
    unpickled_open_folder = cloudpickle.loads(
        cloudpickle.dumps(workspace.lake.open_folder)
    )
    assert unpickled_open_folder().path("a") == "lake/in/a"
    assert workspace.staging.filesystem is None


@dataclass
class CrashOnceOrigin:
    """A source that kills its worker process partway through the first read of file `7`."""

    flag: Path

    def send(self, transfers_df, sink):
        return sink.receive(
            transfers_df, lambda: nullcontext(lambda key: nullcontext(self.chunks(key)))
        )

    def chunks(self, key):
        yield b"first half, "
        if key == "7" and not self.flag.exists():
            self.flag.touch()
            os._exit(1)
        yield b"second half"


def test_task_retry_leaves_no_partial_or_duplicate_output(spark, store, tmp_path):
    keys = [str(i) for i in range(12)]
    source = CrashOnceOrigin(tmp_path / "died")
    receipts = transfer(
        make_df(spark, zip(keys), "key string"), source, "key", store, "key"
    )
    assert source.flag.exists()
    assert read_files(store.root) == dict.fromkeys(keys, b"first half, second half")
    assert_rows(receipts.rows.select("key", "error"), [(key, None) for key in keys])
    assert receipts.totals == {"n_rows": 12}


class DiskFullOrigin:
    def send(self, transfers_df, sink):
        return sink.receive(transfers_df, lambda: nullcontext(self.read))

    def read(self, key):
        raise OSError(errno.ENOSPC, "No space left on device")


def test_disk_full_error_fails_entire_job(spark, store):
    with pytest.raises(Exception, match="No space left"):
        transfer(
            make_df(spark, [("a",)], "key string"),
            DiskFullOrigin(),
            "key",
            store,
            "key",
        )


def test_journal_skips_completed_transfers_and_retries_failures(spark, store, tmp_path):
    sites = Sites(
        {"u1": FakeResponse(b"1"), "u3": FakeResponse(b"3"), "u4": FakeResponse(b"4")},
        tmp_path / "log",
    )

    def download(*url_key_pairs):
        transfers_df = make_df(spark, url_key_pairs, "url string, key string")
        receipts = transfer(
            transfers_df, sites.web(), "url", store, "key", str(tmp_path / "journal")
        )
        return receipts.rows.select("key", "sha256")

    download(("u1", "a"), ("u2", "b"), ("u3", "c"))
    rerun_df = download(("u1", "a"), ("u2", "b"), ("u4", "c"))

    assert_rows(rerun_df, [("a", digest(b"1")), ("b", None), ("c", digest(b"4"))])
    assert sites.asked() == {"u1": 1, "u2": 2, "u3": 1, "u4": 1}
