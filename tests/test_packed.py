"""Test that a table-backed PackedStore behaves like a FileStore containing the same files."""

import pytest

from linklake.operators.archives import inspect_stored_archives
from linklake.sources.files import FileStore
from linklake.sources.packed import PackedStore
from linklake.sources.transfers import transfer
from tests.support import assert_rows, read_files, make_df, collect_rows, zip_bytes

FILES_SCHEMA = "key string, content binary"
PACKED = {
    "kept": zip_bytes(),
    "empty": b"",
    "bad": None,
    "replaced": b"old",
    "mended": None,
}
WRITTEN = {"replaced": zip_bytes(("a", b"new")), "mended": b"new", "added": b"new"}
KEYS = [*PACKED, "added", "kept", "absent", None]


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[{}, WRITTEN], ids=["untouched", "written to"])
def stores(request, session, tmp_path):
    files_df = make_df(session, PACKED.items(), FILES_SCHEMA)
    packed_store = PackedStore(str(tmp_path / "packed"), files_df)
    file_store = FileStore(str(tmp_path / "plain"))
    file_store.unpack(
        make_df(session, (PACKED | request.param).items(), FILES_SCHEMA), "key"
    )
    if request.param:
        packed_store.unpack(
            make_df(session, request.param.items(), FILES_SCHEMA), "key"
        )
    return packed_store, file_store


def test_packed_store_matches_file_store_on_probe_scan_inspect_and_transfer(
    session, stores
):
    paths_df = make_df(
        session, [(key, f"{n}") for n, key in enumerate(KEYS)], "path string, to string"
    )

    def run_operations(store):
        transfers_df = transfer(
            paths_df, store, "path", FileStore(f"{store.root}-copy"), "to"
        ).rows
        return [
            store.probe(paths_df, "path"),
            store.scan(paths_df, "path"),
            inspect_stored_archives(paths_df, store, "path").drop("members"),
            transfers_df.selectExpr("to", "sha256", "error IS NULL"),
        ]

    packed_store, file_store = stores
    for actual_df, expected_df in zip(
        run_operations(packed_store), run_operations(file_store), strict=True
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, collect_rows(expected_df))
    assert read_files(f"{packed_store.root}-copy") == read_files(
        f"{file_store.root}-copy"
    )
    assert read_files(packed_store.root).keys() <= WRITTEN.keys()
