from datetime import datetime
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linklake.common import storage
from linklake.sources.csv import export_csv, export_csv_object, read_csv, read_records
from linklake.sources.files import FileStore
from linklake.sources.folder import Folder
from tests.support import assert_rows, read_files, make_df

SCHEMA = "id bigint, name string"
NAMES = [
    'a"b',
    " pad ",
    "",
    None,
    "a,b",
    "two\nlines",
    "a\r\nb",
    "a\\b",
    '\\"\n',
    "#ñ📦",
    "\t",
    " ",
]
ROWS = list(enumerate(NAMES, 2**60))


@pytest.fixture
def lake(tmp_path):
    return FileStore(str(tmp_path / "lake"))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_single_object_export_matches_pandas_output(
    spark, lake, monkeypatch, is_mounted
):
    monkeypatch.setattr(storage, "is_mounted", lambda _: is_mounted)
    export_csv_object(spark.range(1000), lake, "out/data.csv")
    export_csv_object(make_df(spark, ROWS, SCHEMA), lake, "out/data.csv")
    expected = pd.DataFrame(ROWS, columns=["id", "name"]).to_csv(index=False)
    assert read_files(lake.root) == {"out/data.csv": expected.encode()}


def test_values_survive_a_round_trip(large_spark, lake):
    schema = f"{SCHEMA}, at timestamp_ntz, last string"
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    names = [*NAMES, "a\rb", '""', "x" * 100_000]
    rows = [(n, name, dst_gap_ts, name) for n, name in enumerate(names)]
    export_csv(make_df(large_spark, rows, schema), lake, "out")
    expected = [(n, name or None, ts, name or None) for n, name, ts, _ in rows]
    assert_rows(read_csv(large_spark, f"{lake.root}/out", schema), expected)


@pytest.mark.parametrize("range_bytes", [1, 7, 64])
def test_reads_records_spanning_byte_range_boundaries(spark, tmp_path, range_bytes):
    records = [
        '1,"a\n""b""\n"',
        "2,",
        '3,"\n\n"',
        "4,ñ📦",
        '5,"' + "long\n" * 40 + '"',
        "6,end",
    ]
    (tmp_path / "data.csv").write_bytes("\n".join(["id,name", *records]).encode())
    assert_rows(
        read_records(spark, str(tmp_path / "data.csv"), range_bytes), zip(records)
    )


@pytest.mark.parametrize("is_object_store", [False, True])
def test_export_fully_overwrites_previous_export(
    spark, lake, monkeypatch, is_object_store
):
    monkeypatch.setattr(storage, "is_object_store", lambda _: is_object_store)
    spark.range(900, 1000, 1, 5).write.csv(f"{lake.root}/out", header=True)
    export_csv(spark.range(0, 100, 1, 4), lake, "out")
    export_csv(spark.range(0, 2, 1, 2), lake, "out")

    assert_rows(read_records(spark, f"{lake.root}/out"), [("0",), ("1",)])
    parts = [
        text
        for name, text in read_files(f"{lake.root}/out").items()
        if name[0] not in "._"
    ]
    assert sorted(parts) == [b"id\n0\n", b"id\n1\n"]


@pytest.mark.parametrize(
    ("is_object_store", "n_renames"), [(False, 1), (True, 1), (True, 3)]
)
def test_interrupted_swap_is_detected_as_incomplete_export(
    spark, lake, monkeypatch, is_object_store, n_renames
):
    export_csv(spark.range(0, 10, 1, 2), lake, "out")
    monkeypatch.setattr(storage, "is_object_store", lambda _: is_object_store)
    renamed = []

    class FailingFolder(Folder):
        def rename(self, key, new_key):
            if not key.endswith((".csv", ".crc")):
                if len(renamed) == n_renames:
                    raise InterruptedError
                renamed.append(key)
            super().rename(key, new_key)

    class FailingStore(FileStore):
        open_folder = staticmethod(partial(FailingFolder, lake.root))

    with pytest.raises(InterruptedError):
        export_csv(spark.range(10, 20, 1, 2), FailingStore(lake.root), "out")
    with pytest.raises(FileNotFoundError, match="not a complete export"):
        read_records(spark, f"{lake.root}/out")

    export_csv(spark.range(20, 21, 1, 1), lake, "out")
    assert_rows(read_records(spark, f"{lake.root}/out"), [("20",)])


def test_export_refuses_to_overwrite_unrelated_files(spark, lake):
    lake.unpack(
        make_df(spark, [("raw/a.zip", b"kept")], "key string, content binary"), "key"
    )
    with pytest.raises(ValueError, match="not an export"):
        export_csv(spark.range(3), lake, "raw")
    assert read_files(lake.root) == {"raw/a.zip": b"kept"}


def test_failed_export_preserves_previous_export(spark, lake):
    export_csv(spark.range(3), lake, "out")
    with pytest.raises(Exception, match="disk full"):
        export_csv(
            spark.range(3).select(F.raise_error("disk full").cast("string")),
            lake,
            "out",
        )
    assert_rows(read_csv(spark, f"{lake.root}/out", "id bigint"), [(0,), (1,), (2,)])
