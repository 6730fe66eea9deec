"""Tests for importing a ledger over JDBC, using the embedded Derby database bundled with Spark."""

import uuid
from datetime import datetime

import pytest

from linklake.cli import main
from linklake.plans.workspace import Workspace
from linklake.schemas import LEDGER_SCHEMA
from tests.support import assert_rows, make_df, make_ledger_row

ROWS = [
    *(make_ledger_row(row_id, f"{row_id}.zip") for row_id in range(-5, 75)),
    make_ledger_row(10**9, "ñ📦 ", None, url="u" * 5000, staging_path=""),
    make_ledger_row(
        10**9 + 1, "ñ📦 ", "uploaded", download_date=datetime(2024, 3, 10, 2, 30, 0, 1)
    ),
]


@pytest.fixture
def store(spark):
    """Return a function that writes rows to a `files` table and returns the JDBC URL.

    The table has 32-bit ids and an `object_key` column in place of `lake_path`.
    """

    def write_files_table(rows):
        url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
        ledger = make_df(spark, rows, LEDGER_SCHEMA).withColumnRenamed(
            "lake_path", "object_key"
        )
        table = ledger.withColumn("id", ledger.id.cast("int")).toDF(
            *map(str.upper, ledger.columns)
        )
        table.write.jdbc(f"{url};create=true", "files")
        return url

    return write_files_table


@pytest.mark.parametrize("rows", [[], ROWS[:1]], ids=["empty", "one row"])
def test_import_ledger_loads_jdbc_table(spark, store, tmp_path, rows):
    jdbc_args = [
        "--jdbc-url",
        store(rows),
        "--table",
        "files",
        "--lake-path-column",
        "object_key",
    ]
    main(["import-ledger", "--root", str(tmp_path), *jdbc_args])
    assert_rows(Workspace.at(spark, str(tmp_path)).ledger.read(), rows)


def test_import_ledger_rebases_absolute_staging_paths(spark, store, tmp_path):
    url = store([make_ledger_row(1, "a", staging_path="/tmp/old/a")])
    jdbc_args = [
        "--jdbc-url",
        url,
        "--table",
        "files",
        "--lake-path-column",
        "object_key",
    ]
    main(
        [
            "import-ledger",
            "--root",
            str(tmp_path),
            *jdbc_args,
            "--staging-folder",
            "/tmp/old",
        ]
    )
    assert_rows(Workspace.at(spark, str(tmp_path)).backlog(), [make_ledger_row(1, "a")])
