from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linklake.common.scratch import materialize, removing_intermediates, get_scratch_dir
from linklake.common.storage import build_uri
from linklake.schemas import LEDGER_SCHEMA
from linklake.sources.tables import ConcurrentModificationError, VersionedTable
from tests.support import assert_rows, make_df, make_ledger_row, local_path

SCHEMA = "id bigint, text string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ("id",), max_changes=4
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_create_preserves_existing_table(table, rows):
    assert table.version() == 0
    table.create()
    assert_rows(table.read(), [])
    table.append(rows((1, "a")))
    table.create()
    assert_rows(table.read(), [(1, "a")])


def test_upserts_are_last_write_wins_with_snapshot_isolation(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.upsert(rows((1, "x"), (3, "c")))
    table.upsert(rows((1, None)))
    assert_rows(table.read(), [(1, None), (2, "b"), (3, "c")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_changes_are_compacted_into_snapshot(table, rows):
    for i in range(4):
        table.upsert(rows((i % 2, str(i))))
    assert_rows(table.read(), [(0, "2"), (1, "3")])
    assert all("-snapshot/" in path for path in table.read().inputFiles())
    assert len(table.superseded()) == 4


def test_small_changes_are_compacted_without_rewriting_base_files(table, rows):
    expected = dict.fromkeys(range(1000), "base")
    table.replace(rows(*expected.items()))
    base_files = set(table.read().inputFiles())
    for i in range(20):
        change = (i // 4, str(i)) if i % 2 else (1000 + i, "new")
        (table.upsert if i % 2 else table.append)(rows(change))
        expected.update([change])
        assert len(table.head().folders) <= 4
    assert_rows(table.read(), expected.items())
    assert base_files < set(table.read().inputFiles())


def test_backlog_and_max_id_do_not_scan_settled_partition(spark, workspace):
    ledger_rows = [
        make_ledger_row(7, "a", "uploaded"),
        make_ledger_row(2, "b"),
        make_ledger_row(3, "c", None),
    ]
    workspace.ledger.replace(make_df(spark, ledger_rows, LEDGER_SCHEMA))
    workspace.ledger.append(make_df(spark, [make_ledger_row(4, "d")], LEDGER_SCHEMA))
    workspace.ledger.upsert(
        make_df(
            spark,
            [make_ledger_row(2, "b", "error"), make_ledger_row(3, "c")],
            LEDGER_SCHEMA,
        )
    )

    assert_rows(workspace.backlog(), [make_ledger_row(3, "c"), make_ledger_row(4, "d")])
    assert not any(
        "snapshot/part=settled" in path for path in workspace.backlog().inputFiles()
    )
    assert workspace.ledger.head().highest == 7


def test_failed_write_is_not_committed(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    failing_col = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise("x")
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("text", failing_col))
    table.append(rows((3, "c")))
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_append_fails_on_concurrent_modification(table, rows):
    table.create()
    read_version = table.version()
    table.append(rows((1, "theirs")), based_on=read_version)
    with pytest.raises(ConcurrentModificationError):
        table.append(rows((1, "ours")), based_on=read_version)
    assert_rows(table.read(), [(1, "theirs")])


def test_read_unmerged_includes_superseded_rows(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    table.upsert(rows((1, "x")))
    assert_rows(table.read_unmerged(), [(1, "a"), (2, "b"), (1, "x")])


def test_materialize_writes_to_scratch_dir(spark):
    dir_name = get_scratch_dir(spark).rpartition("/")[2]
    assert all(dir_name in path for path in materialize(spark.range(3)).inputFiles())


def test_cleanup_removes_only_unnamed_tables_created_in_scope(spark, tmp_path):
    df = spark.range(1, numPartitions=1)
    tables = [materialize(df)]
    with removing_intermediates():
        tables += [materialize(df), materialize(df, str(tmp_path / "named"))]
    assert [local_path(table.inputFiles()[0]).exists() for table in tables] == [
        True,
        False,
        True,
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("root", "expected"),
    [
        ("s3a://lake/", "s3a://lake/x"),
        ("hdfs:///a", "hdfs:///a/x"),
        ("/mnt/a b", "file:/mnt/a b/x"),
    ],
)
def test_build_uri_always_includes_scheme(root, expected):
    assert build_uri(root, "x") == expected
