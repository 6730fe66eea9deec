"""Versioned Parquet tables with atomic commits, used for the ledger and for streaming output.

Plain Parquet has no row-level updates, and overwriting a folder is neither atomic nor safe for
concurrent readers. Each commit writes a new folder, visible once the `_HEAD` file references it:

    0000000001-<tag>-snapshot/   all rows
    0000000002-<tag>-append/     rows with new keys
    0000000003-<tag>-upsert/     rows that replace those with the same key

A commit writes only its own rows, and nothing is ever deleted. Tables assume a single writer; a
writer that detects a concurrent change just before committing aborts.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linklake.common import storage
from linklake.common.joins import lookup
from linklake.sources.folder import Folder

_HEAD_FILE = "_HEAD"
_VERSION = "_version"


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer modified the table while a commit was being prepared."""


class TableSnapshot(NamedTuple):
    """A table's `version`, the row count of each active folder, and the `highest` id."""

    version: int
    folders: dict[str, int]
    highest: int | None


@dataclass(frozen=True)
class VersionedTable:
    """A table under `root` with one row per `key`.

    `part` is a SQL partition expression that yields a plain word or number. The maximum of the
    `serial` column is tracked in the table metadata. At `max_changes` delta folders, the latest are
    compacted. To limit write amplification, an older folder is included only once the newer ones
    total half its row count.
    """

    spark: SparkSession
    root: str
    schema: str
    key: tuple[str, ...]
    max_changes: int = 16
    part: str | None = None
    serial: str | None = None

    def head(self) -> TableSnapshot:
        """Return the latest committed snapshot."""
        if not storage.exists(path := storage.build_uri(self.root, _HEAD_FILE)):
            return TableSnapshot(0, {}, None)
        return TableSnapshot(**json.loads(storage.read_bytes(path)))

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table doesn't exist."""
        return self.head().version

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.version():
            self.replace(self.read())

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, or only its `partitions`. Later commits don't affect it."""
        return self._merged(list(self.head().folders), partitions)

    def read_unmerged(self) -> DataFrame:
        """Read the table without deduplicating, so superseded rows may be included.

        This is a plain scan, sufficient for reading columns that upserts never change.
        """
        return self._scan(self.head().folders).drop(_VERSION)

    def updated_by(self, updates_df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows matching `updates_df` with its column values applied, ready to upsert.

        `updates_df` must be unique on `join_key`, a column that upserts never change. This allows
        joining first and deduplicating only the matched rows.
        """
        existing_df = self._scan(folders := self.head().folders).drop(
            *updates_df.drop(join_key).columns
        )
        matched_df = lookup(existing_df, updates_df, join_key, "inner")
        if any(name.endswith("upsert") for name in folders):
            latest_row = F.max_by(F.struct(*matched_df.columns), _VERSION).alias("row")
            matched_df = matched_df.groupBy(*self.key).agg(latest_row).select("row.*")
        return matched_df.drop(_VERSION)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(df, "snapshot", TableSnapshot(self.version(), {}, None))

    def append(self, df: DataFrame, based_on: int | None = None) -> None:
        """Append rows whose keys are not already in the table.

        `based_on` is the version the keys were checked against. If the table has changed since,
        they may no longer be new, so the commit fails with `ConcurrentModificationError`.
        """
        head = self.head()
        self._commit(
            df, "append", head if based_on is None else head._replace(version=based_on)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows or replace those with the same key. Keys in `df` must be unique."""
        self._commit(df, "upsert", self.head())

    def superseded(self) -> list[str]:
        """List the folders the table no longer references, for a retention policy to remove."""
        active_folders = self.head().folders
        names = (entry.base_name for entry in storage.list_folder(self.root))
        older_folders = (
            name for name in names if "0" < name < max(active_folders, default="")
        )
        return [
            storage.build_uri(self.root, name)
            for name in older_folders
            if name not in active_folders
        ]

    def _commit(self, df: DataFrame, operation: str, base: TableSnapshot) -> None:
        version = base.version + 1
        schema = StructType.fromDDL(self.schema)
        # A unique tag prevents writing into a folder left behind by a crashed commit.
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{operation}"
        max_serial = F.greatest(
            F.max(self.serial or F.lit(None)), F.lit(base.highest).cast("bigint")
        )
        metrics = Observation()
        path = storage.build_uri(self.root, name)
        df = (
            df.select(schema.names)
            .to(schema)
            .withColumn(_VERSION, F.expr(f"{version}L"))
        )
        df = df.observe(
            metrics, F.count("*").alias("n_rows"), max_serial.alias("highest")
        )
        partition_cols = {"part": F.expr(self.part)} if self.part else {}
        df.withColumns(partition_cols).write.parquet(
            path, partitionBy=list(partition_cols)
        )
        if self.version() != base.version:
            raise ConcurrentModificationError(
                f"{self.root} has changed since version {base.version}."
            )

        head = TableSnapshot(
            version,
            base.folders | {name: metrics.get["n_rows"]},
            metrics.get["highest"],
        )
        Folder(self.root, f"{name}/_partial").write(
            _HEAD_FILE, [json.dumps(head._asdict()).encode()]
        )
        if (
            sum(not name.endswith("snapshot") for name in head.folders)
            >= self.max_changes
        ):
            self._merge_latest(head)

    def _merge_latest(self, head: TableSnapshot) -> None:
        names = list(head.folders)
        row_counts = list(head.folders.values())
        compaction_starts = (
            i
            for i in range(len(names) // 2)
            if row_counts[i] <= 2 * sum(row_counts[i + 1 :])
        )
        n_retained = next(compaction_starts, max(len(names) // 2 - 1, 0))
        base = head._replace(folders=dict(zip(names[:n_retained], row_counts)))
        self._commit(
            self._merged(names[n_retained:]),
            "upsert" if n_retained else "snapshot",
            base,
        )

    def _merged(
        self, folders: list[str], partitions: Iterable | None = None
    ) -> DataFrame:
        df = self._scan(folders, partitions).alias("row")
        if upsert_folders := [name for name in folders[1:] if name.endswith("upsert")]:
            key_conditions = [f"row.{name} = later.{name}" for name in self.key]
            is_superseded = F.expr(
                " AND ".join([*key_conditions, f"row.{_VERSION} < later.{_VERSION}"])
            )
            df = df.join(
                self._scan(upsert_folders).alias("later"), is_superseded, "left_anti"
            )
        return df.drop(_VERSION)

    def _scan(
        self, folders: Iterable[str], partitions: Iterable | None = None
    ) -> DataFrame:
        paths = [storage.build_uri(self.root, name) for name in folders]
        if partitions is not None:
            partition_paths = [
                f"{path}/part={partition}" for partition in partitions for path in paths
            ]
            paths = list(filter(storage.exists, partition_paths))
        schema = f"{self.schema}, {_VERSION} bigint"
        if not paths:
            # `limit(0)` lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
