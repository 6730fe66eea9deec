"""Storage layout and state for a single ingestion pipeline."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from linklake.common.storage import (
    connect_s3,
    exists,
    is_s3,
    list_folder,
    build_uri,
    make_folder,
    unique_name,
)
from linklake.functions.names import KEY_PREFIX, STAGING_PREFIX
from linklake.functions.statuses import STAGED
from linklake.operators.ledger import backlog
from linklake.schemas import LEDGER_SCHEMA
from linklake.sources.files import FileStore
from linklake.sources.tables import VersionedTable

# Nearly all rows have a terminal status, so partitioning lets backlog reads skip them.
_LEDGER_PARTITION_EXPR = f"if(status <=> '{STAGED}', 'waiting', 'settled')"


@dataclass(frozen=True)
class Workspace:
    """A ledger, a staging area and a lake, all on storage accessible to every executor.

    The ledger's `staging_path` and `lake_path` are keys in the two stores, of the form
    `<prefix>/<file name>`. Journals and run records are stored under `root`.
    """

    root: str
    ledger: VersionedTable
    staging: FileStore
    lake: FileStore
    staging_prefix: str = STAGING_PREFIX
    key_prefix: str = KEY_PREFIX

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        ledger_root: str | None = None,
        staging_root: str | None = None,
        lake_root: str | None = None,
        staging_prefix: str = STAGING_PREFIX,
        key_prefix: str = KEY_PREFIX,
        endpoint: str | None = None,
        region: str | None = None,
    ) -> Self:
        """Open the workspace at `root`, optionally overriding the ledger, staging or lake root.

        `endpoint` and `region` configure S3 access for the staging area and lake. Tables are
        written by Spark, which reads both from its own `fs.s3a` settings.
        """

        def build_store(uri: str) -> FileStore:
            has_s3_config = is_s3(uri) and (endpoint or region)
            return FileStore(
                uri, filesystem=connect_s3(endpoint, region) if has_s3_config else None
            )

        ledger_root = ledger_root or build_uri(root, "ledger")
        return cls(
            build_uri(root),
            VersionedTable(
                spark,
                ledger_root,
                LEDGER_SCHEMA,
                ("id",),
                part=_LEDGER_PARTITION_EXPR,
                serial="id",
            ),
            build_store(staging_root or build_uri(root, "landing")),
            build_store(lake_root or build_uri(root, "lake")),
            staging_prefix,
            key_prefix,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to open the workspace."""
        return self.ledger.spark

    def create(self) -> None:
        """Create the ledger, staging area and lake if they do not exist."""
        self.ledger.create()
        self.staging.create()
        self.lake.create()

    def backlog(self, name_prefix: str | None = None) -> DataFrame:
        """Read only the partition of staged rows, optionally filtered by a name prefix pattern."""
        return backlog(self.ledger.read(["waiting"]), name_prefix)

    def is_drained(self) -> bool:
        """Return whether the backlog is marked as empty, without scanning the ledger."""
        return exists(self.journal("drained"))

    def mark_drained(self) -> None:
        """Mark the backlog as empty. The next ledger commit invalidates the marker."""
        make_folder(self.journal("drained"))

    def journal(self, step: str) -> str:
        """Return the URI of a step's transfer journal for the current ledger version.

        A run interrupted before committing its transfers leaves the ledger version unchanged,
        so the next run resumes from the same journal.
        """
        return build_uri(self.root, "journals", f"{self.ledger.version():010d}-{step}")

    def journals(self, *steps: str) -> list[str]:
        """List the existing journal URIs for the given steps, oldest first."""
        folder = build_uri(self.root, "journals")
        names = (entry.base_name for entry in list_folder(folder))
        return [
            build_uri(folder, name) for name in names if name.partition("-")[2] in steps
        ]

    def records(self, record_type: str) -> str:
        """Return the URI of the folder containing run record tables of the given type."""
        return build_uri(self.root, record_type)

    def new_record(self, record_type: str) -> str:
        """Return a unique URI for a new run record table. Names sort chronologically."""
        return build_uri(self.records(record_type), unique_name())
