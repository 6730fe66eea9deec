"""Pipeline step two: register new names and download their files to the staging area."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.functions.statuses import status_from_attempt
from linklake.functions.times import utc_now
from linklake.operators.ledger import build_new_ledger_rows, find_skipped_urls
from linklake.operators.links import PAGE_ORDER
from linklake.plans.workspace import Workspace
from linklake.sources.transfers import TransferSource, transfer

log = logging.getLogger(__name__)


class StagingResult(NamedTuple):
    """The new ledger rows with their transfer receipts, and the number of files downloaded."""

    rows: DataFrame
    downloaded: int


def register_links(
    workspace: Workspace,
    links: DataFrame,
    *,
    order: Sequence[str] = PAGE_ORDER,
    run_at: datetime | None = None,
) -> DataFrame:
    """Append the first link for each new name to the ledger, without downloading anything."""
    new_rows, version = _prepare_new_rows(workspace, links, order, run_at)
    workspace.ledger.append(new_rows, based_on=version)
    return new_rows


def stage_links(
    workspace: Workspace,
    links: DataFrame,
    web: TransferSource,
    *,
    order: Sequence[str] = PAGE_ORDER,
    run_at: datetime | None = None,
) -> StagingResult:
    """Download the first link for each new name, then append the results to the ledger.

    A failed download is recorded as `error`, with no fallback to other links for that name. Files
    are written before the ledger commit, so a crash never leaves a `staged` row without its file.
    """
    new_rows, version = _prepare_new_rows(workspace, links, order, run_at)
    error = F.col("error")
    receipts, metrics = transfer(
        new_rows,
        origin=web,
        source="url",
        store=workspace.staging,
        key="staging_path",
        journal=workspace.journal("download"),
        downloaded=F.count_if(error.isNull()),
    )
    receipts = receipts.withColumn(
        "status", status_from_attempt(F.lit("download"), error)
    )
    if metrics["n_rows"]:
        workspace.ledger.append(receipts, based_on=version)
    log.info("Registered %(n_rows)d names and downloaded %(downloaded)d files", metrics)
    return StagingResult(receipts, metrics["downloaded"])


def stage_skipped_urls(
    workspace: Workspace,
    links: DataFrame,
    web: TransferSource,
    *,
    order: Sequence[str] = PAGE_ORDER,
    run_at: datetime | None = None,
) -> StagingResult:
    """Stage the URLs that a previous `stage_links` call skipped because of a name collision.

    Each file's name is derived from its URL. The returned rows keep the original name in `label`.
    """
    skipped_links = find_skipped_urls(links, workspace.ledger.read_unmerged(), order)
    return stage_links(
        workspace, skipped_links, web, order=(*order, "label"), run_at=run_at
    )


def _prepare_new_rows(
    workspace: Workspace,
    links: DataFrame,
    order: Sequence[str],
    run_at: datetime | None,
) -> tuple[DataFrame, int]:
    """Return the rows to append and the ledger version in which their names and ids are unused."""
    workspace.create()
    version, _, last_id = workspace.ledger.head()
    existing_names = workspace.ledger.read_unmerged().select("name")
    prefix = workspace.staging_prefix
    return (
        build_new_ledger_rows(
            links, existing_names, last_id or 0, run_at or utc_now(), order, prefix
        ),
        version,
    )
