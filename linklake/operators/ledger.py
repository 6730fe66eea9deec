"""Operations on the ledger, which has one row per registered file with its status and paths.

Files are keyed by exact name. Uniqueness isn't enforced for imported ledgers, so every function
in this module handles duplicate names.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import anti_join, lookup
from linklake.common.ordering import add_row_numbers
from linklake.common.sizes import is_broadcastable
from linklake.functions import names
from linklake.functions.statuses import (
    ERROR,
    MISSING,
    STAGED,
    UPLOADED,
    has_status,
    progress_rank,
)
from linklake.functions.times import timestamp_ntz_literal
from linklake.operators.links import PAGE_ORDER, get_first_link_per_name
from linklake.schemas import LEDGER_COLUMNS

_RULES_PER_SCAN = 200


def with_ledger_id(
    links: DataFrame,
    ledger: DataFrame,
    keys_like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add `known` and `ledger_id`, the first id under which the link's name was registered.

    `distinct` deduplicates links during the join, saving a shuffle over deduplicating beforehand.
    """
    first_ids = ledger.groupBy("name").agg(F.min("id").alias("ledger_id"))
    return lookup(
        links, first_ids, "name", keys_like=keys_like, distinct=distinct
    ).select(*links.columns, F.col("ledger_id").isNotNull().alias("known"), "ledger_id")


def filter_unregistered(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filter `candidates` (one row per name) to names not in the ledger under any status."""
    return anti_join(candidates, ledger, "name")


def find_skipped_urls(
    links: DataFrame, ledger: DataFrame, order: Sequence[str] = PAGE_ORDER
) -> DataFrame:
    """Return the first link for each URL missing from the ledger, with a URL-specific hashed name.

    The link's original name is kept as `label`.
    """
    link = F.struct(*order, F.col("name").alias("label"))
    first_links = links.groupBy("url").agg(F.min(link).alias("first"))
    skipped = anti_join(first_links, ledger, "url").select("url", "first.*")
    return skipped.withColumn(
        "name", names.hashed_name_for_url(F.col("label"), F.col("url"))
    )


def with_ledger_defaults(
    links: DataFrame, run_at: datetime, staging_prefix: str = names.STAGING_PREFIX
) -> DataFrame:
    """Add the initial ledger columns for new links. Unsafe names get the error status."""
    path = names.staging_path(F.col("name"), staging_prefix)
    return links.withColumns(
        {
            "download_date": timestamp_ntz_literal(run_at),
            "status": F.when(path.isNull(), ERROR).otherwise(STAGED),
            "staging_path": path,
            "lake_path": F.lit(None).cast("string"),
        }
    )


def assign_new_link_ids(
    links: DataFrame, ledger: DataFrame, last_id: int, order: Sequence[str] = PAGE_ORDER
) -> DataFrame:
    """Return the first link for each unregistered name, with a sequential `id` after `last_id`."""
    new_links = filter_unregistered(get_first_link_per_name(links, order), ledger)
    return add_row_numbers(
        new_links,
        order,
        "id",
        last_id,
        as_table=True,
        is_small=is_broadcastable(new_links),
    )


def build_new_ledger_rows(
    links: DataFrame,
    ledger: DataFrame,
    last_id: int,
    run_at: datetime,
    order: Sequence[str] = PAGE_ORDER,
    staging_prefix: str = names.STAGING_PREFIX,
) -> DataFrame:
    """Build the ledger rows to insert for unregistered `links`, including the `order` columns."""
    numbered = assign_new_link_ids(links, ledger, last_id, order)
    return with_ledger_defaults(numbered, run_at, staging_prefix).select(
        *LEDGER_COLUMNS, *order
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the highest-`seq` update per name, as `name`, `seq`, `status` and `lake_path`."""
    latest = F.max(F.struct("seq", "status", "lake_path")).alias("last")
    return updates.groupBy("name").agg(latest).select("name", "last.*")


def apply_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest status update for each name and return the full ledger.

    Status and lake path are always both overwritten, so a null path replaces an earlier one.
    """
    change = F.struct("status", "lake_path").alias("change")
    state = F.coalesce("change", F.struct("status", "lake_path"))
    return (
        lookup(ledger, get_latest_updates(updates).select("name", change), "name")
        .withColumns({"status": state["status"], "lake_path": state["lake_path"]})
        .select(ledger.columns)
    )


def backlog(ledger: DataFrame, name_prefix: str | None = None) -> DataFrame:
    """Return staged rows pending publication, optionally filtered by a name prefix pattern."""
    return ledger.where(
        has_status(STAGED) & names.matches_prefix(F.col("name"), name_prefix)
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row once per rule whose `name_prefix` matches its name, adding `rule_id`.

    Rules are hand-written configuration, so they are inlined into the scan in batches as literal
    patterns. This avoids a join and compiles each pattern only once.
    """
    patterns = rules.select("rule_id", names.prefix_pattern(F.col("name_prefix")))
    name = F.col("name")
    matches = [df.withColumn("rule_id", F.lit(None).cast("bigint")).where(F.lit(False))]
    for batch in batched(patterns.toLocalIterator(), _RULES_PER_SCAN):
        matched_ids = F.array(
            *(F.when(name.like(pattern), rule_id) for rule_id, pattern in batch)
        )
        matches.append(df.withColumn("rule_id", F.explode(matched_ids)))
    return reduce(DataFrame.unionByName, matches).where(F.col("rule_id").isNotNull())


def get_published_keys(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return each uploaded `lake_path` with the `ledger_id` and `columns` of its first row."""
    return (
        ledger.where(has_status(UPLOADED) & F.col("lake_path").isNotNull())
        .groupBy("lake_path")
        .agg(
            F.min("id").alias("ledger_id"),
            *(F.min_by(col, "id").alias(col) for col in columns)
        )
    )


def get_failed_names(ledger: DataFrame) -> DataFrame:
    """Return the first `id` and `url` of each failed, safe name with no staged or uploaded row."""
    return (
        ledger.groupBy("name")
        .agg(
            F.min("id").alias("id"),
            F.min_by("url", "id").alias("url"),
            F.bool_or(has_status(ERROR, MISSING)).alias("failed"),
            F.bool_or(has_status(STAGED, UPLOADED)).alias("collected"),
        )
        .where(
            F.col("failed") & ~F.col("collected") & names.is_safe_name(F.col("name"))
        )
        .select("id", "name", "url")
    )


def merge_duplicate_names(ledger: DataFrame) -> DataFrame:
    """Deduplicate by name, keeping the first registration and most advanced state; add `n_rows`."""
    state = F.struct("status", "staging_path", "lake_path")
    return (
        ledger.groupBy("name")
        .agg(
            F.min(F.struct("id", "url", "download_date")).alias("first"),
            F.min_by(state, F.struct(progress_rank(F.col("status")), "id")).alias(
                "best"
            ),
            F.count("*").alias("n_rows"),
        )
        .select("name", "first.*", "best.*", "n_rows")
        .select(*LEDGER_COLUMNS, "n_rows")
    )
