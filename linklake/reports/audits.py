"""Consistency checks across the ledger, the staging area and the lake.

Stores are represented as inventories with a key (`staging_path` or `lake_path`), `n_bytes` and
`sha256`; the last two are null for unreadable entries. Files are compared by checksum to avoid
shuffling content. Use `FileStore.scan` for files in storage and `build_inventory` for packed tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import checkpoint
from linklake.functions.content import (
    byte_length,
    file_type_from_extension,
    detect_file_type,
    sha256,
)
from linklake.functions.names import (
    KEY_PREFIX,
    STAGING_PREFIX,
    is_safe_name,
    lake_key,
    prefixed_key,
)
from linklake.functions.statuses import (
    STAGED,
    STATUSES,
    UPLOADED,
    has_status,
    format_nullable,
)
from linklake.functions.urls import host
from linklake.operators.ledger import get_published_keys

_EMPTY_TOTAL_SQL = """
    VALUES ('total', '*', '*', 0L, 0L, 0L, CAST(NULL AS timestamp_ntz))
    AS total (level, host, status, n_rows, n_names, lake_bytes, last_registered)
"""


def build_inventory(packed_files: DataFrame) -> DataFrame:
    """Replace the `content` column with its size (`n_bytes`) and checksum (`sha256`)."""
    content = F.col("content")
    metadata_cols = {"n_bytes": byte_length(content), "sha256": sha256(content)}
    return packed_files.withColumns(metadata_cols).drop("content")


def staging_reconcile(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each staging path's `state`: `ready`, `missing`, `leftover` or `orphan`."""
    ledger_counts = (
        ledger.where(F.col("staging_path").isNotNull())
        .groupBy("staging_path")
        .agg(
            F.count_if(has_status(STAGED)).alias("n_staged"),
            F.count("*").alias("n_rows"),
        )
    )
    staging_entries = staging.select(
        "staging_path", "n_bytes", F.lit(True).alias("exists")
    )
    is_pending = F.col("n_staged") > 0
    exists = F.col("exists").isNotNull()
    state = (
        F.when(is_pending & exists, "ready")
        .when(is_pending, "missing")
        .when(F.col("n_rows") > 0, "leftover")
        .otherwise("orphan")
    )
    return (
        ledger_counts.join(staging_entries, "staging_path", "full")
        .fillna(0, ["n_staged", "n_rows"])
        .where(is_pending | exists)
        .select("staging_path", state.alias("state"), "n_staged", "n_rows", "n_bytes")
    )


def lake_audit(ledger: DataFrame, lake: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each lake key's `finding`: `verified`, `differs`, `unverified`, `lost` or `orphan`."""
    published_keys = get_published_keys(ledger, "staging_path")
    staged_checksums = staging.select(
        "staging_path", F.col("sha256").alias("staged_sha256")
    )
    finding = (
        F.when(F.col("ledger_id").isNull(), "orphan")
        .when(F.col("sha256").isNull(), "lost")
        .when(F.col("staged_sha256").isNull(), "unverified")
        .when(F.col("staged_sha256") == F.col("sha256"), "verified")
        .otherwise("differs")
    )
    return (
        lookup(published_keys, staged_checksums, "staging_path", keys_like=ledger)
        .join(lake.select("lake_path", "n_bytes", "sha256"), "lake_path", "full")
        .select("lake_path", "ledger_id", finding.alias("finding"), "n_bytes")
    )


def staging_cleanup_plan(
    staging: DataFrame, ledger: DataFrame, lake: DataFrame
) -> DataFrame:
    """Mark a staged file for removal if all its rows are published with a matching checksum."""
    ledger_rows = ledger.select(
        "id", "staging_path", "lake_path", has_status(UPLOADED).alias("published")
    )
    lake_checksum = F.coalesce("sha256", F.lit("no copy"))
    publish_status = (
        lookup(ledger_rows, lake.select("lake_path", "sha256"), "lake_path")
        .groupBy("staging_path")
        .agg(
            F.bool_and("published").alias("published"),
            F.when(
                F.min(lake_checksum) == F.max(lake_checksum), F.min(lake_checksum)
            ).alias("every_copy"),
        )
    )
    decision = (
        F.when(F.col("published").isNull(), "keep_orphan")
        .when(~F.col("published"), "keep_unpublished")
        .when(F.col("every_copy") == F.col("sha256"), "remove")
        .otherwise("keep_unverified")
    )
    freed_bytes = F.when(F.col("decision") == "remove", F.col("n_bytes")).otherwise(0)
    return (
        staging.join(publish_status, "staging_path", "left")
        .withColumn("decision", decision)
        .select("staging_path", "decision", freed_bytes.alias("freed_bytes"))
    )


def duplicate_objects(lake: DataFrame) -> DataFrame:
    """Find lake objects with duplicate content, treating the oldest copy as the original."""
    objects = checkpoint(lake.select("lake_path", "sha256", "n_bytes", "modified_at"))
    oldest_path = F.min(F.struct("modified_at", "lake_path"))["lake_path"]
    duplicate_groups = (
        objects.groupBy("sha256")
        .agg(F.count("*").alias("n_copies"), oldest_path.alias("original_path"))
        .where(F.col("n_copies") > 1)
    )
    wasted_bytes = F.when(F.col("lake_path") == F.col("original_path"), 0).otherwise(
        F.col("n_bytes")
    )
    return lookup(objects, duplicate_groups, "sha256", "inner").select(
        "lake_path",
        "sha256",
        "n_bytes",
        "n_copies",
        "original_path",
        wasted_bytes.alias("wasted_bytes"),
    )


def mislabelled_objects(packed_files: DataFrame) -> DataFrame:
    """Find objects in a packed table whose detected file type does not match their extension."""
    content = F.col("content")
    return packed_files.select(
        "lake_path",
        file_type_from_extension(F.col("lake_path")).alias("promised"),
        detect_file_type(content).alias("found"),
        byte_length(content).alias("n_bytes"),
    ).where(F.col("promised") != F.col("found"))


def ledger_audit(
    ledger: DataFrame,
    staging_prefix: str = STAGING_PREFIX,
    key_prefix: str = KEY_PREFIX,
) -> DataFrame:
    """Validate the ledger and return one row per ledger row and violated `rule`."""
    duplicate_names = (
        ledger.groupBy("name")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    name = F.col("name")
    path = F.col("lake_path")
    is_uploaded = has_status(UPLOADED)
    rules = {
        "duplicate_name": F.col("id") > F.col("first_id"),
        "bad_status": ~has_status(*STATUSES),
        "unsafe_name": ~is_safe_name(name),
        "bad_staging_path": ~F.col("staging_path").eqNullSafe(
            prefixed_key(staging_prefix, name)
        ),
        "bad_lake_path": is_uploaded & ~path.eqNullSafe(lake_key(name, key_prefix)),
        "stray_lake_path": ~is_uploaded & path.isNotNull(),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        lookup(ledger.drop("url", "download_date"), duplicate_names, "name")
        .select("id", F.explode(violations).alias("rule"), "name")
        .where(F.col("rule").isNotNull())
    )


def ledger_rollup(ledger: DataFrame, lake: DataFrame) -> DataFrame:
    """Count rows, distinct names and lake bytes by host and status, marking subtotals with `*`."""
    if ledger.isEmpty():  # cube() returns no grand total row for empty input
        return ledger.sparkSession.sql(_EMPTY_TOTAL_SQL)
    ledger_rows = ledger.select(
        format_nullable(host(F.col("url"))).alias("host"),
        format_nullable(F.col("status")).alias("status"),
        *("id", "name", "lake_path", "download_date"),
    )
    level = F.lit(["detail", "host", "status", "total"])[F.grouping_id().cast("int")]
    rows_with_size = lookup(
        ledger_rows, lake.select("lake_path", "n_bytes"), "lake_path"
    )
    cube = rows_with_size.cube("host", "status").agg(
        level.alias("level"),
        F.count("*").alias("n_rows"),
        F.count_distinct("name").alias("n_names"),
        F.zeroifnull(F.sum("n_bytes")).alias("lake_bytes"),
        F.max("download_date").alias("last_registered"),
    )
    return cube.select("level", *cube.drop("level").columns).fillna(
        "*", ["host", "status"]
    )
