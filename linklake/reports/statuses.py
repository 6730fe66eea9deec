"""Reports on file status history, which the ledger itself overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.ordering import RangePartitionedWindow
from linklake.functions.names import KEY_PREFIX, lake_key
from linklake.functions.statuses import (
    FINAL_STATUSES,
    STAGED,
    UPLOADED,
    status_from_attempt,
    format_nullable,
)


def status_history(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each registered name's status and lake path."""
    is_change = ~F.col("before").eqNullSafe(F.struct("status", "lake_path"))
    return (
        _build_status_timeline(ledger, updates)
        .where(is_change)
        .annotate(following={"valid_to": F.col("valid_from")}, position="version")
        .rows.select(
            "name",
            F.col("version").cast("int"),
            "status",
            "lake_path",
            "valid_from",
            "valid_to",
        )
    )


def status_transitions(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each status transition and flag whether it is `allowed` by the file lifecycle."""
    transitions = _build_status_timeline(ledger, updates).rows.where(
        F.col("seq").isNotNull()
    )
    is_allowed = (F.col("from_status") == STAGED) & F.col("to_status").isin(
        *FINAL_STATUSES
    )
    return (
        transitions.groupBy(
            format_nullable(F.col("before.status")).alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("n_updates"), F.count_distinct("name").alias("n_names"))
        .withColumn("allowed", is_allowed)
    )


def daily_backlog(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the end-of-day file count and oldest file age per status over the updates' date range.

    To avoid one row per file per day, status changes are aggregated by registration date. Only
    those aggregates, whose size is bounded by the number of dates, are exploded into daily rows.
    """
    issued_on = F.col("issued_at").cast("date")
    date_range = updates.agg(F.min(issued_on), F.max(issued_on)).first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_range)

    daily_deltas = (
        _compute_status_deltas(ledger, updates.withColumn("day", issued_on))
        .groupBy(
            "status",
            "registered",
            F.greatest("day", "registered", first_day).alias("day"),
        )
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("day") <= last_day)
    )
    cohort_window = Window.partitionBy("status", "registered").orderBy("day")
    valid_until = F.coalesce(F.date_sub(F.lead("day").over(cohort_window), 1), last_day)
    return (
        daily_deltas.withColumns(
            {"size": F.sum("delta").over(cohort_window), "until": valid_until}
        )
        .where(F.col("size") > 0)
        .withColumn("as_of", F.explode(F.sequence("day", "until")))
        .groupBy("as_of", "status")
        .agg(
            F.sum("size").alias("n_files"),
            F.max(F.datediff("as_of", "registered")).alias("oldest_days"),
        )
    )


def outcome_mismatches(
    transfer_log: DataFrame, ledger: DataFrame, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Return ledger rows that don't match their name's latest logged transfer, or have none."""
    status = status_from_attempt(F.col("step"), F.col("error"))
    expected_path = F.when(
        F.col("expected_status") == UPLOADED, lake_key(F.col("name"), key_prefix)
    )
    expected = (
        transfer_log.where(
            F.col("step").isin("download", "upload") & F.col("name").isNotNull()
        )
        .groupBy("name")
        .agg(
            F.max("attempt_id").alias("attempt_id"),
            F.max_by(status, "attempt_id").alias("expected_status"),
        )
        .withColumn("expected_path", expected_path)
    )
    matches_expected = (
        F.col("attempt_id").isNotNull()
        & F.col("status").eqNullSafe(F.col("expected_status"))
        & F.col("lake_path").eqNullSafe(F.col("expected_path"))
    )
    return (
        lookup(ledger.select("id", "name", "status", "lake_path"), expected, "name")
        .where(~matches_expected)
        .select(
            "id", "name", "status", "attempt_id", "expected_status", "expected_path"
        )
    )


def _build_status_timeline(
    ledger: DataFrame, updates: DataFrame
) -> RangePartitionedWindow:
    """Union each registered name's first ledger row (null `seq`) with its updates.

    The `before` column holds the previous state.
    """
    state = F.struct("status", "lake_path", F.col("download_date").alias("valid_from"))
    first_state = F.min_by(state, "id")
    initial_rows = (
        ledger.groupBy("name").agg(first_state.alias("first")).select("name", "first.*")
    )
    update_rows = updates.distinct().withColumnRenamed("issued_at", "valid_from")
    is_initial = F.col("seq").isNull()
    previous = {
        "before": F.struct("status", "lake_path"),
        "known": F.when(is_initial, True),
    }
    return (
        RangePartitionedWindow.of(
            update_rows.unionByName(initial_rows, allowMissingColumns=True),
            ["name"],
            ["seq"],
        )
        .annotate(previous=previous)
        .where(is_initial | F.col("known"))
    )


def _compute_status_deltas(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return signed file count changes (`delta`) with their `status`, `day` and `registered` date.

    Both inputs are pre-aggregated by name and day, which limits join fan-out for skewed names.
    """
    file_counts = ledger.groupBy(
        "name",
        format_nullable(F.col("status")).alias("status"),
        F.col("download_date").cast("date").alias("registered"),
    ).agg(F.count("*").alias("delta"))

    day_window = Window.partitionBy("name").orderBy("day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = (
        updates.groupBy("name", "day")
        .agg(F.max(F.struct("seq", "status")).alias("last"))
        .select(
            "name",
            "day",
            F.max("last").over(preceding_window)["status"].alias("old"),
            F.max("last").over(day_window)["status"].alias("new"),
        )
    )
    outflow = F.struct(
        F.coalesce("old", "status").alias("status"), (-F.col("delta")).alias("delta")
    )
    inflow = F.struct(F.col("new").alias("status"), "delta")
    deltas = file_counts.join(transitions, "name").select(
        "registered", "day", F.inline(F.array(outflow, inflow))
    )
    return deltas.unionByName(
        file_counts.withColumn("day", F.col("registered")).drop("name")
    )
