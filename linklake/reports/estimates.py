"""Approximate aggregates from mergeable sketches, using a single scan and a bounded shuffle."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Enough top-k counters to keep the count error below 0.03% of the total row count.
_LABEL_COUNTERS = 10_000
_MERGE_TASKS = 100


def approx_distinct_links(link_feed: DataFrame) -> DataFrame:
    """Estimate each site's distinct name and URL counts, per month and overall (`all`)."""
    sketch_cols = {"approx_names": "name", "approx_urls": "url"}
    month = F.trunc(F.col("scraped_at").cast("date"), "month").alias("month")
    # Hash the values first because the sketch ignores empty strings.
    monthly_sketches = link_feed.groupBy("site", month).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(col), _HLL_BITS).alias(col)
            for col in sketch_cols.values()
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(col)).alias(name)
        for name, col in sketch_cols.items()
    ]
    period_sketches = monthly_sketches.withColumn("period", F.explode(periods))
    return period_sketches.groupBy("site", "period").agg(*estimates)


def transfer_quantiles(transfer_log: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 duration and size of each host's successful downloads."""
    metric_cols = ["elapsed_ms", "n_bytes"]
    downloads = (
        transfer_log.where((F.col("step") == "download") & F.col("error").isNull())
        .select("attempt_id", "host", *metric_cols)
        .distinct()
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        downloads.unpivot("host", metric_cols, "measure", "value")
        .dropna()
        .groupBy("host", "measure")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_labels(link_feed: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return names whose share of all links is at least `min_support`, with approximate counts.

    Names just below the threshold may also appear. The sketch is reliable down to about 0.003.
    """
    # Use 90% of the minimum support to allow for sketch error in either direction.
    threshold = 0.9 * min_support
    # Merge sketches in two stages so that no single task receives one from every partition.
    sketch_agg = F.expr(f"approx_top_k_accumulate(name, {_LABEL_COUNTERS})")
    combine_sql = f"approx_top_k_combine(sketch, {_LABEL_COUNTERS})"
    top_k = F.expr(
        f"approx_top_k_estimate({combine_sql}, {min(ceil(2 / threshold), _LABEL_COUNTERS)})"
    )
    return (
        link_feed.select(
            "name", (F.spark_partition_id() % _MERGE_TASKS).alias("merger")
        )
        .groupBy("merger")
        .agg(sketch_agg.alias("sketch"), F.count("*").alias("n_links"))
        .groupBy(
            F.lit("all")
        )  # Unlike a global aggregate, this returns no rows for an empty feed
        .agg(top_k.alias("top"), F.sum("n_links").alias("n_links"))
        .select(F.inline("top"), "n_links")
        .where(F.col("count") >= threshold * F.col("n_links"))
        .select(F.col("item").alias("name"), F.col("count").alias("approx_links"))
    )
