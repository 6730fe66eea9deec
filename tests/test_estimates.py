"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linklake.common.bloom import BloomFilterTable
from linklake.jobs import hosts, listings, names
from linklake.reports.estimates import approx_distinct_links, frequent_labels
from tests.support import T0, collect_rows, read_table_rows


def test_approx_distinct_counts_are_within_five_percent(dataset):
    links_by_group = defaultdict(list)
    for link in read_table_rows(dataset[1], "link_feed"):
        for period in (f"{link['scraped_at']:%Y-%m}", "all"):
            links_by_group[link["site"], period].append(link)

    for site, period, *estimates in collect_rows(
        listings.approx_distinct_offers(*dataset)
    ):
        rows = links_by_group.pop((site, period))
        for column, estimate in zip(("name", "url"), estimates, strict=True):
            exact = len({link[column] for link in rows})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert not links_by_group


def test_quantile_rank_error_is_within_one_percent(dataset):
    samples = defaultdict(dict)
    for row in read_table_rows(dataset[1], "transfer_log"):
        if (
            row["step"] == "download"
            and row["error"] is None
            and row["host"] is not None
        ):
            for metric in ("elapsed_ms", "n_bytes"):
                if row[metric] is not None:
                    samples[row["host"], metric][row["attempt_id"]] = row[metric]

    for host, metric, n, *estimates in collect_rows(
        hosts.approx_transfer_quantiles(*dataset)
    ):
        values = samples.pop((host, metric)).values()
        assert n == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert sum(value <= estimate for value in values) >= (quantile - 0.01) * n
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * n
    assert not samples


def test_finds_all_frequent_labels_and_excludes_rare_labels(dataset):
    counts = Counter(link["name"] for link in read_table_rows(dataset[1], "link_feed"))
    total = counts.total()
    estimates = dict(collect_rows(names.frequent_labels(*dataset)))
    assert {
        name for name, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n = F.col("id")
    name = (
        F.when(n % 200 == 0, "frequent")
        .when(n % 300 == 1, "rare")
        .otherwise(n.cast("string"))
    )
    feed = spark.range(600_000).withColumns(
        {
            "name": name,
            "url": n.cast("string"),
            "site": F.lit("s"),
            "scraped_at": F.lit(T0),
        }
    )
    [(label, count)] = collect_rows(frequent_labels(feed))
    assert label == "frequent" and abs(count - 3000) <= 600
    for (estimate,) in collect_rows(approx_distinct_links(feed), "approx_urls"):
        assert abs(estimate - 600_000) <= 30_000


def test_known_name_prefilter_has_no_false_negatives(dataset):
    known = {row["name"] for row in read_table_rows(dataset[1], "file_ledger")}
    scraped = {link["name"] for link in read_table_rows(dataset[1], "link_feed")}
    results = collect_rows(names.known_name_prefilter(*dataset))
    positives = {name for name, maybe_known in results if maybe_known}
    assert sorted(name for name, _ in results) == sorted(scraped)
    assert scraped & known <= positives
    assert len(positives - known) <= 0.02 * len(scraped - known) + 5


def test_persisted_bloom_filter_has_low_false_positive_rate(spark, tmp_path):
    values = spark.range(100_000).select("id", F.col("id").cast("string").alias("name"))
    BloomFilterTable.build(values.where("id < 50000"), "name", str(tmp_path / "filter"))
    probed = BloomFilterTable.load(spark, str(tmp_path / "filter")).probe(
        values, "name", "maybe"
    )
    counts = dict(
        collect_rows(probed.where("maybe").groupBy(F.col("id") < 50_000).count())
    )
    assert counts[True] == 50_000 and counts[False] < 500
