"""Tests for looking up scraped names in the ledger, using synthetic link feeds."""

import re

import pytest

from linklake.jobs import sql
from linklake.jobs.names import known_name_lookup
from tests.support import (
    LARGE_DATA_CONF,
    T0,
    assert_matches_sql,
    max_partition_fraction,
    make_ledger_row,
    get_physical_plan,
    make_session,
    write_dataset,
)

UNIFORM_LINKS = [(n, 1, f"file {n % 1000}") for n in range(8000)]
HOT_NAME_LINKS = [(n, 2, "Download") for n in range(8000)]
DUPLICATE_LINKS = [(0, 3, "Download")] * 8000
EDGE_CASE_LINKS = [
    (1, 1, "same ids"),
    (1, 4, None),
    (None, None, "file 1"),
    (1, None, ""),
    (None, None, None),
]


@pytest.fixture(scope="module")
def wide_spark(spark):
    return make_session(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"})


def write_links_dataset(folder, links):
    ledger_names = ["file 1", "Download", "file 1", None, "", "not offered"]
    return write_dataset(
        folder,
        link_feed=[(*link, "u", "h", "p", T0) for link in links],
        file_ledger=[
            make_ledger_row(*id_and_name) for id_and_name in enumerate(ledger_names, 1)
        ],
    )


def count_link_shuffles(df):
    return len(re.findall(r"\) Exchange\nInput .*scrape_id", get_physical_plan(df)))


@pytest.mark.parametrize(
    "links", [UNIFORM_LINKS, UNIFORM_LINKS + HOT_NAME_LINKS], ids=["even", "hot name"]
)
def test_links_are_shuffled_once_into_balanced_partitions(wide_spark, tmp_path, links):
    result_df = known_name_lookup(wide_spark, write_links_dataset(tmp_path, links))
    assert count_link_shuffles(result_df) == 1
    assert max_partition_fraction(result_df) < 0.25


def test_skewed_duplicates_are_preaggregated(wide_spark, tmp_path):
    result_df = known_name_lookup(
        wide_spark, write_links_dataset(tmp_path, UNIFORM_LINKS + DUPLICATE_LINKS)
    )
    assert re.search(
        r"\) HashAggregate\nInput .*scrape_id", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
@pytest.mark.parametrize(
    "links",
    [
        [],
        EDGE_CASE_LINKS,
        EDGE_CASE_LINKS + UNIFORM_LINKS + HOT_NAME_LINKS + DUPLICATE_LINKS,
    ],
    ids=["empty", "odd", "hot"],
)
def test_each_distinct_link_is_returned_once(request, tmp_path, session, links):
    data_dir = write_links_dataset(tmp_path, links * 2)
    result_df = known_name_lookup(request.getfixturevalue(session), data_dir)
    assert_matches_sql(result_df, data_dir, sql.load_statement("known_name_lookup"))
