"""Compare each job with its reference SQL on typical, edge-case and empty tables."""

import pytest
from pyspark import cloudpickle

from linklake.jobs import get_job_registry, sql
from tests.support import assert_matches_sql, get_physical_plan

# These jobs can't be expressed in SQL. The listed module checks each one against a
# brute-force implementation or an error bound.
TESTED_ELSEWHERE = {
    "alias_groups": "test_graph",
    "approx_distinct_offers": "test_estimates",
    "approx_transfer_quantiles": "test_estimates",
    "archive_link_classifier": "test_models",
    "archive_members": "test_archives",
    "archive_revisions": "test_archives",
    "archive_shipments": "test_archives",
    "download_failure_model": "test_models",
    "download_time_model": "test_models",
    "fetch_live_throttled": "test_web",
    "frequent_labels": "test_estimates",
    "known_name_prefilter": "test_estimates",
    "market_segments": "test_archives",
    "publish_valid_archives": "test_archives",
}


def check_job(job_name, spark, data_dir):
    result_df = get_job_registry()[job_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.load_statement(job_name))
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_job_registry_is_picklable():
    assert cloudpickle.dumps(get_job_registry())
