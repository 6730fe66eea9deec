"""Tests for links missed by less frequent crawls, using a synthetic feed with a long history."""

import random
from datetime import datetime, timedelta

import pytest

from linklake.jobs import sql
from linklake.jobs.listings import visit_interval_losses
from tests.support import assert_matches_sql, get_physical_plan, write_dataset


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write a 400-day feed spanning the Unix epoch, with pages scraped at varying frequencies."""
    rng, feed = random.Random(0), []
    for page, scrape_rate in enumerate([1, 0.6, 0.1, 0.01]):
        for day in (day for day in range(400) if rng.random() < scrape_rate):
            scraped_at = datetime(1969, 8, 1, 23) + timedelta(days=day)
            names = [
                "always",
                f"day {day}",
                f"week {day // 7}",
                f"returns {day % 90}",
                "always",
            ]
            feed += [
                (
                    page * 400 + day,
                    link_id,
                    name,
                    "u",
                    f"site {page % 3}",
                    f"p{page}",
                    scraped_at,
                )
                for link_id, name in enumerate(names, 1)
            ]
    return write_dataset(tmp_path_factory.mktemp("history"), link_feed=feed)


def test_long_history_with_gaps_matches_sql(spark, history_dir):
    losses_df = visit_interval_losses(spark, history_dir)
    assert_matches_sql(
        losses_df, history_dir, sql.load_statement("visit_interval_losses")
    )


def test_page_calendar_is_not_broadcast_despite_small_size_estimate(spark, history_dir):
    assert "BroadcastExchange" not in get_physical_plan(
        visit_interval_losses(spark, history_dir)
    )
