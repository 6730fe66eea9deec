"""Test license rule matching, keyword prefilter coverage and overlap resolution."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linklake.llm import jobs, sql
from linklake.llm.licenses import LicenseRule, scan_licenses, load_default_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "as in the GNU GPL.\n\n2. Conveying": ["gpl"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public\n * License version 2.1 or later": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc-4.0"],
    "Either the BSD 3-Clause License or MPL 2.0. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "mpl-2.0",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This file is not licensed under the MIT License.": [],
    "The photo is not in the public domain.": [],
    "Er kam mit Verspätung. Submit licenses to the Apache helicopter.": [],
}


def test_assigns_most_specific_license_label(spark):
    scanned = scan_licenses(
        with_conflicting_columns(make_documents(spark, LICENSE_STATEMENTS))
    )
    assert dict(collect_rows(scanned, "text", "licenses")) == LICENSE_STATEMENTS
    assert all(
        (score > 0) == bool(licenses)
        for licenses, score in collect_rows(scanned, "licenses", "score")
    )


def test_default_rules_have_over_300_unique_patterns():
    patterns = [rule.pattern for rule in load_default_rules()]
    assert len(set(patterns)) == len(patterns) > 300


def test_every_rule_match_contains_a_prefilter_keyword():
    @settings(
        max_examples=6,
        deadline=None,
        suppress_health_check=list(HealthCheck),
        database=None,
    )
    @given(data=st.data())
    def check_rule(rule, data):
        words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        assert set(words) & set(rule.keywords) and "" not in words

    for rule in load_default_rules():
        check_rule(rule)


def test_overlaps_are_resolved_by_priority_then_containment(spark):
    def make_rule(pattern, priority):
        return LicenseRule(
            pattern, (pattern.split()[0],), pattern, priority, priority / 10
        )

    rules = [
        make_rule("a b c", 1),
        make_rule("c d", 2),
        make_rule("a b", 1),
        make_rule("x y z", 1),
        make_rule("y", 1),
    ]
    rules += [make_rule("z w", 1), LicenseRule("second", ("z",), "z (w)", 1, 0.9)]
    (row,) = scan_licenses(make_documents(spark, ["A b, c-d x y z w"]), rules).collect()
    assert [
        (match.start, match.end, match.label, match.suppressed)
        for match in row.detections
    ] == [
        (0, 2, "a b", False),
        (0, 3, "a b c", True),
        (2, 4, "c d", False),
        (4, 7, "x y z", False),
        (5, 6, "y", True),
        (6, 8, "z w", False),
        (6, 8, "second", True),
    ]
    assert (row.n_words, row.score) == (8, 0.2)


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_report_base_phrase_counts_match_reference_sql(
    spark, sample_dir, tmp_path, corpus
):
    boundary_cases = [
        "mit\xa0license MIT_LICENSE émit license",
        "mit license mit license",
        "mit license",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_STATEMENTS,
        *boundary_cases,
        *boundary_cases,
        f"{prose(1, 50_000)} Apache\nLicense",
    ]
    docs = make_documents(spark, texts if corpus == "odd" else [])
    data_dir = (
        sample_dir if corpus == "sample" else write_corpus(tmp_path, documents=docs)
    )
    report = jobs.license_report(spark, data_dir)
    assert_rows(
        report.drop("labels", "score"), run_corpus_sql(data_dir, sql.BASE_PHRASES)
    )
    for base_labels, labels, score in collect_rows(
        report, "base_labels", "labels", "score"
    ):
        assert sorted(
            {*base_labels.split(","), *labels.split(",")} - {""}
        ) == re.findall("[^,]+", labels)
        assert 0 <= score <= 1
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count(") ArrowEvalPython") == 1
    )
