"""Detect license statements using prioritized regex rules.

Each text is tokenized once. A keyword prefilter selects which of the several hundred rules to run,
which for most texts is none. Overlapping matches are then resolved by priority and containment, so
"lesser general public license" counts as one license rather than two. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.llm.batches import (
    as_objects,
    apply_sliced_udf,
    unused_column_name,
    text_bytes,
)
from linklake.llm.license_rules import CONFIDENCE_TIERS

_DETECTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "rule": pa.string(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_SCHEMA = (
    "n_words bigint, detections array<struct<start bigint, end bigint, label string, "
    "confidence double, rule string, suppressed boolean>>"
)
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule in the `license_rules` format. Without a `label` it only suppresses matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def load_default_rules() -> list[LicenseRule]:
    """Return the built-in rules in priority order."""
    return [
        LicenseRule(
            label.strip("-") or None,
            tuple(keywords.split("|")),
            pattern,
            -tier,
            confidence,
        )
        for tier, (table, confidence) in enumerate(CONFIDENCE_TIERS)
        for label, keywords, pattern in (
            line.split(None, 2) for line in table.splitlines() if line
        )
    ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan each full `text` and add or replace `n_words`, `detections`, `licenses` and `score`.

    Words are runs of ASCII alphanumeric or non-ASCII characters. A detection spans the zero-based
    word range [`start`, `end`). It is `suppressed` if an unsuppressed detection contains it, or
    overlaps it with a higher priority; ties go to the earlier rule. `licenses` holds the sorted,
    distinct labels of the unsuppressed detections, and `score` is their maximum confidence.
    Null or empty text yields no words, no detections and a score of 0. Other columns and duplicate
    rows are preserved, and an empty input returns an empty DataFrame.
    """
    scanner = _LicenseScanner(load_default_rules() if rules is None else rules)
    scan_col = unused_column_name(docs, "scan")
    unsuppressed = F.expr("filter(detections, found -> NOT found.suppressed)")
    return (
        docs.withColumn(
            scan_col, apply_sliced_udf(scanner.scan_all, _SCAN_SCHEMA, text_bytes())
        )
        .withColumns(
            {name: F.col(scan_col)[name] for name in ("n_words", "detections")}
        )
        .withColumn(
            "licenses",
            F.array_sort(F.array_distinct(F.array_compact(unsuppressed["label"]))),
        )
        .withColumn(
            "score", F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
        )
        .drop(scan_col)
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = list(rules)
        # Patterns are compiled on first use, since most tasks need only a few of them.
        self._compiled: dict[int, re.Pattern] = {}
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan_all(self, texts: pa.Array) -> pa.Array:
        scan_type = pa.struct(
            {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_ARROW_TYPE)}
        )
        return pa.array(map(self._scan, as_objects(texts)), scan_type)

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_ids = {
            rule_id
            for word in self._keywords.intersection(words)
            for rule_id in self._gated[word]
        }
        return len(words), (
            self._resolved(self._matches(words, candidate_ids)) if candidate_ids else []
        )

    def _matches(
        self, words: list[bytes], candidate_ids: Iterable[int]
    ) -> list[tuple[int, int, int]]:
        """Return `(start, end, rule_id)` for each match, with end-exclusive word offsets."""
        normalized_text = b" %b " % b" ".join(words)
        space_offsets = np.flatnonzero(np.frombuffer(normalized_text, np.uint8) == 0x20)
        return [
            (*np.searchsorted(space_offsets, match.span()).tolist(), rule_id)
            for rule_id in candidate_ids
            for match in self._pattern(rule_id).finditer(normalized_text)
        ]

    def _pattern(self, rule_id: int) -> re.Pattern:
        if rule_id not in self._compiled:
            self._compiled[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )".encode()
            )
        return self._compiled[rule_id]

    def _resolved(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Resolve overlaps by descending priority, then length, and flag suppressed matches."""
        matches.sort(
            key=lambda span: (-self._rules[span[2]].priority, span[0] - span[1], span)
        )
        priority_by_pos: dict[int, int] = {}
        max_end_by_pos: dict[int, int] = defaultdict(int)
        detections = []
        for start, end, rule_id in matches:
            rule, positions = self._rules[rule_id], range(start, end)
            overlaps_higher_priority = any(
                priority_by_pos.get(pos, rule.priority) > rule.priority
                for pos in positions
            )
            suppressed = overlaps_higher_priority or max_end_by_pos[start] >= end
            for pos in () if suppressed else positions:
                priority_by_pos.setdefault(pos, rule.priority)
                max_end_by_pos[pos] = max(max_end_by_pos[pos], end)
            detections.append(
                (start, end, rule.label, rule.confidence, rule.pattern, suppressed)
            )
        return sorted(detections, key=lambda detection: detection[:2])
