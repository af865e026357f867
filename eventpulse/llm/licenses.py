"""License detection using prioritized regex rules.

Text is normalized into words so that matching ignores case, punctuation, line breaks and comment
markers. A keyword prefilter selects the rules to run, and most texts trigger none. Overlapping
matches are resolved by containment and then by priority. No shuffle is required.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    concat,
    lit,
    sort_array,
)

from eventpulse.llm.chunks import with_chunk_columns, get_utf8_texts
from eventpulse.llm.license_rules import RULES, Rule
from eventpulse.llm.words import plain_words

_DETECTIONS_TYPE = (
    "array<struct<start: bigint, end: bigint, label: string, confidence: double>>"
)


class Match(NamedTuple):
    """A word span [`start`, `end`) and the matching rule's index. Lower indices take priority."""

    start: int
    end: int
    rule: int


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan for licenses and add `n_words`, `mentions`, `detections`, `labels` and `score`.

    Each mention or detection has `start` and exclusive `end` offsets into the normalized words, a
    `label` and a `confidence`. `mentions` holds all base rule matches. `detections` holds the
    matches of any rule that remain after `suppress_overlaps`. `labels` holds the sorted, distinct
    labels from both. `score` is the highest detection confidence, or 0 if there are no detections.

    Uses only the full `text` column and returns one row per input row. Null or empty text has no
    words. Existing columns are preserved unless an output column has the same name.
    """
    rule_indices_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords.encode().split():
            rule_indices_by_keyword[keyword].append(index)
    keywords = frozenset(rule_indices_by_keyword)

    def format_matches(matches: list[Match]) -> list[tuple]:
        spans = ((start, end, rules[index]) for start, end, index in sorted(matches))
        return [
            (start, end, rule.label, rule.confidence)
            for start, end, rule in spans
            if rule.label
        ]

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        columns = defaultdict(list)
        for words in map(plain_words, get_utf8_texts(chunk)):
            candidate_indices = {
                index
                for word in keywords.intersection(words)
                for index in rule_indices_by_keyword[word]
            }
            matches = match_rules(
                words, {index: rules[index] for index in candidate_indices}
            )
            columns["n_words"].append(len(words))
            columns["mentions"].append(
                format_matches([m for m in matches if rules[m.rule].base])
            )
            columns["detections"].append(format_matches(suppress_overlaps(matches)))
        return columns

    added_schema = (
        f"n_words bigint, mentions {_DETECTIONS_TYPE}, detections {_DETECTIONS_TYPE}"
    )
    return with_chunk_columns(docs_df, added_schema, scan_chunk).withColumns(
        {
            "labels": distinct_labels(concat("mentions", "detections")),
            "score": coalesce(array_max("detections.confidence"), lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


def match_rules(words: list[bytes], rules: dict[int, Rule]) -> list[Match]:
    """Return all whole-word matches for the given rules."""
    if not rules:
        return []
    text = b" " + b" ".join(words) + b" "
    space_offsets = [0, *accumulate(len(word) + 1 for word in words)]
    return [
        Match(
            bisect_left(space_offsets, match.start()),
            bisect_left(space_offsets, match.end()),
            index,
        )
        for index, rule in rules.items()
        for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), text)
    ]


def suppress_overlaps(matches: list[Match]) -> list[Match]:
    """Drop nested matches, then matches that overlap a selected match of higher priority.

    For example, "lesser general public license" suppresses "general public license" regardless of
    priority.
    """
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end

    selected, covered_mask = [], bytearray(max_end)
    for match in sorted(outermost, key=lambda match: (match.rule, match.start)):
        if 1 not in covered_mask[match.start : match.end]:
            covered_mask[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return selected
