import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import queries
from eventpulse.llm.license_rules import RULES
from eventpulse.llm.licenses import Match, scan_licenses, suppress_overlaps
from eventpulse.llm.words import plain_words
from tests.duck import to_sorted_rows
from tests.llm.texts import (
    ascii_lower,
    make_dataframe,
    read_texts_by_id,
    with_conflicting_columns,
)

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The license notices are synthetic.
EXPECTED_LICENSES = {
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public\n * License as published by the Free Software Foundation;"
    " either version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "Dual: GPLv3 or the BSD 3-Clause terms": ["gpl-3.0", "bsd-3-clause"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "© 2020 Beispiel. Alle Rechte vorbehalten.": ["proprietary"],
    "This is not licensed under the MIT License.": [],
    "She let her driving license lapse, and admits it.": [],
}


def test_reports_every_base_phrase_occurrence(spark, folder):
    texts = read_texts_by_id(folder)
    rows = to_sorted_rows(queries.license_scan(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *base_values, labels, score in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[doc_id])
        )
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = [min(matches, default=None), max(matches, default=None)]
        assert base_values == [
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(labels.split(",")) and 0 <= score <= 1


def test_selects_most_specific_rule_and_preserves_base_labels(spark):
    scanned_df = scan_licenses(make_dataframe(spark, enumerate(EXPECTED_LICENSES)))
    assert (
        dict(to_sorted_rows(scanned_df.select("text", "detections.label")))
        == EXPECTED_LICENSES
    )
    negated_df = scanned_df.filter("text LIKE '%not licensed%'").select(
        "labels", "score"
    )
    assert to_sorted_rows(negated_df) == [(["mit"], 0.0)]


def test_overlap_suppression_applies_containment_before_priority():
    inner = Match(1, 3, 0)
    outer = Match(0, 4, 5)
    overlapping = Match(3, 6, 7)
    disjoint = Match(6, 7, 9)
    assert suppress_overlaps(
        [inner, outer, outer._replace(rule=6), overlapping, disjoint]
    ) == [outer, disjoint]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_passes_keyword_prefilter(rule, data):
    phrase = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert b" ".join(plain_words(phrase.encode())).decode() == phrase
    assert set(phrase.split()) & set(rule.keywords.split())


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    docs = [(None, None), (1, ""), (1, ""), (2, "word " * 500_000 + "MIT license")]
    scanned_df = scan_licenses(with_conflicting_columns(make_dataframe(spark, docs)))
    assert to_sorted_rows(
        scanned_df.select("doc_id", "n_words", "mentions.start", "labels", "row")
    ) == [
        (None, 0, [], [], "extra"),
        *[(1, 0, [], [], "extra")] * 2,
        (2, 500_002, [500_000], ["mit"], "extra"),
    ]
