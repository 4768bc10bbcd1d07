"""Tests for license notice detection. The misspelled notices are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses
from tests.llm.corpora import documents, prose, with_conflicting_columns, words_of


def edit_distance(left: str, right: str) -> int:
    prev_row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Ünder the MIT\n  License.", [("mit", 0, "MIT\n  License")]),
        ("😀 the Apache Lisence, 2.0", [("apache", 2, "Apache Lisence")]),
        ("GeneralPublic Licence", [("gpl", 2, "GeneralPublic Licence")]),
        ("mit license mit license", [("mit", 0, "mit license")] * 2),
        ("CC BY-NC 4.0", [("cc-by-nc", 0, "CC BY-NC")]),
        (
            "Lesser General Public License",
            [
                ("lgpl", 0, "Lesser General Public License"),
                ("gpl", 0, "General Public License"),
            ],
        ),
        ("submit licenses mit Lizenz", []),
        ("genral publik licence", []),
    ],
)
def test_reports_notice_with_edit_distance_and_span(text, wanted):
    (notices,) = NoticeFinder(NOTICES).scan([text]).field("notices").to_pylist()
    assert [
        (n["label"], n["edits"], text[n["start"] : n["end"]]) for n in notices
    ] == wanted


@settings(max_examples=400)
@given(st.text("ab ", max_size=24), st.integers(0, 3))
def test_seed_filter_misses_no_match_within_max_edits(text, max_edits):
    phrase, words = "abba bab", words_of(text)
    matching_spans = {
        (start, stop): edits
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
        if (edits := edit_distance(phrase, " ".join(words[start:stop]))) <= max_edits
    }
    (actual,) = (
        NoticeFinder([Notice("x", phrase, max_edits)]).scan([text]).field(1).to_pylist()
    )
    actual = {
        (n["first_word"], n["first_word"] + n["n_words"]): n["edits"] for n in actual
    }
    assert actual.items() <= matching_spans.items()
    for (start, stop), edits in matching_spans.items():
        assert any(
            lo < stop and start < hi and dist <= edits
            for (lo, hi), dist in actual.items()
        )
        assert edits or (start, stop) in actual


def test_scans_edge_case_rows_fully_and_independently(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "ends in MIT"),
        (4, "License begins"),
        (4, "License begins"),
    ]
    rows.append((None, f"{prose(1, 200_000)} MIT License"))
    single_batch_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    scanned = scan_licenses(with_conflicting_columns(single_batch_df))
    actual = [
        (r.n_words, [n.first_word for n in r.notices], r.score)
        for r in scanned.collect()
    ]
    expected = [(200_002, [200_000]), (0, []), (0, []), (3, []), (2, []), (2, [])]
    assert actual == [(*row, "mine") for row in expected]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_notice_phrase_must_be_longer_than_max_edits():
    with pytest.raises(ValueError, match="more characters than edits"):
        Notice("x", "ab", 2)
