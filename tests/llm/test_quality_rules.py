import re
from collections import Counter

from foldline.llm import queries
from foldline.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, load

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_each_rule_removes_matching_line(spark):
    # The low-quality lines are synthetic test data.
    bad_lines = {
        "Home | News | Sport": "navigation",
        "« Back to top »": "navigation",
        "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
        "cheap### pills$$$ here&&& now.": "symbols",
        "BUY!! IT!! NOW!!": "exclamations",
        "a caption that never comes to an end": "unpunctuated",
    }
    good_lines = [
        "",
        "It costs $5.",
        "This sentence is long enough, and it ends well. Note",
        prose(0, 400),
    ]
    (row,) = apply_quality_rules(
        corpus(spark, ["\n".join([*bad_lines, *good_lines])])
    ).collect()
    assert [tuple(line) for line in row.removed_lines] == list(
        enumerate(bad_lines.values())
    )
    assert row.kept and row.clean_text == "\n".join(good_lines)


def test_max_lost_share_is_inclusive(spark):
    text = prose(0, 60, per_line=60)
    docs_df = corpus(
        spark, [f"{text}\n{'x' * (len(text) + extra)}" for extra in (0, 1)]
    )
    result_df = apply_quality_rules(docs_df, QualityRules(max_lost_share=0.5))
    assert_rows_equal(
        result_df.select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, False, False)],
    )


def test_base_metrics_match_reference_implementation(spark):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts = [
        prose(0, 49),
        prose(0, 50),
        half_repeated,
        f"{half_repeated} 0 1 2",
        "a a a a",
        "a\n \na\n \na \n<#>",
    ]
    metrics_df = apply_quality_rules(corpus(spark, texts)).select(BASE_COLUMNS)
    assert_rows_equal(
        metrics_df, [expected_base_metrics(*row) for row in enumerate(texts)]
    )


def test_sample_documents_match_reference_metrics_and_labels(spark, medium_data):
    results = queries.quality_verdicts(spark, medium_data).collect()
    expected = [
        expected_base_metrics(row["doc_id"], row["text"])
        for row in load(medium_data, "documents")
    ]
    assert_rows_equal([row[: len(BASE_COLUMNS)] for row in results], expected)
    labels = {row["doc_id"]: row["quality"] == 1 for row in load(medium_data, "labels")}
    correct = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = apply_quality_rules(make_edge_case_corpus(spark))
    assert_rows_equal(
        result_df.select(BASE_COLUMNS),
        [expected_base_metrics(*row[:2]) for row in EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        result_df.filter("kept").select("doc_id", "_work0"),
        [(n, "extra") for n in (None, 4, 4, 4, -5)],
    )
    assert {
        row.clean_text
        for row in result_df.filter("text is null").select("clean_text").collect()
    } == {""}
    assert apply_quality_rules(corpus(spark, [])).collect() == []
