import random
import re
from collections import Counter, defaultdict

import pytest
from foldline.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    corpus,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, load


def byline(n: int) -> str:
    return f"Posted by {VOCABULARY[n % 1000]} on {n}.1.2020 in the section {VOCABULARY[-n % 997]} of this site"


def brute_force_template_lines(texts: list[str]) -> list[tuple[int, int, int]]:
    """Return (text index, line number, max distinct texts per template) for lines matching a recurring template."""
    leaves = defaultdict(list)
    max_text_counts = defaultdict(int)
    for n, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if tokens := [
                "<*>" if re.search("[0-9@]|://", word) else word
                for word in split_words(line)
            ]:
                leaves[(len(tokens), *tokens[:2])].append((n, line_no, tokens[2:]))
    for (n_tokens, *_), lines in leaves.items():
        for *_, seed_tokens in lines:
            members = [
                line[:2]
                for line in lines
                if 2 * sum(a == b for a, b in zip(seed_tokens, line[2]))
                >= len(seed_tokens)
            ]
            n_texts = len({texts[n] for n, _ in members})
            if n_texts >= (2 if n_tokens > 50 else 5):
                max_text_counts.update(
                    {
                        member: max(max_text_counts[member], n_texts)
                        for member in members
                    }
                )
    return [(*member, n_texts) for member, n_texts in max_text_counts.items()]


def get_dropped_lines(spark, texts: list[str], **settings):
    cleaned_df = drop_recurring_lines(corpus(spark, texts), TemplateTree(**settings))
    return cleaned_df.selectExpr("doc_id", "inline(dropped_lines)")


def test_variable_fields_become_wildcards(spark):
    texts = [f"{prose(n)}\n\n{byline(n)}\n{prose(-n)}" for n in range(1, 9)]
    other_leaf_line = byline(1).replace("Posted", "Sent")
    dissimilar_line = "Posted by " + prose(50, 10)
    cleaned_rows = (
        drop_recurring_lines(corpus(spark, [*texts, other_leaf_line, dissimilar_line]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in cleaned_rows[:8]] == [
        f"{prose(n)}\n\n{prose(-n)}" for n in range(1, 9)
    ]
    template = "Posted by <*> on <*> in the section <*> of this site"
    assert {tuple(line) for row in cleaned_rows for line in row.dropped_lines} == {
        (5, template, 8)
    }
    assert [row.clean_text for row in cleaned_rows[8:]] == [
        other_leaf_line,
        dissimilar_line,
    ]


def test_recurrence_counts_only_distinct_texts(spark):
    at_threshold = [
        f"Follow us  today\n{prose(0)}",
        f"{prose(1)}\n Follow us today\r",
        f"Follow us today\n{prose(2)}",
    ]
    below_threshold = [f"Nearly common\nNearly common\n{prose(n)}" for n in (3, 4)]
    cleaned_df = drop_recurring_lines(
        corpus(spark, at_threshold + below_threshold + [prose(5)] * 9),
        TemplateTree(min_texts=3),
    )
    assert_rows_equal(
        cleaned_df.select("clean_text"),
        [
            (text,)
            for text in [*map(prose, range(3)), *below_threshold, *[prose(5)] * 9]
        ],
    )


def test_keep_first_preserves_shared_passage_in_first_text(spark):
    passage = prose(99, 70, per_line=70)
    texts = [f"{prose(n)}\n{passage}" for n in range(6)]
    cleaned_df = drop_recurring_lines(corpus(spark, texts), keep_first=True)
    assert_rows_equal(
        cleaned_df.select("doc_id", "clean_text"),
        [(0, texts[0]), *((n, prose(n)) for n in range(1, 6))],
    )


def test_handles_skewed_leaf(spark, like_a_large_table):
    # These lines fall in the same leaf as the bylines but do not match their template.
    unrelated_lines = ["Posted by " + prose(n, 10) for n in range(1500)]
    texts = [f"{byline(n)}\n{line}" for n, line in enumerate(unrelated_lines)]
    cleaned_df = drop_recurring_lines(corpus(spark, texts).repartition(5))
    assert_rows_equal(
        cleaned_df.select("doc_id", "clean_text"), list(enumerate(unrelated_lines))
    )


@pytest.mark.parametrize("size", [6, 700], ids=["one block", "several blocks"])
def test_detects_both_templates_sharing_a_constant_token(spark, size):
    names = [first + last for first in VOCABULARY[:2] for last in VOCABULARY[:size]]
    texts = [
        f"Posted by user {name} {'via' if n % 2 else 'in'} {name.upper()}"
        for n, name in enumerate(names)
    ]
    dropped = get_dropped_lines(spark, texts).collect()
    assert_rows_equal(
        [(line.doc_id, line.line_no, line.n_texts) for line in dropped],
        brute_force_template_lines(texts),
    )
    expected = {"Posted by user <*> in <*>": size, "Posted by user <*> via <*>": size}
    assert Counter(line.template for line in dropped) == expected


@pytest.mark.parametrize(
    "settings", [{}, {"block_lines": 3}], ids=["one block", "tiny blocks"]
)
def test_overlapping_templates_match_brute_force(spark, settings):
    rng = random.Random(0)
    lines = [
        f"Seen {VOCABULARY[n % 2]} " + " ".join(rng.choices(VOCABULARY[:6], k=6))
        for n in range(120)
    ]
    texts = ["\n".join(rng.choices(lines, k=3)) for _ in range(40)]
    texts += texts[:5]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        dropped = get_dropped_lines(spark, texts, **settings).drop("template").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_rows_equal(dropped, brute_force_template_lines(texts))
    assert 0 < len(dropped) < 3 * len(texts)


@pytest.mark.parametrize(
    "settings", [{}, {"block_lines": 1}], ids=["one block", "tiny blocks"]
)
def test_drops_long_line_shared_by_two_distinct_texts(spark, settings):
    long_line = prose(1, 51, per_line=51)
    short_line = prose(2, 50, per_line=50)
    duplicate_line = prose(3, 80, per_line=80)
    texts = [
        f"{long_line}\n{short_line}",
        f"{short_line}\n{long_line}",
        *[f"{duplicate_line}\n{duplicate_line}"] * 2,
    ]
    assert_rows_equal(
        get_dropped_lines(spark, texts, **settings),
        [(0, 0, long_line, 2), (1, 1, long_line, 2)],
    )


@pytest.mark.parametrize(
    "settings", [{}, {"block_lines": 2}], ids=["one block", "tiny blocks"]
)
def test_template_allows_up_to_half_of_tokens_to_vary(spark, settings):
    def make_notice(field: str, n_fields: int) -> str:
        return " ".join(
            ["Dear", "reader", *[field] * n_fields, *VOCABULARY[n_fields:40]]
        )

    texts = [
        *(make_notice(name, 20) for name in VOCABULARY[-5:]),
        make_notice("stranger", 21),
    ]
    assert_rows_equal(
        get_dropped_lines(spark, texts, **settings),
        [(n, 0, make_notice("<*>", 20), 5) for n in range(5)],
    )


def test_sample_documents_match_brute_force(spark, medium_data):
    texts = [row["text"] for row in load(medium_data, "documents")]
    assert_rows_equal(
        get_dropped_lines(spark, texts).drop("template"),
        brute_force_template_lines(texts),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    cleaned_df = drop_recurring_lines(make_edge_case_corpus(spark)).select(
        "doc_id", "clean_text", "dropped_lines", "doc"
    )
    assert_rows_equal(
        cleaned_df, [(row[0], row[1] or "", [], "extra") for row in EDGE_CASE_ROWS]
    )
    assert drop_recurring_lines(corpus(spark, [])).collect() == []
