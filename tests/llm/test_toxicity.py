"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import math
import random

import pytest

from foldline.llm import queries
from foldline.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from foldline.llm.toxicity import (
    Lexicon,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.texts import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, prose
from tests.support import assert_rows_equal, make_df, load, write_rows


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "ídíöt",
        "id\u200biot",
        "(idiot)",
        "idiot!!",
        "idiot$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"you {disguise}, 1337") == ["you", "idiot", "1337"]


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("what a 1oser", ["loser*"]),
        ("w0rth!e55", ["worthless"]),
        ("1mbec11e", ["imbecile*"]),
        ("k111 y0urse1f", ["kill yourself"]),
        ("the 1oser bracket", []),
        ("ioser ldlot 111", []),
    ],
)
def test_ambiguous_characters_match_i_or_l_but_letters_are_not_swapped(text, matches):
    assert Lexicon().measure(text)["matches"] == matches


def test_entries_differing_only_in_i_and_l_remain_distinct():
    lexicon = Lexicon({"fail": 1.0, "fall": 2.0, "ill": 4.0}, ())
    matches = [
        lexicon.measure(text)["matches"] for text in ("fail", "fall", "fa1l", "111")
    ]
    assert matches == [["fail"], ["fall"], ["fall"], []]


def test_matches_whole_words_stems_and_phrases_but_skips_exceptions():
    lexicon = Lexicon(
        {"ass": 1.0, "jerk*": 2.0, "jerks": 0.5, "shut up": 4.0}, ("jerk chicken",)
    )
    assert (
        lexicon.measure("A classic assortment: jerk chicken, shut upstairs.")["matches"]
        == []
    )
    result = lexicon.measure("Shut\nup, jerks, @$$ jerk-chicken")
    assert result == {
        "density": 7 / math.sqrt(206),
        "matches": ["shut up", "jerk*", "ass"],
    }


def test_density_matches_brute_force_search():
    rng = random.Random(0)
    lexicon = Lexicon({"a": 1.0, "ab*": 2.0, "a b": 4.0}, ("b a",))
    for _ in range(200):
        words = rng.choices(["a", "b", "ab", "abb", "ba"], k=rng.randrange(12))
        total = 0
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            total += 2 * word.startswith("ab") + (word == "a" and prev_word != "b") * (
                4 if next_word == "b" else 1
            )
        assert lexicon.measure(" ".join(words))["density"] == total / math.sqrt(
            len(words) + 200
        )


def test_scores_are_normalized_by_length(spark):
    toxic_text = "You stupid m0ron, what an idiot."
    scored = (
        score_toxicity(
            corpus(spark, [toxic_text, f"{prose(0, 20_000)} {toxic_text}", prose(0)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 0, 0]
    assert 1 > scored[0].score > scored[1].score > scored[2].score == 0
    boundary_lexicon = Lexicon(threshold=Lexicon().measure(toxic_text)["density"])
    assert_rows_equal(
        score_toxicity(corpus(spark, [toxic_text]), boundary_lexicon).select(
            "score", "predicted"
        ),
        [(0.5, 1)],
    )


def test_new_stems_are_learned_from_labels(spark):
    examples = [
        (prose(n) + f" grumbl{chr(97 + n % 23)} grumblx" * (n % 5 == 0), n % 5 == 0)
        for n in range(150)
    ]
    lexicon = learn_lexicon(
        make_df(
            spark, "text string, label boolean", [*examples, (None, True), ("a", None)]
        )
    )
    unseen_df = corpus(spark, [f"{prose(900)} grumblers and grumb1ing", prose(901)])
    assert_rows_equal(
        score_toxicity(unseen_df, lexicon).select("doc_id", "predicted"),
        [(0, 1), (1, 0)],
    )
    for single_class_rows in ([], examples[:1], examples[1:3]):
        assert (
            learn_lexicon(
                make_df(spark, "text string, label boolean", single_class_rows)
            )
            == Lexicon()
        )


def test_learns_from_few_false_negatives_among_many_true_positives(spark):
    detected = [(f"{prose(n, 20)} stupid idiot moron", True) for n in range(100)]
    missed = [(f"{prose(n, 20)} grumblx", True) for n in range(100, 103)]
    clean = [(prose(n), False) for n in range(200, 300)]
    outlier = (f"{prose(400, 20)} oddity", True)
    lexicon = learn_lexicon(
        make_df(
            spark, "text string, label boolean", [*detected, *missed, *clean, outlier]
        )
    )
    assert lexicon.weights["grumblx"] > 0.9 and "oddity" not in lexicon.weights


def test_downweights_words_that_also_appear_in_clean_texts(spark):
    toxic = [(f"{prose(n, 20)} grumblx plonk", True) for n in range(60)]
    clean = [(prose(n, 20) + " plonk" * (n < 120), False) for n in range(100, 700)]
    weights = learn_lexicon(
        make_df(spark, "text string, label boolean", toxic + clean)
    ).weights
    assert (weights["grumblx"], weights["plonk"]) == pytest.approx((1, (61 / 81) ** 2))


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_data).collect()
    }
    labels = load(medium_data, "labels")
    correct = [
        rows[label["doc_id"]].predicted == label["toxic"]
        for label in labels
        if rows[label["doc_id"]].held_out
    ]
    assert sum(correct) > 0.93 * len(correct)
    flipped = [
        label | {"toxic": label["toxic"] ^ rows[label["doc_id"]].held_out}
        for label in labels
    ]
    write_rows(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [*flipped, {"doc_id": None, "toxic": 1}, {"doc_id": 3}],
    )
    write_rows(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, load(medium_data, "documents")
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)), list(rows.values())
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    scored_df = score_toxicity(make_edge_case_corpus(spark)).select(
        "doc_id", "predicted", "matches", "kept", "score"
    )
    assert_rows_equal(
        scored_df, [(row[0], 0, [], "extra", 0.0) for row in EDGE_CASE_ROWS]
    )
    assert score_toxicity(corpus(spark, []), Lexicon({}, ())).collect() == []
