"""Tests for secret scanning. All credentials are fake, randomly chosen strings."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from foldline.llm.secret_scan import (
    FeatureExtractor,
    SecretFilter,
    get_most_common_words,
    build_vocabulary,
    find_candidates,
    scan_secrets,
)
from tests.llm.texts import VOCABULARY, corpus, make_edge_case_corpus, prose
from tests.support import assert_rows_equal, make_df

FAKE_SECRET = "9fK2mQ7xLp4ZtB8vWc1Hn6Yd"


def make_reviewed_findings(spark, seeds: range):
    """Build labelled findings whose label depends in turn on the value, its context or the file path."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        random_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        digest = rng.randbytes(16).hex()
        word_token = "_".join(rng.choices(VOCABULARY[:2], k=4))
        line, path, is_secret = [
            (f'token = "{random_token}"', "src/app.py", True),
            (f"password={digest}", "deploy/.env", True),
            (f"commit {digest}", "src/app.py", False),
            (f'token = "{word_token}"', "src/app.py", False),
            (f'token = "{random_token}"', "tests/app.py", False),
        ][seed % 5]
        rows.append((f"{prose(seed, 8)} {line} {prose(-seed, 8)}", path, is_secret))
    files_df = make_df(spark, "text string, file string, is_secret boolean", rows)
    return find_candidates(files_df, F.col("file"), ["is_secret"])


@pytest.fixture(scope="module")
def secret_filter(spark):
    return SecretFilter.fit(
        make_reviewed_findings(spark, range(500)), VOCABULARY[:2], max_findings=400
    )


def test_candidate_offsets_are_in_code_points(spark):
    texts = [
        f"😀é {FAKE_SECRET}. pwd: hunter2!x",
        "incomprehensibilities, well-known-long-words",
        f"my_long_api_secret={FAKE_SECRET}",
    ]
    candidates_df = find_candidates(corpus(spark, texts)).select(
        "doc_id", "start", "value"
    )
    assert_rows_equal(
        candidates_df, [(0, 3, FAKE_SECRET), (0, 34, "hunter2!x"), (2, 19, FAKE_SECRET)]
    )


def test_passwords_in_urls_are_candidates(spark):
    texts = [
        "postgres://app:t0p.s3c@db.test/shop",
        "redis://:wombat@cache.test",
        "https://a.test:8080/@me ssh://me@b",
    ]
    candidates_df = find_candidates(corpus(spark, texts)).select(
        "doc_id", "start", "value"
    )
    assert_rows_equal(candidates_df, [(0, 15, "t0p.s3c"), (1, 9, "wombat")])


def test_features_measure_length_entropy_transitions_and_coverage():
    length, entropy, *transitions, coverage = FeatureExtractor(["word", "ordo"]).of(
        "wordo1-A", "", "", ""
    )[:19]
    assert (length, entropy, coverage) == (8, 2.75, 5 / 8)
    assert sorted(frequency for frequency in transitions if frequency) == [
        1 / 8,
        1 / 8,
        1 / 8,
        4 / 8,
    ]


def test_most_common_words_are_ranked_by_document_frequency(spark):
    assert get_most_common_words(
        corpus(spark, ["beta beta beta zeta", "zeta of alpha", None]), 2
    ) == ["zeta", "alpha"]


def test_large_vocabulary_covers_rare_words_but_not_the_secret_itself(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(20_800)]
    rare = words[:400]
    unknown = words[400:800]
    common = " ".join(words[800:])
    rows = [
        (f"token: {parts[i]}{parts[i + 1]}", parts is unknown)
        for i in range(0, 400, 2)
        for parts in (rare, unknown)
    ]
    train_df, test_df = (
        find_candidates(
            make_df(spark, "text string, is_secret boolean", split_rows),
            keys=["is_secret"],
        )
        for split_rows in (rows[:300], rows[300:])
    )
    vocabulary = build_vocabulary(
        corpus(
            spark,
            [common, f"{common} {' '.join(rare)}", *(text for text, _ in rows * 2)],
        )
    )
    scored = SecretFilter.fit(train_df, vocabulary).judge(test_df).collect()
    assert [row.probability >= 0.5 for row in scored] == [
        row.is_secret for row in scored
    ] and len(scored) == 100


def test_classifies_held_out_findings(spark, secret_filter):
    scored = secret_filter.judge(
        make_reviewed_findings(spark, range(1000, 1200))
    ).collect()
    assert (
        len(scored) == 200
        and sum((row.probability >= 0.5) == row.is_secret for row in scored) >= 196
    )


def test_detects_secret_at_end_of_long_text_without_exposing_it(spark, secret_filter):
    text = f'{prose(0, 50_000)} token = "{FAKE_SECRET}"'
    findings_df = scan_secrets(
        corpus(spark, [text]).union(corpus(spark, [text])),
        secret_filter,
        F.lit("src/app.py"),
    )
    expected = (
        0,
        text.index(FAKE_SECRET),
        len(FAKE_SECRET),
        hashlib.sha256(FAKE_SECRET.encode()).hexdigest(),
        True,
    )
    assert_rows_equal(findings_df.drop("probability"), [expected] * 2)


def test_flags_all_candidates_when_training_data_is_missing_a_class(spark):
    for seeds in (range(0), range(2)):
        unfitted_filter = SecretFilter.fit(make_reviewed_findings(spark, seeds))
        assert_rows_equal(
            scan_secrets(
                corpus(spark, [f"commit {FAKE_SECRET}"]), unfitted_filter
            ).select("is_secret"),
            [(True,)],
        )


def test_handles_edge_case_rows_and_empty_input(spark, secret_filter):
    edge_case_df = make_edge_case_corpus(spark)
    assert scan_secrets(edge_case_df, secret_filter, F.col("source")).collect() == []
    with_secret_df = edge_case_df.filter("doc_id is null").withColumn(
        "text", F.concat("text", F.lit(f' token = "{FAKE_SECRET}"'))
    )
    assert_rows_equal(
        scan_secrets(with_secret_df, secret_filter).select("doc_id", "length"),
        [(None, len(FAKE_SECRET))],
    )
    assert scan_secrets(corpus(spark, []), secret_filter).collect() == []
