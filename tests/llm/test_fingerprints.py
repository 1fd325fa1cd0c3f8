import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foldline.llm import fingerprints
from foldline.llm.fingerprints import (
    IMatch,
    build_lexicon,
    fingerprint_texts,
    estimate_similarity,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_rows_equal

IMATCH_CONFIG = IMatch(min_idf=math.log(2), max_idf=math.log(50))
TEXTS = [f"the {prose(n, 60)} typo{n}" for n in range(100)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus(spark, TEXTS), IMATCH_CONFIG)


def collect_fingerprints(spark, texts: list, lexicon) -> list[str]:
    return [
        row.fingerprint
        for row in sorted(
            fingerprint_texts(corpus(spark, texts), lexicon, IMATCH_CONFIG).collect()
        )
    ]


def test_hashes_match_iff_lexicon_subsets_match(spark, lexicon):
    terms_by_doc = [set(re.findall(r"\w+", text.lower())) for text in TEXTS]
    lexicon_terms = sorted(
        term
        for term, n in Counter(term for terms in terms_by_doc for term in terms).items()
        if 2 <= n <= 50
    )
    term_hashes = dict(
        corpus(spark, lexicon_terms).select("text", F.xxhash64("text")).collect()
    )
    assert_rows_equal(
        lexicon.select("term"), [(term_hash,) for term_hash in term_hashes.values()]
    )
    digests = defaultdict(set)
    for terms, fingerprint in zip(
        terms_by_doc, collect_fingerprints(spark, TEXTS, lexicon)
    ):
        for mask, digest in zip(
            IMATCH_CONFIG.masks(), fingerprint.split("-")[1:], strict=True
        ):
            digests[
                frozenset(
                    term
                    for term in terms & set(term_hashes)
                    if not term_hashes[term] & mask
                )
            ].add(digest)
    assert digests[frozenset()] == {""}
    assert (
        len(set.union(*digests.values()))
        == sum(map(len, digests.values()))
        == len(digests)
    )


def test_fingerprint_ignores_order_case_and_terms_outside_idf_range(spark, lexicon):
    words = TEXTS[0].upper().split()
    random.Random(0).shuffle(words)
    original, perturbed = collect_fingerprints(
        spark, [TEXTS[0], " the ".join([*words, *words, "unheardof"])], lexicon
    )
    assert original == perturbed


def test_similarity_tracks_term_overlap(spark, lexicon):
    def compute_mean_similarity(texts: list[str]) -> float:
        left_df, right_df = (
            fingerprint_texts(corpus(spark, side), lexicon, IMATCH_CONFIG)
            for side in (TEXTS, texts)
        )
        pairs_df = left_df.join(right_df.toDF("doc_id", "other"), "doc_id")
        return pairs_df.agg(
            F.avg(
                estimate_similarity(F.col("fingerprint"), F.col("other"), IMATCH_CONFIG)
            )
        ).first()[0]

    assert compute_mean_similarity(TEXTS) == 1
    assert (
        0.8
        < compute_mean_similarity(
            [apply_random_edits(text, 2, n) for n, text in enumerate(TEXTS)]
        )
        < 1
    )
    assert (
        0.2
        < compute_mean_similarity(
            [f"{prose(n, 30)} {prose(500 + n, 30)}" for n in range(100)]
        )
        < 0.45
    )
    assert compute_mean_similarity(TEXTS[::-1]) < 0.08


def test_fingerprints_match_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon, monkeypatch, like_a_large_table
):
    expected = collect_fingerprints(spark, [*TEXTS, None], lexicon)
    monkeypatch.setattr(fingerprints, "_BROADCAST_TERMS", 0)
    assert collect_fingerprints(spark, [*TEXTS, None], lexicon) == expected


def test_query_plan_has_no_python_udfs(spark, lexicon, capsys):
    fingerprint_texts(
        spark.range(3).selectExpr("id as doc_id", "string(id) as text"), lexicon
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_rows_and_empty_input(spark, lexicon):
    rows = fingerprint_texts(
        make_edge_case_corpus(spark),
        lexicon,
        IMATCH_CONFIG,
        keys=("doc_id", "text", "term"),
    ).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*row[:2], "extra") for row in EDGE_CASE_ROWS]
    )
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert build_lexicon(make_edge_case_corpus(spark), IMATCH_CONFIG).count() > 0
    empty_df = corpus(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).collect() == []
