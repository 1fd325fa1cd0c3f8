import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldline.llm import queries, shingles
from foldline.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from foldline.llm.shingles import Shingles, banded_lcs_length, hash_normalized_words
from tests.llm.texts import (
    corpus,
    apply_random_edits,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, load


def lcs_length(left, right) -> int:
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return int(row[-1])


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    def hash_shingles(text: str) -> list[int]:
        words = [
            word.lower().strip(string.punctuation) or word for word in split_words(text)
        ]
        return [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]

    sequences = list(map(hash_shingles, texts))
    inverted_index = defaultdict(set)
    cluster_ids = np.arange(len(texts))
    shingle_counts = list(map(Counter, sequences))
    for n, counts in enumerate(shingle_counts):
        for shingle in counts:
            inverted_index[shingle].add(n)
    for a, b in {
        pair
        for group in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(group), 2)
    }:
        min_overlap = (len(sequences[a]) + len(sequences[b])) * 4 / 9
        if (
            shingle_counts[a] & shingle_counts[b]
        ).total() >= min_overlap and lcs_length(
            sequences[a], sequences[b]
        ) >= min_overlap:
            cluster_ids[np.isin(cluster_ids, cluster_ids[[a, b]])] = cluster_ids[
                [a, b]
            ].min()
    return [
        (n, cluster_id, int((cluster_ids == cluster_id).sum()), n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids.tolist())
    ]


@pytest.mark.parametrize("strip_rows", [1, 7, 256])
def test_banded_lcs_is_exact_when_alignment_fits_band(monkeypatch, strip_rows):
    monkeypatch.setattr(shingles, "_STRIP_ROWS", strip_rows)
    rng = np.random.default_rng(0)
    for _ in range(150):
        shorter, longer = sorted(
            (rng.integers(0, 3, rng.integers(1, 60)) for _ in range(2)), key=len
        )
        expected = lcs_length(shorter, longer)
        assert (
            banded_lcs_length(shorter, longer, len(shorter) - expected)
            == expected
            >= banded_lcs_length(shorter, longer, 0)
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    lines = prose(0, 400, per_line=100).split("\n")
    texts = [
        " ".join(lines),
        " ".join(lines).upper(),
        " ".join(lines[::-1]),
        " ".join(lines * 4),
        prose(1, 400),
    ]
    sketches = Shingles.of(*hash_normalized_words(pa.array(texts)), 5).sketches(
        400, 4, seed=0
    )
    same, reordered, repeated, unrelated = (sketches[1:] == sketches[0]).mean(axis=1)
    assert same == 1 and reordered < 0.1 and repeated < 0.1 and unrelated == 0


def make_near_duplicate_texts() -> list[str]:
    rng, texts = random.Random(0), []
    for group_id in range(6):
        variants = [prose(group_id, 200)]
        for _ in range(60 if group_id == 0 else 8):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(7), rng.random())
            )
        texts += variants
    passage = prose(50, 80)
    texts += [f"{passage} {prose(100 + n, 4 + 2 * n)}" for n in range(40)]
    texts += [
        "\n".join(prose(1, 200).split("\n")[::-1]),
        "la " * 100,
        "la " * 90,
        "la " * 60,
        "so short",
        "So short!",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_texts", [1024, 4])
def test_clusters_match_brute_force_for_any_block_size(spark, block_texts):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        corpus(spark, texts).repartition(3), OrderMinHash(block_texts=block_texts)
    )
    assert_rows_equal(clusters_df, brute_force_clusters(texts))


def test_similarity_threshold_is_inclusive(spark):
    words = split_words(prose(0, 104))
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert_rows_equal(
        cluster_near_duplicates(corpus(spark, texts)).select("doc_id", "class_id"),
        [(0, 0), (1, 0), (2, 2)],
    )


def test_sample_documents_match_brute_force(spark, medium_data):
    texts = [
        row["text"]
        for row in sorted(load(medium_data, "documents"), key=lambda row: row["doc_id"])
    ]
    assert_rows_equal(
        queries.duplicate_classes(spark, medium_data), brute_force_clusters(texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    blank_cluster = [
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (None, 1, 4, False),
    ]
    singletons = [(n, n, 1, True) for n in (None, 4, -5, 2**63 - 1, 6)]
    assert_rows_equal(
        cluster_near_duplicates(make_edge_case_corpus(spark)),
        [*blank_cluster, (4, 4, 2, True), (4, 4, 2, False), *singletons],
    )
    deduplicated_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert deduplicated_df.columns == make_edge_case_corpus(spark).columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (4,), *(row[:1] for row in singletons)]
    )
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
