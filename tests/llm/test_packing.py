import zlib
from collections import defaultdict

import numpy as np
import pytest

from foldline.llm import queries
from foldline.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from foldline.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_packing,
    solve_repeats,
)
from foldline.llm.tokens import Encoder
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    prose,
    token_ids,
)
from tests.support import assert_rows_equal, make_df, load


def get_sequence_lengths(pieces: list, window: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit the window."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= window
    return list(sizes.values())


def test_finds_all_exact_fit_combinations():
    combinations = find_exact_fit_combinations(
        6, np.array([0, 1, 1, 1, 0, 1, 1], bool)
    ).tolist()
    assert sorted(combinations) == [
        [0, 0, 6],
        [0, 1, 5],
        [0, 3, 3],
        [1, 2, 3],
        [2, 2, 2],
    ]


def test_repeats_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 64))
    combinations = find_exact_fit_combinations(64, histogram > 0)
    packing_matrix = (combinations[:, :, None] == np.arange(1, 65)).sum(axis=1)
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() == 0
        and neg_gradient.max() < 0.5
        and abs(neg_gradient[repeats > 0]).max() < 0.5
    )


def test_least_squares_finds_packing_missed_by_longest_first():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_packing(histogram) == [(((3, 2), (4, 1)), 1000)]


@pytest.mark.parametrize("scale", [1, 30, 10**10])
def test_plans_use_every_piece_exactly_once(scale):
    rng = np.random.default_rng(scale)
    for length_mask in (
        np.ones(129),
        np.arange(129) < 9,
        np.arange(129) > 70,
        np.arange(129) == 50,
    ):
        histogram = np.append(
            0, (rng.integers(0, 3 * scale, 129) * length_mask)[1:]
        ).astype(np.int64)
        packed_counts = np.zeros_like(histogram)
        for runs, n_sequences in plan_packing(histogram):
            assert (
                n_sequences > 0 and sum(length * count for length, count in runs) <= 128
            )
            for length, count in runs:
                packed_counts[length] += count * n_sequences
        assert packed_counts.tolist() == histogram.tolist()


def test_sample_documents_are_fully_packed_with_little_padding(spark, medium_data):
    expected = []
    for row in load(medium_data, "documents"):
        ids = np.array(token_ids(row["text"]), "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append(
                (row["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            )
    pieces = queries.packed_sequences(spark, medium_data).collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert np.mean(get_sequence_lengths(pieces, 1024)) > 0.99 * 1024


def test_sequences_contain_their_pieces_regardless_of_partitioning(spark):
    texts = [prose(n, n % 40) for n in range(200)]
    packed_df, repartitioned_df = (
        pack_pieces(
            tokenize_into_pieces(
                corpus(spark, texts).repartition(n), Encoder.from_file(), 48
            ),
            48,
        )
        for n in (1, 3)
    )
    assert_rows_equal(packed_df, repartitioned_df)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=9).collect()
    }
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4").tolist()
        assert (
            ids[piece.offset :][: piece.length]
            == token_ids(texts[piece.doc_id])[piece.start :][:48]
        )
        assert len(ids) == 48 and set(
            ids[sum(sequences[piece.sequence_id].lengths) :]
        ) <= {9}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 8"):
        pack_pieces(make_df(spark, "length int", [(3,), (length,)]), 8)


def test_packing_accepts_arbitrary_extra_columns(spark):
    pieces_df = spark.range(6).selectExpr(
        "4 length", "id key", "1 key", "id rank", "'old' as offset", "map(1, id) piece"
    )
    packed_rows = pack_pieces(pieces_df, 8).collect()
    assert get_sequence_lengths(packed_rows, 8) == [8] * 3 and all(
        row.piece == {1: row.rank} for row in packed_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    pieces = pack_pieces(
        tokenize_into_pieces(make_edge_case_corpus(spark), Encoder.from_file())
    ).collect()
    sizes = [(row[0], len(token_ids(row[1]))) for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        [(piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0],
        sizes,
    )
    assert sum(get_sequence_lengths(pieces, 1024)) == sum(size for _, size in sizes)
    assert (
        pack_pieces(
            tokenize_into_pieces(corpus(spark, []), Encoder.from_file())
        ).collect()
        == []
    )
