import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldline.llm import queries
from foldline.llm.token_matrices import (
    MatrixLayout,
    best_fit_decreasing,
    load_matrix,
    unpack_pieces,
    write_token_matrices,
)
from foldline.llm.tokens import Encoder
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    prose,
    token_ids,
)
from tests.support import assert_rows_equal, load


def expected_chunks(
    doc_id: int | None, text: str | None, window: int = 1024
) -> list[tuple]:
    ids = np.array(token_ids(text), "<u2")
    return [
        (doc_id, start, ids[start : start + window].tobytes())
        for start in range(0, len(ids), window)
    ]


@pytest.mark.parametrize("window", [1, 8, 100])
def test_best_fit_decreasing_matches_linear_scan(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 400)
    positions = best_fit_decreasing(lengths, window)
    free_space = {}
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        row, offset = divmod(positions[chunk_idx], window)
        best_fit = min(
            (space for space in free_space.values() if space >= lengths[chunk_idx]),
            default=window,
        )
        assert free_space.get(row, window) == window - offset == best_fit
        free_space[row] = best_fit - lengths[chunk_idx]


@pytest.mark.parametrize("pad_id", [7, 70_000])
def test_documents_round_trip_through_stored_matrices(spark, tmp_path, pad_id):
    texts = [prose(n, 3 * n) for n in range(40)]
    layout = MatrixLayout(window=50, rows=3, pad_id=pad_id)
    write_token_matrices(
        corpus(spark, texts).repartition(2),
        f"{tmp_path}/ids",
        Encoder.from_file(),
        layout,
    )
    chunks = {}
    for record in pq.read_table(tmp_path / "ids").to_pylist():
        matrix = load_matrix(record)
        ids, boundaries = (
            matrix["input_ids"].ravel().copy(),
            matrix["cu_seqlens"].tolist(),
        )
        assert matrix["position_ids"].ravel().tolist() == [
            n for size in np.diff(boundaries) for n in range(size)
        ]
        assert set(range(0, len(ids) + 1, 50)) <= set(boundaries)
        for segment in record["segments"]:
            span = slice(segment["position"], segment["position"] + segment["length"])
            assert boundaries[boundaries.index(span.start) + 1] == span.stop
            chunks[segment["doc_id"], segment["start"]], ids[span] = (
                ids[span].tolist(),
                pad_id,
            )
        assert set(ids.tolist()) == {pad_id}
    assert [token_id for key in sorted(chunks) for token_id in chunks[key]] == sum(
        map(token_ids, texts), []
    )


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_token_matrices(corpus(spark, ["a"]), str(tmp_path), Encoder.from_file())


def test_sample_documents_are_packed_losslessly_with_little_padding(spark, medium_data):
    chunks = queries.token_matrix_index(spark, medium_data).collect()
    docs = load(medium_data, "documents")
    expected = [
        chunk for row in docs for chunk in expected_chunks(row["doc_id"], row["text"])
    ]
    checksums = [(doc_id, start, zlib.crc32(ids)) for doc_id, start, ids in expected]
    assert_rows_equal(
        [(chunk.doc_id, chunk.start, chunk.stored_crc32) for chunk in chunks], checksums
    )
    assert sum(chunk.length for chunk in chunks) > 0.97 * 1024 * len(
        {(chunk.matrix_id, chunk.row) for chunk in chunks}
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    encoder = Encoder.from_file()
    small_pool_layout = MatrixLayout(pool_tokens=1)
    chunks_df = unpack_pieces(
        write_token_matrices(
            make_edge_case_corpus(spark), f"{tmp_path}/odd", encoder, small_pool_layout
        )
    )
    expected = [chunk for row in EDGE_CASE_ROWS for chunk in expected_chunks(*row[:2])]
    assert_rows_equal(chunks_df.select("doc_id", "start", "ids"), expected)
    assert (
        write_token_matrices(corpus(spark, []), f"{tmp_path}/empty", encoder).collect()
        == []
    )
