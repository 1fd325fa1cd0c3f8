"""Compare lines token by token within tiles, vectorized across many small tiles.

The Arrow tables here contain lines of equal length, sorted by ``tile``, with their token codes in ``tokens``.
Matching pairs are aggregated within the task as they are found, so they are never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.words import (
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)

TOKEN_CODE_DTYPE = np.dtype(np.uint32)
_CODES_PER_BATCH = 1 << 18


def apply_per_tile(
    lines: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, int], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``func(tiles, n_tokens)`` to batches of complete tiles. A tile is a group of lines with equal ``keys``."""

    def process_tiles(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        token_counts = (
            pc.binary_length(tiles["tokens"]).to_numpy() // TOKEN_CODE_DTYPE.itemsize
        )
        for start, stop in pairwise(
            [*np.flatnonzero(_is_run_start(token_counts)), len(tiles)]
        ):
            yield from func(tiles[start:stop], int(token_counts[start])).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_tile = None
        for batch in filter(len, batches):
            buffered_batches = (
                []
                if pending_tile is None
                else pending_tile.drop_columns("tile").to_batches()
            )
            rows = pa.Table.from_batches([*buffered_batches, batch]).combine_chunks()
            tile_ids = np.cumsum(_is_run_start(*(rows[key].to_numpy() for key in keys)))
            tiles = rows.append_column("tile", pa.array(tile_ids))
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            pending_tile = tiles[last_tile_start:]
            yield from process_tiles(tiles[:last_tile_start])
        if pending_tile is not None:
            yield from process_tiles(pending_tile)
        pa.default_memory_pool().release_unused()

    return (
        lines.repartition(*keys)
        .sortWithinPartitions(F.length("tokens"), *keys)
        .mapInArrow(process_partition, output_schema)
    )


def count_template_matches(
    templates: pa.Table, lines: pa.Table, max_mismatches: int
) -> pa.Table:
    """Return each template with its distinct matching text count (``n_texts``) and variable positions (``fields``)."""
    lines = lines.select(["tile", "text_hash", "tokens"]).sort_by(
        [("tile", "ascending"), ("text_hash", "ascending")]
    )
    text_hashes = lines["text_hash"].to_numpy()
    n_texts = np.zeros(len(templates), np.int64)
    is_variable = np.zeros(_token_code_matrix(templates).shape, bool)
    for template_idx, line_idx, mismatches in _find_similar_pairs(
        templates, lines, max_mismatches
    ):
        run_starts = np.flatnonzero(_is_run_start(template_idx))
        n_texts[template_idx[run_starts]] = np.add.reduceat(
            _is_run_start(template_idx, text_hashes[line_idx]),
            run_starts,
            dtype=np.int64,
        )
        is_variable[template_idx[run_starts]] = np.logical_or.reduceat(
            mismatches, run_starts
        )
    fields = to_list_array(
        np.nonzero(is_variable)[1].astype(np.int32),
        sizes_to_offsets(is_variable.sum(axis=1)),
    )
    with_counts = templates.select(["tile", "shape", "tokens"]).append_column(
        "n_texts", pa.array(n_texts)
    )
    return with_counts.append_column("fields", fields)


def match_most_common_template(
    lines: pa.Table, keys: list[str], templates: pa.Table, max_mismatches: int
) -> pa.Table:
    """Return each matched line's ``keys`` with ``n_texts``, ``template`` and ``fields`` of its most common template."""
    ranked = templates.sort_by(
        [("tile", "ascending"), ("n_texts", "descending"), ("shape", "descending")]
    )
    best_template_idx = np.full(len(lines), -1)
    for line_idx, template_idx, _ in _find_similar_pairs(lines, ranked, max_mismatches):
        is_first_match = _is_run_start(line_idx)
        best_template_idx[line_idx[is_first_match]] = template_idx[is_first_match]
    matched_lines = lines.select(keys).filter(best_template_idx >= 0)
    matched_templates = ranked.select(["n_texts", "shape", "fields"]).take(
        best_template_idx[best_template_idx >= 0]
    )
    return pa.table(
        [*matched_lines.columns, *matched_templates.columns],
        [*keys, "n_texts", "template", "fields"],
    )


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, max_mismatches: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and mismatch masks for same-tile pairs with a Hamming distance of at most ``max_mismatches``.

    Pairs are yielded in sorted batches. All pairs for a given row of ``left`` are in the same batch.
    """
    if not len(left) or not len(right):
        return
    left_codes = _token_code_matrix(left)
    right_codes = _token_code_matrix(right)
    left_tiles = left["tile"].to_numpy()
    right_tiles = right["tile"].to_numpy()
    right_starts = np.searchsorted(right_tiles, left_tiles)
    pair_counts = np.searchsorted(right_tiles, left_tiles, "right") - right_starts
    batch_ids = np.cumsum(pair_counts) * left_codes.shape[1] // _CODES_PER_BATCH
    for rows in np.split(np.arange(len(left)), np.flatnonzero(np.diff(batch_ids)) + 1):
        left_idx = np.repeat(rows, pair_counts[rows])
        right_idx = concat_ranges(right_starts[rows], pair_counts[rows])
        mismatches = left_codes.take(left_idx, axis=0) != right_codes.take(
            right_idx, axis=0
        )
        similar_idx = np.flatnonzero(
            mismatches.sum(axis=1, dtype=np.int32) <= max_mismatches
        )
        if len(similar_idx):
            yield left_idx[similar_idx], right_idx[similar_idx], mismatches.take(
                similar_idx, axis=0
            )


def _token_code_matrix(lines: pa.Table) -> np.ndarray:
    codes = flatten_bytes(lines["tokens"].combine_chunks())[0].view(TOKEN_CODE_DTYPE)
    return codes.reshape(len(lines), len(codes) // max(len(lines), 1))


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start
