"""Write a corpus as token id matrices that a trainer can load directly.

Documents longer than a row are split losslessly, and the pieces are packed using best-fit decreasing (Ding et al.,
2024), so a document that fits in one row is never split. Each task packs its own documents in bounded buffers.
There is no shuffle, and Spark's writer ensures that a retried task replaces the output of its earlier attempt.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldline.llm.corpus import sanitized_text
from foldline.llm.tokens import Encoder
from foldline.llm.words import (
    split_bytes,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    slice_by_size,
    to_struct_array,
)

_MATRICES_SCHEMA = (
    "n_rows int, window int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, start: long, length: long, doc_tokens: long, position: long>>"
)
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class MatrixLayout:
    window: int = 1024
    rows: int = 16
    pad_id: int = 0
    # Number of tokens a task buffers before packing. Larger buffers reduce padding but use more memory.
    pool_tokens: int = 1 << 22


def write_token_matrices(
    docs: DataFrame, path: str, encoder: Encoder, layout: MatrixLayout = MatrixLayout()
) -> DataFrame:
    """Write one row per matrix to a new Parquet directory and return a DataFrame that reads it back.

    ``input_ids`` and ``position_ids`` are ``n_rows`` by ``window`` little-endian integers, 16-bit if the values fit
    and 32-bit otherwise. Position ids restart at 0 for each piece. ``cu_seqlens`` holds the boundaries of all pieces
    and padding spans in the flattened matrix, in the format expected by variable-length attention. ``segments``
    records each piece's source document and its ``position`` in the flattened matrix.

    Every document ends with the encoder's EOS token, so null or empty text becomes a single-token piece. Texts are
    never truncated, and duplicate rows and null ids are preserved. Pieces of equal length are packed in input order.
    Empty input produces a directory with no rows, and other columns are not read.
    """
    id_type = _unsigned_dtype(max(encoder.highest_id(), layout.pad_id))
    pack_partition = partial(
        _build_matrices,
        encoder=encoder.kept_by_workers(docs.sparkSession),
        layout=layout,
        id_type=id_type,
    )
    packed = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(pack_partition, _MATRICES_SCHEMA)
    matrices = packed.select(F.monotonically_increasing_id().alias("matrix_id"), "*")
    matrices.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(matrices.schema).parquet(path)


def unpack_pieces(matrices: DataFrame) -> DataFrame:
    """Explode matrices into one row per piece, with its token ``ids`` and its ``row`` and ``offset`` in the matrix."""
    id_bytes = (F.octet_length("input_ids") / (F.col("n_rows") * F.col("window"))).cast(
        "int"
    )
    pieces = matrices.select(
        "matrix_id",
        "window",
        "input_ids",
        id_bytes.alias("id_bytes"),
        F.inline("segments"),
    )
    byte_offset, byte_length = (
        (F.col(name) * F.col("id_bytes")).cast("int") for name in ("position", "length")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "matrix_id",
        F.floor(F.col("position") / F.col("window")).alias("row"),
        (F.col("position") % F.col("window")).alias("offset"),
        "id_bytes",
        F.substring("input_ids", byte_offset + 1, byte_length).alias("ids"),
    )


def load_matrix(matrix: Row | dict) -> dict[str, np.ndarray]:
    """Deserialize a stored row into the NumPy arrays of a training batch."""
    shape = matrix["n_rows"], matrix["window"]

    def decode_array(name: str) -> np.ndarray:
        return np.frombuffer(
            matrix[name], f"<u{len(matrix[name]) // (shape[0] * shape[1])}"
        ).reshape(shape)

    cu_seqlens = np.array(matrix["cu_seqlens"], np.int32)
    return {
        "input_ids": decode_array("input_ids"),
        "position_ids": decode_array("position_ids"),
        "cu_seqlens": cu_seqlens,
    }


class _FreeSpaceTree:
    """Index of partially filled rows by free space, using a max segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(window)]

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fitting row and return ``(row, free_space)``, or None if no row has enough space."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def put(self, row: int, free_space: int) -> None:
        if free_space:
            self.rows[free_space].append(row)
            self._refresh(free_space)

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        largest = free_space if self.rows[free_space] else 0
        while node and self.largest[node] != largest:
            self.largest[node] = largest
            node, largest = node // 2, max(largest, self.largest[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pack pieces into rows and return each piece's flat position, ``row * window + offset``."""
    open_rows = _FreeSpaceTree(window)
    n_rows = 0
    positions = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = open_rows.take(length) or (n_rows, window)
        n_rows = max(n_rows, row + 1)
        positions[piece_index] = (row + 1) * window - free_space
        open_rows.put(row, free_space - length)
    return positions


def _unsigned_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"


def _build_matrices(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    layout: MatrixLayout,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    ):
        pieces = encoder.pieces(docs["text"], layout.window)
        metadata = {
            "doc_id": docs["doc_id"].take(pieces.text),
            "start": pieces.start,
            "length": np.diff(pieces.offsets),
        }
        ids = split_bytes(pieces.ids.astype(id_type), pieces.offsets)
        buffer.append(
            pa.record_batch(metadata | {"doc_tokens": pieces.doc_tokens, "ids": ids})
        )
        n_tokens += len(pieces.ids)
        if n_tokens >= layout.pool_tokens:
            yield _pack_matrices(pa.concat_batches(buffer), layout, id_type)
            buffer, n_tokens = [], 0
    if buffer:
        yield _pack_matrices(pa.concat_batches(buffer), layout, id_type)


def _pack_matrices(
    pieces: pa.RecordBatch, layout: MatrixLayout, id_type: str
) -> pa.RecordBatch:
    positions = best_fit_decreasing(pieces["length"].to_numpy(), layout.window)
    pieces, positions = pieces.take(np.argsort(positions)), np.sort(positions)
    lengths = pieces["length"].to_numpy()
    matrix_size = layout.rows * layout.window
    total_size = (positions[-1] // layout.window + 1) * layout.window
    ids = np.full(total_size, layout.pad_id, id_type)
    ids[concat_ranges(positions, lengths)] = flatten_bytes(pieces["ids"])[0].view(
        id_type
    )
    boundaries = np.unique(
        np.concatenate([positions, positions + lengths, [total_size]])
    )
    position_ids = concat_ranges(0, np.diff(boundaries)).astype(
        _unsigned_dtype(layout.window - 1)
    )

    matrix_offsets = np.append(np.arange(0, total_size, matrix_size), total_size)
    boundary_indices = np.searchsorted(boundaries, matrix_offsets)
    cu_seqlens = [
        boundaries[first : last + 1] - boundaries[first]
        for first, last in zip(boundary_indices, boundary_indices[1:])
    ]
    metadata = {
        name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")
    }
    return pa.record_batch(
        {
            "n_rows": (np.diff(matrix_offsets) // layout.window).astype(np.int32),
            "window": np.full(len(cu_seqlens), layout.window, np.int32),
            "input_ids": split_bytes(ids, matrix_offsets).cast(pa.binary()),
            "position_ids": split_bytes(position_ids, matrix_offsets).cast(pa.binary()),
            "cu_seqlens": pa.array(cu_seqlens).cast(pa.list_(pa.int32())),
            "segments": to_list_array(
                to_struct_array(**metadata, position=positions % matrix_size),
                np.searchsorted(positions, matrix_offsets),
            ),
        }
    )
