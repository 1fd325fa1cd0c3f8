"""Vectorized word splitting for batches of texts within a task, without creating a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# These tables map each byte to a class. A word is a run of bytes with the same nonzero class.
_WHITESPACE_SPLIT_TABLE = bytes(
    0 if byte in _WHITESPACE_BYTES else 1 for byte in range(256)
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(_WHITESPACE_SPLIT_TABLE)
)


def slice_by_size(values: pa.Array) -> list[slice]:
    """Return consecutive slices of a string or binary array, each covering about ``SLICE_BYTES``."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if start < stop
    ]


def apply_per_slice(
    func: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice of rows at a time to bound its memory use."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[row_slice]) for row_slice in slice_by_size(batch))
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: the start of each value, then the end of the last."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given element offsets into an array of byte strings."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_sliding_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``width`` values that fits within one range."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes = mixed(hashes ^ values[step : step + len(hashes)].astype(np.uint64))
    return hashes[starts], starts


def split_words(
    texts: pa.Array, marks_apart: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat binary array of words and each text's offset into it.

    If ``marks_apart`` is set, runs of ASCII punctuation become separate words.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(
            _PUNCTUATION_SPLIT_TABLE if marks_apart else _WHITESPACE_SPLIT_TABLE
        ),
        np.uint8,
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = byte_classes[run_offsets[:-1]] != 0
    return split_bytes(data, run_offsets).filter(is_word), np.searchsorted(
        run_offsets[:-1][is_word], text_offsets
    )


@dataclass(frozen=True)
class Words:
    """The concatenated words of a batch of texts, dictionary-encoded against a shared vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marks_apart: bool = False) -> "Words":
        return cls.encoded(*split_words(texts, marks_apart))

    @classmethod
    def encoded(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary.cast(pa.large_string()),
            offsets,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])
