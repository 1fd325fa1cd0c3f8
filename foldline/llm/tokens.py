"""Tokenize texts with a pretrained tokenizer file and split the token ids into chunks that fit a context window."""

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldline.llm.words import (
    split_bytes,
    flatten_bytes,
    hash_values,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORD_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 512
# A UTF-8 whitespace character starts with one of these bytes or with a byte from 0 to 32.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_STOP, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (".,", string.ascii_letters)
)


class TokenPieces(NamedTuple):
    """The concatenated token ids of a batch of texts, split into chunks."""

    ids: np.ndarray
    offsets: np.ndarray
    # Per chunk: the index of its source text, its token offset in that text, and that text's total token count.
    text: np.ndarray
    start: np.ndarray
    doc_tokens: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized with each task, so executors don't need a local copy of its file."""

    definition: str
    end_id: int = 0
    _shelf: Broadcast | None = None

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 0) -> "Encoder":
        """Load a ``tokenizers`` JSON file. Defaults to the byte-level BPE in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def kept_by_workers(self, spark: SparkSession) -> "Encoder":
        """Return a copy that each Python worker loads once and reuses across tasks, along with its word cache."""
        return replace(self, _shelf=spark.sparkContext.broadcast([]))

    def highest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def pieces(self, texts: pa.Array, window: int) -> TokenPieces:
        """Tokenize each text, append ``end_id``, and split into chunks of ``window`` ids. The last may be shorter."""
        ids, offsets = self._encode(texts)
        ids = np.insert(ids, offsets[1:], self.end_id)
        sizes = np.diff(offsets) + 1
        chunk_counts = -(-sizes // window)
        rows = parent_indices(sizes_to_offsets(chunk_counts))
        starts = concat_ranges(0, chunk_counts) * window
        return TokenPieces(
            ids,
            np.append(sizes_to_offsets(sizes)[rows] + starts, len(ids)),
            rows,
            starts,
            sizes[rows],
        )

    @cached_property
    def _encode(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        # Each worker has its own copy of a broadcast value that outlives the task, so it acts as a per-worker cache.
        cache = [] if self._shelf is None else self._shelf.value
        if not cache:
            cache.append(self._open())
        return cache[0]

    def _open(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_before_spaces(json.loads(self.definition)):
            return _CachedWordEncoder(tokenizer).encode
        return lambda texts: _encode_texts(tokenizer, texts)


def _splits_before_spaces(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, which encodes each word with its leading space independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and all(token["content"].isascii() for token in added_tokens)
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    sizes = []

    def iter_token_ids() -> Iterator[list[int]]:
        for text in (
            texts.cast(pa.large_string()).fill_null("").to_numpy(zero_copy_only=False)
        ):
            ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            sizes.append(len(ids))
            yield ids

    return np.fromiter(
        chain.from_iterable(iter_token_ids()), np.uint32
    ), sizes_to_offsets(sizes)


class _CachedWordEncoder:
    """Produces the same ids as the tokenizer, but caches them per word and only tokenizes cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Words and ids are stored in insertion order. Sorted hashes map to their slots; the last hash is a sentinel.
        self.words = self.ids = pa.array([b""], pa.large_binary())
        self.hashes = np.array([np.iinfo(np.uint64).max])
        self.slots = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_word_start = _find_word_starts(data, text_offsets)
        # A letter and a following period or comma never share a token, so "word," needs no cache entry of its own.
        word_ends = np.flatnonzero(is_word_start[2:]) + 1
        is_word_start[
            word_ends[_IS_STOP[data[word_ends]] & _IS_LETTER[data[word_ends - 1]]]
        ] = True
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = split_bytes(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        hashes = hash_values(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = distinct_words.take(order)
        positions = np.searchsorted(self.hashes, hashes)
        slots = self.slots[positions]
        misses = np.flatnonzero(
            pc.not_equal(self.words.take(slots), words).to_numpy(zero_copy_only=False)
        )
        new_ids = self._encode_words(words.take(misses))
        if self.words.nbytes + self.ids.nbytes + new_ids.nbytes <= _WORD_CACHE_BYTES:
            self.hashes = np.insert(self.hashes, positions[misses], hashes[misses])
            self.slots = np.insert(
                self.slots, positions[misses], len(self.ids) + np.arange(len(misses))
            )
            self.words = pa.concat_arrays([self.words, words.take(misses)])
            self.ids = pa.concat_arrays([self.ids, new_ids])
            pa.default_memory_pool().release_unused()
        indices = np.empty_like(order)
        indices[order], indices[order[misses]] = np.arange(len(order)), len(
            order
        ) + np.arange(len(misses))
        return pa.concat_arrays([self.ids.take(slots), new_ids]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, then split the ids back into words using each token's byte length."""
        data, word_offsets = flatten_bytes(words)
        is_batch_boundary = ~_find_word_starts(data, word_offsets)[word_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = _encode_texts(
            self.tokenizer, split_bytes(data, word_offsets[is_batch_boundary])
        )
        return split_bytes(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), word_offsets)
        )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed, within the same string, by a byte that cannot start whitespace."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    next_bytes = data[spaces + 1]
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[
        spaces[(next_bytes > 0x20) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)]
    ] = True
    is_word_start[offsets - 1] = False
    return is_word_start
