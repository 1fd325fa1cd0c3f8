"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of unigrams and bigrams, hashed into a fixed number of buckets.
A document's importance weight is its likelihood ratio under the two models. Taking the top ``k`` log weights
after adding Gumbel noise samples ``k`` documents without replacement, in proportion to those weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import doc_key, sanitized_text
from foldline.llm.words import (
    Words,
    apply_per_slice,
    hash_values,
    mixed,
    parent_indices,
    slice_by_size,
)
from foldline.operators.ordering import Ordered
from foldline.session import materialize

N_BUCKETS = 10_000
# Weight of the raw model when smoothing the target model. Keeps the penalty finite for n-grams not in the target.
_SMOOTHING = 0.01


def count_ngrams(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in slice_by_size(batch["text"])
        ):
            counts += np.bincount(hash_ngrams(texts, n_buckets)[0], minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    counts = np.zeros(n_buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        counts[bucket] = total
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log probability ratio ``log(target / raw)`` per bucket, or 0 if the target has no words."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_probs = (
        target_counts / target_counts.sum() if target_counts.any() else raw_probs
    )
    return np.log((1 - _SMOOTHING) * target_probs / raw_probs + _SMOOTHING)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, the zero-based sampling ``rank`` and a ``kept`` flag for each row of ``docs``.

    Exactly ``round(fraction * rows)`` rows are kept. The raw model is fitted on all of ``docs``. The noise is a hash
    of the seed, id and text, so results are deterministic; duplicate rows tie and get consecutive ranks. Null or empty
    texts have log weight 0, long texts are not truncated, and null ids stay null. Empty input returns no rows, and an
    empty target gives a uniform sample. Other columns are not read.
    """
    ratios = compute_log_ratios(
        count_ngrams(target, n_buckets), count_ngrams(docs, n_buckets)
    )
    log_weight = apply_per_slice(
        partial(_compute_log_weights, ratios=ratios), "double", sanitized_text()
    ).alias("log_weight")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_key()), 12) + 0.5
    ) / 2.0**52
    weighted = materialize(
        docs.select("doc_id", log_weight, (-F.log(-F.log(uniform))).alias("noise"))
    )
    ranked = Ordered.by(
        weighted, [], [(F.col("log_weight") + F.col("noise")).desc(), "doc_id"]
    ).numbered("rank")
    return ranked.select(
        "doc_id",
        "log_weight",
        "rank",
        (F.col("rank") < round(fraction * weighted.count())).alias("kept"),
    )


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram. Runs of punctuation count as words."""
    words = Words.of(texts, marks_apart=True)
    unigrams = hash_values(pc.utf8_lower(words.vocabulary))[words.codes]
    text_idx = parent_indices(words.offsets)
    same_text = text_idx[1:] == text_idx[:-1]
    # Hashing the difference maps all bigrams of two identical words to one bucket, making repetition its own feature.
    bigrams = mixed(np.diff(unigrams)[same_text])
    return (np.append(unigrams, bigrams) % np.uint64(n_buckets)).astype(
        np.int64
    ), np.append(text_idx, text_idx[1:][same_text])


def _compute_log_weights(texts: pa.Array, ratios: np.ndarray) -> pa.Array:
    buckets, text_idx = hash_ngrams(texts, len(ratios))
    return pa.array(np.bincount(text_idx, ratios[buckets], len(texts)), pa.float64())
