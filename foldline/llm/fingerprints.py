"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), in pure Spark SQL.

The lexicon holds the terms that are neither common nor rare in the corpus. Each text is reduced to its distinct
lexicon terms, which are sorted and hashed, so word order, repetition, stop words and typos don't affect the hash.
This is repeated for random subsets of the lexicon: two texts get the same hash for any subset that excludes the
terms in which they differ. Large subsets tolerate small edits, and small subsets tolerate large edits.
"""

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import sanitized_text
from foldline.llm.hot_keys import salted_join
from foldline.session import materialize

_TERM_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SEPARATOR = "-"
_BROADCAST_TERMS = 1 << 20


@dataclass(frozen=True)
class IMatch:
    # Inclusive bounds on IDF, ln(documents / documents with the term): from 1 in 20 documents to 1 in 10,000.
    min_idf: float = math.log(20)
    max_idf: float = math.log(10_000)
    # Number of subset sizes (1/2 of the lexicon, 1/4 and so on), and number of subsets of each size.
    halvings: int = 9
    subsets_per_size: int = 5
    seed: int = 0

    def masks(self) -> list[int]:
        """Return one bitmask per subset. A term is in the subset if its hash has none of the mask's bits set."""
        rng = random.Random(self.seed)
        bit_counts = [
            n_bits
            for n_bits in range(1, self.halvings + 1)
            for _ in range(self.subsets_per_size)
        ]
        return [
            sum(1 << bit for bit in rng.sample(range(63), n_bits))
            for n_bits in bit_counts
        ]


def build_lexicon(docs: DataFrame, method: IMatch = IMatch()) -> DataFrame:
    """Return ``term`` (lowercased word hash) and ``idf`` for terms within the IDF bounds, over all rows of ``docs``."""
    doc_freq_df = (
        docs.select(F.explode(_hash_terms(sanitized_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf_df = doc_freq_df.select(
        "term", F.log(docs.count() / F.col("count")).alias("idf")
    )
    return materialize(
        idf_df.filter(
            F.col("idf").between(method.min_idf - 1e-12, method.max_idf + 1e-12)
        )
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon_df: DataFrame,
    method: IMatch = IMatch(),
    keys: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` for every row of ``docs``.

    A fingerprint is the full-lexicon hash followed by one hash per subset, hex-encoded and joined by hyphens. The hash
    is empty for a subset with none of the text's terms. Identical texts have identical fingerprints. A text with no
    lexicon terms, such as a null or empty one, falls back to a hash of the text, so it matches only exact duplicates.

    Text is never truncated, duplicate rows are preserved, keys may be null, empty input produces no rows, and
    other columns are not read. Rows that are already partitioned by one of the keys are not shuffled again as long
    as the lexicon is small enough to broadcast.
    """
    key_cols = [f"key{index}" for index in range(len(keys))]
    texts_df = (
        docs.select(*keys, sanitized_text())
        .toDF(*key_cols, "text")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    terms_df = texts_df.select(
        *key_cols,
        "text_hash",
        F.posexplode_outer(_hash_terms(F.col("text"))).alias("nth", "term"),
    )
    lookup_df = lexicon_df.select("term", F.col("term").alias("listed"))
    if lexicon_df.count() <= _BROADCAST_TERMS:
        terms_df = terms_df.join(F.broadcast(lookup_df), "term", "left")
    else:
        terms_df = salted_join(terms_df, lookup_df, "term", "text_hash", "left")

    # Keep each row's first term even if it isn't in the lexicon, so every input row is retained and counted.
    is_first_term = F.zeroifnull("nth") == 0
    grouped_df = (
        terms_df.filter(is_first_term | F.col("listed").isNotNull())
        .groupBy(*key_cols, "text_hash")
        .agg(
            F.sort_array(F.collect_set("listed")).alias("terms"),
            F.count_if(is_first_term).alias("n_rows"),
        )
    )
    fingerprint = _compute_fingerprint(F.col("terms"), F.col("text_hash"), method)
    fingerprint_per_row = F.explode(
        F.array_repeat(fingerprint, F.col("n_rows").cast("int"))
    )
    return grouped_df.select(*key_cols, fingerprint_per_row).toDF(*keys, "fingerprint")


def estimate_similarity(
    one: Column, other: Column, method: IMatch = IMatch()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms. Identical fingerprints score 1.

    On average, texts with similarity ``s`` match on ``-log2(1 - s)`` non-empty hashes per series of halving subsets.
    """
    matches = F.zip_with(
        F.split(one, _SEPARATOR),
        F.split(other, _SEPARATOR),
        lambda a, b: (a == b) & (a != ""),
    )
    n_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.when(one == other, 1.0).otherwise(
        1 - F.pow(0.5, n_matches / method.subsets_per_size)
    )


def _hash_terms(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), _TERM_DELIMITER_PATTERN), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _compute_fingerprint(terms: Column, text_hash: Column, method: IMatch) -> Column:
    def hash_subset(subset: Column) -> Column:
        return F.when(
            F.size(subset) > 0, F.hex(F.shiftrightunsigned(F.xxhash64(subset), 32))
        ).otherwise("")

    masks = F.lit(method.masks()).cast("array<long>")
    subsets = F.transform(
        masks, lambda mask: F.filter(terms, lambda term: term.bitwiseAND(mask) == 0)
    )
    full_hash = F.hex(F.when(F.size(terms) > 0, F.xxhash64(terms)).otherwise(text_hash))
    return F.lower(
        F.concat_ws(_SEPARATOR, full_hash, F.transform(subsets, hash_subset))
    )
