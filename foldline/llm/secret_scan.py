"""Secret detection: high-recall regexes find candidate credentials and a random forest filters out false positives.

The model is trained on reviewed findings. Its features are the candidate's length, entropy, character class
transitions, dictionary word coverage, document path and context words.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import sanitized_text
from foldline.llm.hot_keys import salted_join
from foldline.llm.words import apply_per_slice
from foldline.session import materialize

# Keywords that indicate a credential, keywords that indicate a harmless identifier, and path parts typical of sample code.
SECRET_CUES = (
    "api",
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "private",
    "pwd",
    "secret",
    "token",
)
HARMLESS_CUES = (
    "card",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md5",
    "order",
    "sha",
    "uuid",
    "version",
)
SAMPLE_PATHS = (
    "demo",
    "doc",
    "example",
    "fixture",
    "lock",
    "mock",
    "readme",
    "sample",
    "spec",
    "test",
)
# Words common in placeholder values; always included in the dictionary.
PLACEHOLDER_WORDS = (
    "change",
    "dummy",
    "example",
    "here",
    "insert",
    "placeholder",
    "redacted",
    "xxxx",
    "your",
)

_CONTEXT_CHARS = 40
_NEIGHBOURS = 3
_HASHED_FEATURES = 16
_MIN_DICTIONARY_WORD = 4
_FIT_PARTITIONS = 8

# Candidates are long runs of token characters, values assigned to credential-like names, and passwords in URLs.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_ASSIGNMENT_PATTERN = (
    r"""(?i:key|passw(?:or)?d|pwd|secret|token)["']? ?[:=] ?["']?([^\s"']{8,})"""
)
_URL_CREDENTIALS_PATTERN = r"://[^\s/:@]*:([^\s/@]{4,})@"
_CANDIDATE_PATTERNS = (
    re.compile(f"({_TOKEN_PATTERN}=?=?)"),
    re.compile(_ASSIGNMENT_PATTERN),
    re.compile(_URL_CREDENTIALS_PATTERN),
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Za-z][a-z-]*")
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+\d*|[A-Z]+\d*")
_CANDIDATES_SCHEMA = (
    "array<struct<start: long, value: string, before: string, after: string>>"
)


def find_candidates(
    docs: DataFrame, path: Column | None = None, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``keys``, ``path``, ``start`` (zero-based, in code points), ``value``, and the context ``before``
    and ``after`` the value.
    """
    path = (F.lit(None) if path is None else path).cast("string").alias("path")
    candidates = apply_per_slice(
        _extract_candidates, _CANDIDATES_SCHEMA, sanitized_text()
    )
    return docs.select(*keys, path, F.inline(candidates))


def build_vocabulary(docs: DataFrame) -> DataFrame:
    """Return each ``word`` of ASCII letters with its document frequency, ``n_docs``.

    ``several_texts`` is true if the word appears in more than one distinct text.
    """
    texts = docs.select(
        sanitized_text().alias("text"), F.hash("text").alias("text_hash")
    )
    words = texts.select(
        "text_hash", F.explode(F.array_distinct(_extract_words("text"))).alias("word")
    )
    in_multiple_texts = (F.min("text_hash") < F.max("text_hash")).alias("several_texts")
    return (
        words.filter(F.length("word") <= _CONTEXT_CHARS)
        .groupBy("word")
        .agg(F.count("*").alias("n_docs"), in_multiple_texts)
    )


def get_most_common_words(docs: DataFrame, max_words: int = 20_000) -> list[str]:
    """Return the top words by document frequency, breaking ties alphabetically.

    The list is a compact alternative to the full table from ``build_vocabulary``.
    """
    return [
        row.word
        for row in build_vocabulary(docs)
        .orderBy(F.desc("n_docs"), "word")
        .limit(max_words)
        .collect()
    ]


@dataclass(frozen=True)
class FeatureExtractor:
    dictionary: Sequence[str] = ()

    def of(
        self, value: str, before: str, after: str, path: str, *words: str
    ) -> list[float]:
        """Compute a candidate's feature vector. ``words`` extends the dictionary for this candidate only."""
        char_classes = [
            "0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"
            for c in value
        ]
        transitions = Counter(pairwise(char_classes))
        n_chars = max(len(value), 1)
        entropy = -sum(
            count / n_chars * math.log2(count / n_chars)
            for count in Counter(value).values()
        )
        matches = [
            *self._automaton.iter(value.lower()),
            *(_build_automaton(words).iter(value.lower()) if words else ()),
        ]
        covered_positions = {
            end - offset for end, length in matches for offset in range(length)
        }
        preceding_words = _split_identifiers(before)[-_NEIGHBOURS:]
        path_parts = _split_identifiers(path)
        return [
            len(value),
            entropy,
            *(transitions[pair] / n_chars for pair in product("0aA-", repeat=2)),
            len(covered_positions) / n_chars,
            before.rstrip("\"' ").endswith(("=", ":")),
            before.endswith(("'", '"')),
            _count_cues(preceding_words, SECRET_CUES),
            _count_cues(preceding_words, HARMLESS_CUES),
            *_hash_word_features(
                preceding_words + _split_identifiers(after)[:_NEIGHBOURS]
            ),
            any(part.startswith(SAMPLE_PATHS) for part in path_parts),
            *_hash_word_features(path_parts),
        ]

    def column(self) -> Column:
        """Build the feature vector column from the ``candidate`` and ``words`` columns."""

        def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                rows = [
                    list(map(float, self.of(*fields))) for fields in batch.to_pylist()
                ]
                yield pa.array(rows, pa.list_(pa.float64()))

        fields = F.array(
            *(
                F.coalesce(f"candidate.{name}", F.lit(""))
                for name in ("value", "before", "after", "path")
            )
        )
        return array_to_vector(
            F.arrow_udf(compute_features, "array<double>")(F.concat(fields, "words"))
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        return _build_automaton((*self.dictionary, *SECRET_CUES, *PLACEHOLDER_WORDS))


@dataclass(frozen=True)
class SecretFilter:
    features: FeatureExtractor
    # None if the training data did not contain both classes, in which case no candidate is filtered out.
    forest: RandomForestClassificationModel | None
    # The dictionary, if it was provided as a DataFrame.
    word_table: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: DataFrame | Sequence[str] = (),
        max_findings: int = 20_000,
        seed: int = 0,
    ) -> "SecretFilter":
        """Train on up to ``max_findings`` distinct candidates labelled with ``is_secret``, sampled by hash.

        ``dictionary`` is either a DataFrame of any size from ``build_vocabulary`` or a list that is sent to every task.
        """
        if isinstance(dictionary, DataFrame):
            extractor = FeatureExtractor()
            word_table = materialize(dictionary.select("word", "several_texts"))
        else:
            extractor = FeatureExtractor(dictionary)
            word_table = None
        columns = ["value", "before", "after", "path", "is_secret"]
        labelled = (
            findings.select(*columns).filter(F.col("is_secret").isNotNull()).distinct()
        )
        sampled = (
            labelled.withColumn("draw", F.xxhash64(F.lit(seed), *columns))
            .orderBy("draw")
            .limit(max_findings)
        )
        with_words = _with_dictionary_words(sampled, word_table)
        # Bagging depends on partitioning and row order, so pin both for reproducibility.
        repartitioned = with_words.repartition(
            _FIT_PARTITIONS, "candidate.draw"
        ).sortWithinPartitions("candidate.draw")
        label = F.col("candidate.is_secret").cast("double").alias("label")
        examples = materialize(
            repartitioned.select(extractor.column().alias("features"), label)
        )
        if examples.agg(F.min("label") < F.max("label")).first()[0] is not True:
            return cls(extractor, None)
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        )
        return cls(extractor, classifier.fit(examples), word_table)

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score each candidate with the ``probability`` that it is a secret."""
        if self.forest is None:
            return candidates.withColumn("probability", F.lit(1.0))
        with_words = _with_dictionary_words(
            candidates.drop("probability"), self.word_table
        )
        predictions = self.forest.transform(
            with_words.select("candidate", self.features.column().alias("features"))
        )
        return predictions.select(
            "candidate.*", vector_to_array("probability")[1].alias("probability")
        )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan documents for secrets and return one row per candidate.

    The columns are ``doc_id``, ``start``, ``length``, ``value_sha256``, ``probability`` and ``is_secret``. Spans are
    in code points, and the raw value is omitted. A probability equal to the threshold counts as a secret.

    Texts are scanned in full. Null or empty texts and empty input produce no rows. Duplicate rows are reported
    independently, null ids are preserved, a null path is treated as empty, and other columns are not read.
    """
    return secret_filter.judge(materialize(find_candidates(docs, path))).select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
    )


def _with_dictionary_words(
    candidates: DataFrame, word_table: DataFrame | None
) -> DataFrame:
    """Wrap each row in a ``candidate`` struct and add the ``words`` from ``word_table`` found in its value.

    To prevent self-matches, words extracted from the value itself count only if they appear in multiple distinct texts.
    """
    candidate = F.struct("*").alias("candidate")
    empty_words = F.array().cast("array<string>")
    if word_table is None:
        return candidates.select(candidate, empty_words.alias("words"))
    id_columns = F.xxhash64("value").alias(
        "key"
    ), F.monotonically_increasing_id().alias("row")
    keyed_candidates = materialize(candidates.select(candidate, *id_columns))
    values = keyed_candidates.select("key", "candidate.value").distinct()
    lookahead_matches = F.regexp_extract_all(
        F.lower("value"),
        F.lit(f"(?=([a-z]{{{_MIN_DICTIONARY_WORD},{_CONTEXT_CHARS}}}))"),
        1,
    )
    prefix_lengths = F.sequence(F.lit(_MIN_DICTIONARY_WORD), F.length("letters"))
    prefixes = F.explode(
        F.transform(prefix_lengths, lambda length: F.left("letters", length))
    ).alias("word")
    substrings = values.select(
        "key", F.explode(lookahead_matches).alias("letters")
    ).select("key", prefixes)
    value_words = values.select("key", F.explode(_extract_words("value")).alias("word"))
    terms = substrings.withColumn("own", F.lit(False)).union(
        value_words.withColumn("own", F.lit(True))
    )
    distinct_terms = materialize(
        terms.groupBy("key", "word").agg(F.max("own").alias("own"))
    )
    matched_words = salted_join(distinct_terms, word_table, "word", "key").filter(
        F.col("several_texts") | ~F.col("own")
    )
    joined = salted_join(
        keyed_candidates,
        matched_words.groupBy("key").agg(F.collect_list("word").alias("words")),
        "key",
        "row",
        "left",
    )
    return joined.select("candidate", F.coalesce("words", empty_words).alias("words"))


def _extract_words(column: str) -> Column:
    return F.regexp_extract_all(column, F.lit(f"[a-z]{{{_MIN_DICTIONARY_WORD},}}"), 0)


def _build_automaton(words: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(word, len(word))
    automaton.make_automaton()
    return automaton


def _extract_candidates(texts: pa.Array) -> pa.Array:
    has_match = pc.match_substring_regex(
        texts, f"{_TOKEN_PATTERN}|{_ASSIGNMENT_PATTERN}|{_URL_CREDENTIALS_PATTERN}"
    )
    candidates = [
        list(_iter_text_candidates(text))
        for text in pc.if_else(has_match, texts, "").to_numpy(zero_copy_only=False)
    ]
    fields = {
        "start": pa.int64(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))


def _iter_text_candidates(text: str) -> Iterator[tuple[int, str, str, str]]:
    token_spans, assignment_spans, url_spans = (
        [match.span(1) for match in pattern.finditer(text)]
        for pattern in _CANDIDATE_PATTERNS
    )
    # A token that ends where an assigned value starts is the variable name, so skip it.
    value_starts = {start for start, _ in assignment_spans}
    token_spans = [
        span
        for span in token_spans
        if span[1] not in value_starts
        and not _PLAIN_WORD_PATTERN.fullmatch(text, *span)
    ]
    last_stop = 0
    for start, stop in sorted(
        token_spans + assignment_spans + url_spans, key=lambda span: (span[0], -span[1])
    ):
        if stop > last_stop:
            last_stop = stop
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[stop : stop + _CONTEXT_CHARS]
            yield start, text[start:stop], before, after


def _split_identifiers(text: str) -> list[str]:
    """Tokenize text into lowercase words, splitting ``snake_case`` and ``camelCase`` identifiers."""
    return [part.lower() for part in _IDENTIFIER_PART_PATTERN.findall(text)]


def _count_cues(words: list[str], cues: Sequence[str]) -> int:
    return sum(word in cues or word.rstrip(string.digits) in cues for word in words)


def _hash_word_features(words: list[str]) -> list[bool]:
    buckets = {
        xxhash.xxh32_intdigest(word.encode()) % _HASHED_FEATURES for word in words
    }
    return [bucket in buckets for bucket in range(_HASHED_FEATURES)]
