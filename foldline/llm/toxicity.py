"""Score toxicity with a weighted lexicon that handles homoglyphs and leetspeak.

Texts are normalized to plain lowercase words and searched in one pass by an Aho-Corasick automaton. The weights of
matches outside exception phrases are summed and divided by the square root of the text's length. The lexicon is
seeded with a list of insults, and can learn more entries, their weights and its threshold from labelled texts.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import with_derived_columns, sanitized_text
from foldline.llm.words import apply_per_slice
from foldline.session import materialize

# English insults and threats with their weights. A trailing * matches any suffix.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.5,
    "hate you": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 3.0,
    "loser*": 0.6,
    "moron*": 1.0,
    "pathetic": 0.5,
    "piece of shit": 2.0,
    "scum*": 1.0,
    "shut up": 0.6,
    "stupid": 0.7,
    "worthless": 0.5,
}
# Harmless phrases that contain an offensive word.
EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
# Maps Cyrillic, Greek and other letters to the Latin letters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "авеёһіјкмнорѕстухԁԛԝαβεηικμνορτυχıłøđ",
        "abeehijkmhopsctyxdqwabenikuvoptuxilod",
    )
) | dict(zip("ΗΜΝΥΖ", "hmnyz"))
# Maps digits and symbols to the letters they replace. "|" is a wildcard that matches either i or l.
_LEETSPEAK_TABLE = str.maketrans(
    "01345789@$!",
    "o|eastbgas|",
)
_AMBIGUOUS_I_OR_L = "|"
_LEETSPEAK_SYMBOLS = "@$!"
_DECORATION_PATTERN = re.compile(r"^!+|!+$|([@$!])\1{2,}")

_STEM_LENGTHS = range(5, 9)
# Added to every text's word count so that a single match doesn't dominate the score of a very short text.
_LENGTH_SMOOTHING = 200
# Priors: one entry in a thousand is offensive, and 95% of the texts that contain such an entry are toxic.
_OFFENSIVE_PRIOR_ODDS = 1e-3
_OFFENSIVE_PRECISION = 0.95
# Lower bound on the toxic base rate, so that one toxic text is never enough to mark its words as offensive.
_MIN_TOXIC_SHARE = 0.01
_MIN_WEIGHT = 0.2
_STEPS_PER_DOUBLING = 8


class _NormalizationTable(dict):
    """A lazy translation table that lowercases, strips accents, replaces homoglyphs and maps separators to spaces."""

    def __missing__(self, code_point: int) -> str:
        normalized = []
        for character in unicodedata.normalize(
            "NFKD", _HOMOGLYPHS.get(chr(code_point), chr(code_point))
        ).lower():
            if character.isalnum() or character in _LEETSPEAK_SYMBOLS:
                normalized.append(_HOMOGLYPHS.get(character, character))
            elif unicodedata.category(character) not in ("Mn", "Mc", "Cf"):
                normalized.append(" ")
        return self.setdefault(code_point, "".join(normalized))


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split a text into normalized lowercase words, resolving the i/l wildcard to i. Numbers are preserved."""
    return (
        " ".join(_split_normalized_words(text)).replace(_AMBIGUOUS_I_OR_L, "i").split()
    )


def _split_normalized_words(text: str) -> list[str]:
    words = [
        word if word.isalpha() else _decode_leetspeak(word)
        for word in text.translate(_NORMALIZATION_TABLE).split()
    ]
    return list(filter(None, words))


def _decode_leetspeak(word: str) -> str:
    word = _DECORATION_PATTERN.sub(" ", word).strip()
    return (
        word
        if word.strip(_LEETSPEAK_SYMBOLS).isdigit()
        else word.translate(_LEETSPEAK_TABLE)
    )


def _canonicalize_spelling(text: str) -> str:
    """Replace i and l with the wildcard so that ambiguous spellings compare equal."""
    return text.replace("i", _AMBIGUOUS_I_OR_L).replace("l", _AMBIGUOUS_I_OR_L)


@dataclass(frozen=True)
class Lexicon:
    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    # The density at which the score is 0.5. The default takes about two high-weight matches in a short text.
    threshold: float = 0.08

    def measure(self, text: str) -> dict:
        """Return a text's ``density`` and ordered ``matches``. Only the highest-weight entry at each word counts."""
        words = _split_normalized_words(text)
        best_by_start, excluded_positions = {}, set()
        for start, end, weight, entry in self._search(f" {' '.join(words)} "):
            if entry is None:
                excluded_positions.update(range(start, end))
            else:
                best_by_start[start] = max(
                    best_by_start.get(start, (0, "")), (weight, entry)
                )
        matches = [
            match
            for start, match in sorted(best_by_start.items())
            if start not in excluded_positions
        ]
        density = sum(weight for weight, _ in matches) / math.sqrt(
            len(words) + _LENGTH_SMOOTHING
        )
        return {
            "density": density,
            "matches": list(dict.fromkeys(entry for _, entry in matches)),
        }

    def _search(self, text: str) -> Iterator[tuple[int, int, float, str | None]]:
        """Find candidates by canonical spelling, and yield those where each character matches or is the wildcard."""
        for end, patterns in (
            self._automaton.iter(_canonicalize_spelling(text))
            if len(self._automaton)
            else ()
        ):
            for pattern, weight, entry in patterns:
                start = end + 1 - len(pattern)
                if all(
                    char in (expected, _AMBIGUOUS_I_OR_L)
                    for char, expected in zip(text[start : end + 1], pattern)
                ):
                    yield start, end, weight, entry

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [
            (entry, weight, entry)
            for entry, weight in self.weights.items()
            if weight > 0
        ]
        for phrase, weight, entry in entries + [
            (phrase, 0, None) for phrase in self.exceptions
        ]:
            if words := normalize_words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                canonical_key = _canonicalize_spelling(pattern)
                automaton.add_word(
                    canonical_key,
                    [*automaton.get(canonical_key, ()), (pattern, weight, entry)],
                )
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``matches`` to every row of ``docs``.

    Scoring uses only the text, without truncation. A null or empty text scores 0, and one exactly at the threshold
    counts as toxic. Duplicate rows get the same score, and empty input returns no rows. Other columns pass through
    unless they share a name with one of the three output columns.
    """

    def build_score_columns(metrics: Column) -> dict[str, Column]:
        score = metrics.density / (metrics.density + lexicon.threshold)
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "matches": metrics.matches,
        }

    return with_derived_columns(
        docs, _measured(lexicon, sanitized_text()), build_score_columns
    )


def learn_lexicon(
    examples: DataFrame, base: Lexicon = Lexicon(), max_entries: int = 20_000
) -> Lexicon:
    """Extend ``base`` with up to ``max_entries`` words and stems, from rows with ``text`` and a boolean ``label``.

    Each entry's odds are computed over all toxic texts and again over only the false negatives of ``base``, and the
    higher value is used. This keeps rare examples of another language or slang from being outweighed by texts that
    are already detected. The weight is then scaled by the entry's squared precision, because a frequent word can
    still be ambiguous.

    The threshold is chosen to minimize errors under two-fold cross-validation. Texts are deduplicated and null labels
    are ignored. Returns ``base`` unless both toxic and clean texts are present.
    """
    by_text = examples.filter(F.col("label").isNotNull()).groupBy(
        sanitized_text().alias("text")
    )
    texts = by_text.agg(F.max("label").alias("label")).withColumn(
        "half", F.pmod(F.xxhash64("text"), F.lit(2))
    )
    is_toxic = F.col("label")
    density = _measured(base, F.when(is_toxic, F.col("text")).otherwise("")).density
    texts = materialize(
        texts.withColumn("missed", is_toxic & (density < base.threshold))
    )
    count_exprs = [
        F.count_if((F.col("half") == fold) & condition).alias(f"{category}{fold}")
        for fold in (0, 1)
        for category, condition in (
            ("toxic", is_toxic),
            ("missed", F.col("missed")),
            ("clean", ~is_toxic),
        )
    ]
    totals = texts.agg(*count_exprs).first()
    n_texts = {
        category: totals[f"{category}0"] + totals[f"{category}1"]
        for category in ("toxic", "missed", "clean")
    }
    if not (n_texts["toxic"] and n_texts["clean"]):
        return base
    entries = F.explode(
        apply_per_slice(_extract_candidate_entries, "array<string>", F.col("text"))
    ).alias("entry")
    counts = (
        texts.select("half", "label", "missed", entries)
        .groupBy("entry")
        .agg(*count_exprs)
    )
    counts = materialize(counts.filter(F.col("toxic0") + F.col("toxic1") > 1))

    def fit_on_folds(*folds: int) -> Lexicon:
        doc_freqs = {
            category: sum(F.col(f"{category}{fold}") for fold in folds)
            for category in n_texts
        }
        weighted = counts.withColumn(
            "weight", _entry_weight(doc_freqs, n_texts)
        ).filter(F.col("weight") >= _MIN_WEIGHT)
        top_entries = weighted.orderBy(
            F.desc("weight"), doc_freqs["toxic"].desc(), "entry"
        ).limit(max_entries)
        return replace(
            base,
            weights={
                **base.weights,
                **dict(top_entries.select("entry", "weight").collect()),
            },
        )

    def score_held_out_fold(fold: int) -> DataFrame:
        density = _measured(fit_on_folds(1 - fold), F.col("text")).density
        return texts.filter(F.col("half") == fold).select(
            "label", density.alias("density")
        )

    scored = score_held_out_fold(0).union(score_held_out_fold(1))
    return replace(
        fit_on_folds(0, 1), threshold=_find_best_threshold(scored, base.threshold)
    )


def _measured(lexicon: Lexicon, text: Column) -> Column:
    result_type = pa.struct(
        [("density", pa.float64()), ("matches", pa.list_(pa.string()))]
    )

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [lexicon.measure(text) for text in texts.to_numpy(zero_copy_only=False)],
            result_type,
        )

    return apply_per_slice(measure_batch, "density double, matches array<string>", text)


def _extract_candidate_entries(texts: pa.Array) -> pa.Array:
    def extract_entries(text: str) -> list[str]:
        words = set(normalize_words(text))
        stems = {
            word[:length]
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        }
        return [*words, *(f"{stem}*" for stem in stems)]

    return pa.array(
        [extract_entries(text) for text in texts.to_numpy(zero_copy_only=False)],
        pa.list_(pa.string()),
    )


def _entry_weight(doc_freqs: dict[str, Column], n_texts: dict[str, int]) -> Column:
    """Compute an entry's weight (0 to 1) from its document frequency and the total text count in each category."""
    shares = {
        key: n_texts[key] / (n_texts[key] + n_texts["clean"])
        for key in ("toxic", "missed")
    }
    log_odds = F.greatest(
        *(
            _log_odds(doc_freqs[key], doc_freqs["clean"], share)
            for key, share in shares.items()
        )
    )
    precision = (doc_freqs["toxic"] + 1) / (doc_freqs["toxic"] + doc_freqs["clean"] + 1)
    return precision**2 / (1 + F.exp(-log_odds))


def _log_odds(n_toxic: Column, n_clean: Column, toxic_share: float) -> Column:
    """Compute the log odds that an entry is offensive, given how many toxic and clean texts contain it."""
    toxic_share = min(max(toxic_share, _MIN_TOXIC_SHARE), 0.5)
    toxic_log_ratio = math.log(_OFFENSIVE_PRECISION / toxic_share)
    clean_log_ratio = math.log((1 - _OFFENSIVE_PRECISION) / (1 - toxic_share))
    return (
        math.log(_OFFENSIVE_PRIOR_ODDS)
        + n_toxic * toxic_log_ratio
        + n_clean * clean_log_ratio
    )


def _find_best_threshold(scored: DataFrame, preferred: float) -> float:
    """Search a log-scale grid for the threshold with the fewest errors, breaking ties by distance to ``preferred``."""
    step = F.floor(F.log2(F.col("density") / preferred) * _STEPS_PER_DOUBLING)
    gain = F.sum(F.when(F.col("label"), 1).otherwise(-1))
    gains = dict(scored.filter(F.col("density") > 0).groupBy(step).agg(gain).collect())
    steps = np.arange(max([0, *gains]) + 1, min([0, *gains]) - 1, -1)
    cumulative_gain = np.cumsum([gains.get(step, 0) for step in steps.tolist()])
    return preferred * 2 ** (
        min(steps[cumulative_gain == cumulative_gain.max()].tolist(), key=abs)
        / _STEPS_PER_DOUBLING
    )
