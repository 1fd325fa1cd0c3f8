"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

No shuffle is needed because each document is evaluated on its own text alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import WORD_PATTERN, with_derived_columns, sanitized_text
from foldline.llm.words import (
    Words,
    apply_per_slice,
    parent_indices,
    to_struct_array,
    hash_sliding_windows,
)

# Link and button labels, treated as navigation when they make up the whole line.
NAVIGATION_CAPTIONS = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share this",
)
# Phrases from legal notices and page templates, treated as boilerplate when they appear in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "licensed under",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_SENTENCE_PUNCTUATION = "[.!?:…。！？؟।]"
_MENU_SEPARATOR = r" [|>»›·•](?: |$)"
_MARKUP_SYMBOLS = r"[#*$%&|<>{}\[\]^~\\]+"
_BASE_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    # A line fails if it has at least one menu separator, or one run like "!!", per this many characters.
    chars_per_mark: int = 40
    max_symbol_share: float = 0.1
    max_boilerplate_chars: int = 200
    navigation_captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document fails if removed lines account for more than this fraction of its characters, excluding newlines.
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags to every row of ``docs``.

    The line rules produce ``clean_text``, ``removed_lines`` (zero-based ``line_no`` and the first failed ``rule``)
    and ``lost_share``. The uncleaned text is used for ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words in a repeated trigram) and
    ``base_failed`` (too short or too repetitive). ``kept`` is true if the document passes both sets of checks.

    Values exactly at a document-level threshold pass. Blank lines are preserved. Null or empty text gets metrics of 0
    and an empty ``clean_text``, and is rejected as too short. Long texts are not truncated, duplicate rows are
    evaluated independently, and empty input returns no rows. Other columns pass through unless they share a name
    with an output column.
    """
    text = sanitized_text()
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, line_no: F.struct(
            line_no.alias("line_no"),
            line.alias("line"),
            _first_failed_rule(line, rules).alias("rule"),
        ),
    )
    counts = apply_per_slice(
        _count_words,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
        text,
    )
    return with_derived_columns(
        docs,
        F.struct(lines.alias("lines"), counts.alias("counts")),
        lambda analysis: _build_quality_columns(analysis, rules),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    length = F.length(line)
    n_symbols = length - F.length(F.regexp_replace(line, _MARKUP_SYMBOLS, ""))

    def has_high_density(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) * rules.chars_per_mark >= length

    def matches_any_phrase(phrases: tuple[str, ...], regex_template: str) -> Column:
        alternation = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return (length <= rules.max_boilerplate_chars) & line.rlike(
            regex_template.format(f"(?iu:{alternation})")
        )

    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(
            has_high_density(_MENU_SEPARATOR)
            | matches_any_phrase(rules.navigation_captions, r"^\P{{L}}*{}\P{{L}}*$"),
            "navigation",
        )
        .when(matches_any_phrase(rules.boilerplate_phrases, "{}"), "boilerplate")
        .when(
            n_symbols > F.greatest(length * rules.max_symbol_share, F.lit(2)), "symbols"
        )
        .when(has_high_density("[!?]{2,}"), "exclamations")
        .when(
            ~F.right(line, F.ceil(length / 2).cast("int")).rlike(_SENTENCE_PUNCTUATION),
            "unpunctuated",
        )
    )


def _build_quality_columns(analysis: Column, rules: QualityRules) -> dict[str, Column]:
    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0), lambda acc, entry: acc + F.length(entry.line)
        )

    counts = analysis.counts
    removed_lines = F.filter(analysis.lines, lambda entry: entry.rule.isNotNull())
    non_blank_lines = F.filter(
        analysis.lines.line, lambda line: line.rlike(WORD_PATTERN)
    )
    lost_share = count_chars(removed_lines) / F.greatest(
        count_chars(analysis.lines), F.lit(1)
    )
    is_repetitive = (
        100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    )
    base_failed = (counts.n_words < rules.min_words) | is_repetitive
    return {
        "n_words": counts.n_words,
        "word_chars": counts.word_chars,
        "n_symbols": counts.n_symbols,
        "n_dup_lines": (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        "n_repeat_words": counts.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        "removed_lines": F.transform(
            removed_lines, lambda entry: entry.dropFields("line")
        ),
        "clean_text": F.array_join(
            F.filter(analysis.lines, lambda entry: entry.rule.isNull()).line, "\n"
        ),
    }


def _count_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    ngram_hashes, starts = hash_sliding_windows(
        parent_indices(words.offsets) << 32 | words.codes, words.offsets, _REPEAT_WINDOW
    )
    _, ngram_ids, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[ngram_counts[ngram_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return to_struct_array(
        n_words=words.sizes,
        word_chars=words.sums(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        n_symbols=pc.count_substring_regex(texts, _BASE_SYMBOL).cast(pa.int64()),
        n_repeat_words=words.sums(is_repeated),
    )
