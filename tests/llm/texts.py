"""Small synthetic corpora for tests."""

import random
import re
from functools import cache
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldline.llm.corpus import DOCUMENTS_SCHEMA
from foldline.llm.tokens import Encoder
from tests.support import make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ke lü mo ni pé ra su ti vo".split(), repeat=3)
]
# Names that collide with the operators' output or temporary columns.
CONFLICTING_COLUMNS = [
    "_work0",
    "_WORK1",
    "_salt",
    "_block",
    "doc",
    "count",
    "key",
    "rank",
    "node",
    "row",
    "size",
    "copies",
    "kept",
    "score",
    "clean_text",
    "dropped_lines",
    "n_words",
    "fingerprint",
    "term",
    "value",
    "path",
    "start",
    "length",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120, per_line: int = 30) -> str:
    words = random.Random(seed).choices(VOCABULARY, k=n_words)
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + n_removed] = rng.choices(VOCABULARY, k=n_added)
    return " ".join(words)


def corpus(spark, texts: list[str | None]) -> DataFrame:
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)],
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t\r\n", "en", "a", 5),
    (None, prose(1), "en", "a", None),
    (None, None, None, None, None),
    (4, prose(2), "en", "b", 1),
    (4, prose(2), "en", "b", 1),
    (4, prose(3), None, None, 1),
    (-5, prose(4, 60_000), "en", "b", 1),
    (2**63 - 1, "x" * 20_000, "en", "é", 1),
    (6, "naïve 😀 漢字\u00a0\u2003 \x00 end\r\n", "en", "", 1),
]


def make_edge_case_corpus(spark) -> DataFrame:
    """Build a corpus with nulls, empty and very long texts, duplicate rows and ids, and problematic column names."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in [*CONFLICTING_COLUMNS, "a.b", "twice", "twice"]
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("notes")
    )


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(Encoder.from_file().definition)


def token_ids(text: str | None) -> list[int]:
    return [*_load_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
