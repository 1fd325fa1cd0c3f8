"""Remove lines whose template recurs across documents, using a fixed-depth log-parsing tree (He et al., 2017).

1. Tokens containing a digit, email addresses and URLs are masked as variable fields.
2. Each line is assigned to a leaf by its token count and then its leading tokens. The path is a grouping key, so the
   tree is never built in memory. Leaves with too few lines to recur are skipped.
3. Within a leaf, each distinct line defines a candidate template and also matches the templates of similar lines.
   Positions at which a template's members differ become variable fields too.

Every line is compared with every template in its leaf, so the result is independent of row order. A leaf that fits in
one block is processed in a single pass. Larger leaves are compared block against block, first to count the texts per
template and then to assign each line its most common template. The cost is linear in the number of duplicates of a
line, and quadratic in the number of distinct lines.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.corpus import (
    WORD_PATTERN,
    join_doc_results,
    doc_key,
    with_derived_columns,
    sanitized_text,
)
from foldline.llm.hot_keys import salted_join, with_group_aggregates
from foldline.llm.line_tiles import (
    TOKEN_CODE_DTYPE,
    apply_per_tile,
    count_template_matches,
    match_most_common_template,
)
from foldline.llm.words import (
    Words,
    apply_per_slice,
    split_bytes,
    hash_values,
    to_list_array,
    mixed,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    to_struct_array,
)
from foldline.session import materialize

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
_TEMPLATE_MATCH_SCHEMA = "n_texts long, template long, fields array<int>"
_TILE_KEYS = ["leaf", "opener_block", "line_block"]


@dataclass(frozen=True)
class TemplateTree:
    leading_tokens: int = 2
    # Minimum fraction of non-leading tokens that must match for two lines in a leaf to be similar.
    similarity: float = 0.5
    # Minimum number of distinct texts a template must appear in to count as recurring.
    min_texts: int = 5
    # Lines with more than ``long_tokens`` tokens are unlikely to match by chance, so they use a lower threshold.
    long_tokens: int = 50
    min_texts_long: int = 2
    # Approximate block size in lines, or in tokens for long lines. Neither setting affects the result.
    block_lines: int = 512
    block_tokens: int = 1 << 18

    def texts_needed(self, n_tokens: int) -> int:
        return (
            min(self.min_texts, self.min_texts_long)
            if n_tokens > self.long_tokens
            else self.min_texts
        )

    def allowed_fields(self, n_tokens: int) -> int:
        n_remaining = max(n_tokens - self.leading_tokens, 0)
        return n_remaining - math.ceil(n_remaining * self.similarity)


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Add ``clean_text`` and ``dropped_lines`` (``line_no``, ``template``, ``n_texts``) to every row of ``docs``.

    A line that matches several recurring templates is assigned the one found in the most texts, with ties broken by
    hash. With ``keep_first``, the text with the lowest ``doc_id`` (nulls first, ties broken by text hash) keeps its
    lines for each template, so a passage shared by many documents remains in the corpus once.

    Duplicate rows and identical texts count as one text and are cleaned identically; removing them is left to document
    deduplication. Blank lines are kept, null or empty texts give an empty ``clean_text``, and long texts and lines are
    not truncated. Empty input returns no rows. Other columns pass through unless their names match an output column.
    """
    lines = _find_recurring_lines(_find_candidate_lines(docs, tree), tree)
    if keep_first:
        lines = with_group_aggregates(
            materialize(lines), "template", "doc", first_text=F.min("doc").text_hash
        )
        lines = lines.filter(F.col("doc.text_hash") != F.col("first_text"))
    entries = F.array_sort(
        F.collect_set(F.struct("line_no", "n_texts", "fields"))
    ).alias("entries")
    entries_by_doc = lines.groupBy("doc").agg(entries)
    annotated = join_doc_results(
        docs,
        doc_key(),
        entries_by_doc,
        lambda _, result: {"dropped_lines": F.coalesce(result.entries, F.array())},
    )
    return with_derived_columns(
        annotated,
        F.split(sanitized_text(), "\n"),
        partial(_build_cleaned_columns, F.col("dropped_lines")),
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines in leaves large enough to contain a recurring template, with the leaf's line count as ``n``."""

    def explode_lines(parse: Callable, fields: str) -> DataFrame:
        parsed = apply_per_slice(
            partial(parse, depth=tree.leading_tokens),
            f"array<struct<{fields}>>",
            sanitized_text(),
        )
        exploded = docs.select(
            doc_key().alias("doc"), F.posexplode(parsed).alias("line_no", "line")
        )
        return exploded.select("doc", "line_no", "line.*").filter(
            F.col("leaf").isNotNull()
        )

    leaves = explode_lines(_assign_leaves, "leaf: long, n_tokens: long")
    parsed_lines = explode_lines(
        _parse_lines, "leaf: long, shape: long, tokens: binary"
    )
    aggregates = {"n": F.count("*"), "is_long": F.max("n_tokens") > tree.long_tokens}
    may_recur = (F.col("n") >= tree.min_texts) | (
        F.col("is_long") & (F.col("n") >= tree.min_texts_long)
    )
    return materialize(
        with_group_aggregates(
            parsed_lines, "leaf", "doc", may_recur, leaves, **aggregates
        ).drop("is_long")
    )


def _find_recurring_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``doc``, ``line_no``, ``n_texts``, ``template`` and ``fields`` for each recurring line.

    ``template`` is the ``shape`` hash of the line that defines the template.
    """

    def match_small_leaves(leaves: pa.Table, n_tokens: int) -> pa.Table:
        max_mismatches = tree.allowed_fields(n_tokens)
        _, distinct_idx = np.unique(leaves["shape"].to_numpy(), return_index=True)
        templates = count_template_matches(
            leaves.take(np.sort(distinct_idx)), leaves, max_mismatches
        )
        return match_most_common_template(
            leaves,
            ["doc", "line_no"],
            _filter_recurring_templates(templates, tree.texts_needed(n_tokens)),
            max_mismatches,
        )

    fits_block = _block_count("n", tree) == 1
    small_leaves = lines.filter(fits_block).select("*", "doc.text_hash")
    large_leaves = lines.filter(~fits_block)
    output_schema = f"doc {lines.schema['doc'].dataType.simpleString()}, line_no int, {_TEMPLATE_MATCH_SCHEMA}"
    small_leaf_matches = apply_per_tile(
        small_leaves.drop("n"), ["leaf"], match_small_leaves, output_schema
    )
    occurrences = materialize(
        large_leaves.select("leaf", "shape", "tokens", "doc.text_hash").distinct()
    )
    if occurrences.isEmpty():
        return small_leaf_matches
    large_leaf_matches = salted_join(
        large_leaves.select("doc", "line_no", "shape"),
        _find_recurring_shapes(occurrences, tree),
        "shape",
        "doc",
    )
    return small_leaf_matches.unionByName(large_leaf_matches.drop("shape"))


def _find_recurring_shapes(occurrences: DataFrame, tree: TemplateTree) -> DataFrame:
    """Match each ``shape`` in a large leaf to its most common recurring template.

    ``occurrences`` has one row per shape and text.
    """

    def count_matches(tiles: pa.Table, n_tokens: int) -> pa.Table:
        is_template = tiles["opens"].to_numpy()
        templates = count_template_matches(
            tiles.filter(is_template),
            tiles.filter(~is_template),
            tree.allowed_fields(n_tokens),
        )
        return _filter_recurring_templates(templates, 1).select(
            ["shape", "n_texts", "fields"]
        )

    def match_shapes(tiles: pa.Table, n_tokens: int) -> pa.Table:
        is_template = tiles["opens"].to_numpy()
        templates = _filter_recurring_templates(
            tiles.filter(is_template), tree.texts_needed(n_tokens)
        )
        return match_most_common_template(
            tiles.filter(~is_template),
            ["shape"],
            templates,
            tree.allowed_fields(n_tokens),
        )

    with_counts = with_group_aggregates(
        occurrences,
        "leaf",
        "text_hash",
        n_uses=F.count("*"),
        n_shapes=F.count_distinct("shape"),
    )
    block_counts = {
        "text_blocks": _block_count("n_uses", tree),
        "shape_blocks": _block_count("n_shapes", tree),
    }
    with_block_counts = materialize(
        with_counts.withColumns(block_counts).drop("n_uses", "n_shapes")
    )
    shapes = materialize(with_block_counts.drop("text_hash").distinct())
    # All lines of a text are in the same block, so the per-block distinct text counts can be summed.
    tiles = _build_tiles(shapes, with_block_counts, "text_hash", "text_blocks")
    partial_counts = apply_per_tile(
        tiles, _TILE_KEYS, count_matches, "shape long, n_texts long, fields array<int>"
    )
    fields = F.array_sort(F.array_distinct(F.flatten(F.collect_set("fields")))).alias(
        "fields"
    )
    templates = shapes.join(
        partial_counts.groupBy("shape").agg(F.sum("n_texts").alias("n_texts"), fields),
        "shape",
    )
    matches = apply_per_tile(
        _build_tiles(templates, shapes, "shape", "shape_blocks"),
        _TILE_KEYS,
        match_shapes,
        f"shape long, {_TEMPLATE_MATCH_SCHEMA}",
    )
    most_common = F.max(F.struct("n_texts", "template", "fields")).alias("commonest")
    return matches.groupBy("shape").agg(most_common).select("shape", "commonest.*")


def _filter_recurring_templates(templates: pa.Table, min_texts: int) -> pa.Table:
    return templates.filter(pc.greater_equal(templates["n_texts"], min_texts))


def _block_count(line_count_col: str, tree: TemplateTree) -> Column:
    load = F.greatest(
        F.length("tokens") / TOKEN_CODE_DTYPE.itemsize / tree.block_tokens,
        F.lit(1 / tree.block_lines),
    )
    return F.ceil(F.col(line_count_col) * load)


def _build_tiles(
    templates: DataFrame, lines: DataFrame, partition_key: str, block_count_col: str
) -> DataFrame:
    """Build a tile for every pair of template block and line block within a leaf.

    Lines are hash-partitioned by ``partition_key`` into the number of blocks given by ``block_count_col``.
    """

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    templates = templates.withColumns(
        {
            "opens": F.lit(True),
            "opener_block": F.pmod(F.xxhash64("shape"), "shape_blocks"),
        }
    )
    lines = lines.withColumns(
        {
            "opens": F.lit(False),
            "line_block": F.pmod(F.xxhash64(partition_key), block_count_col),
        }
    )
    replicated_templates = templates.withColumn(
        "line_block", explode_block_ids(block_count_col)
    )
    replicated_lines = lines.withColumn(
        "opener_block", explode_block_ids("shape_blocks")
    )
    return replicated_templates.unionByName(
        replicated_lines, allowMissingColumns=True
    ).drop("text_blocks", "shape_blocks")


def _build_cleaned_columns(entries: Column, lines: Column) -> dict[str, Column]:
    def describe_dropped_line(entry: Column) -> Column:
        def mask_token(token: Column, position: Column) -> Column:
            return F.when(
                token.rlike(_VARIABLE_TOKEN_PATTERN)
                | F.array_contains(entry.fields, position),
                WILDCARD,
            ).otherwise(token)

        tokens = F.regexp_extract_all(lines[entry.line_no], F.lit(WORD_PATTERN), 0)
        template = F.array_join(F.transform(tokens, mask_token), " ")
        return F.struct(
            entry.line_no.alias("line_no"),
            template.alias("template"),
            entry.n_texts.alias("n_texts"),
        )

    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), entries.line_no
    )
    return {
        "clean_text": F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        ),
        "dropped_lines": F.transform(entries, describe_dropped_line),
    }


def _assign_leaves(texts: pa.Array, depth: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    words, offsets = split_words(lines.flatten())
    return to_list_array(
        to_struct_array(
            leaf=_hash_leaf_paths(words, offsets, depth), n_tokens=np.diff(offsets)
        ),
        lines.offsets.to_numpy(),
    )


def _parse_lines(texts: pa.Array, depth: int) -> pa.Array:
    """Parse each line into its leaf, a hash of its masked tokens (``shape``), and a short hash code per token.

    Codes are only compared at the same position of two lines in the same leaf. They use 32 bits because 16 bits
    would cause frequent hash collisions in large leaves.
    """
    lines = pc.split_pattern(texts, "\n")
    words, offsets = split_words(lines.flatten())
    token_hashes, shapes = _hash_masked_tokens(Words.encoded(words, offsets))
    codes = split_bytes(token_hashes.astype(TOKEN_CODE_DTYPE), offsets).cast(
        pa.binary()
    )
    return to_list_array(
        to_struct_array(
            leaf=_hash_leaf_paths(words, offsets, depth), shape=shapes, tokens=codes
        ),
        lines.offsets.to_numpy(),
    )


def _hash_leaf_paths(words: pa.Array, offsets: np.ndarray, depth: int) -> pa.Array:
    """Hash each line's path in the tree, returning null for blank lines."""
    token_counts = np.diff(offsets)
    prefix_lengths = np.minimum(token_counts, depth)
    _, prefix_hashes = _hash_masked_tokens(
        Words.encoded(
            words.take(concat_ranges(offsets[:-1], prefix_lengths)),
            sizes_to_offsets(prefix_lengths),
        )
    )
    return pa.array(
        prefix_hashes ^ mixed(token_counts).view(np.int64), mask=token_counts == 0
    )


def _hash_masked_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per token and an order-sensitive hash per line. All variable tokens get the same hash."""
    is_variable = pc.match_substring_regex(words.vocabulary, _VARIABLE_TOKEN_PATTERN)
    token_hashes = hash_values(pc.if_else(is_variable, WILDCARD, words.vocabulary))[
        words.codes
    ]
    return token_hashes, words.sums(
        mixed(token_hashes + concat_ranges(0, words.sizes).astype(np.uint64)).view(
            np.int64
        )
    )
