"""Cluster near-duplicate documents using Order MinHash, verifying candidates with banded alignment.

The similarity of two texts is the fraction of matching columns in the best alignment of their word shingles.
It equals their Jaccard similarity when shared shingles are in the same order, and drops when passages are reordered.

1. Texts with identical words are deduplicated into one node.
2. Nodes with an equal sketch share a bucket. Buckets with identical members are processed once.
3. A bucket that fits in one block is verified in a single tile. Larger buckets are first pruned of members with too
   many unique shingles to reach the threshold, which are false positives caused by widely shared passages. The rest
   are aligned with the most central member, block by block. Only those that don't match it are compared with every
   block in the bucket, so connectivity is preserved and no task holds more than two blocks.
4. The clusters are the connected components of the verified edges.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.components import find_component_roots
from foldline.llm.corpus import doc_key, unused_column_name, sanitized_text
from foldline.llm.hot_keys import salted_join, with_group_aggregates
from foldline.llm.shingles import Shingles, min_required_matches, hash_normalized_words
from foldline.llm.words import (
    apply_per_slice,
    split_bytes,
    flatten_bytes,
    to_list_array,
    to_struct_array,
)
from foldline.session import materialize

_SKETCH_SCHEMA = "digest binary, n_shingles long, sketches array<long>"


@dataclass(frozen=True)
class OrderMinHash:
    shingle_words: int = 5
    threshold: float = 0.8
    # A pair with similarity s shares a given sketch with probability of about s ** sketch_length.
    # These defaults give a false negative rate of 3 in 100,000 at similarity 0.8, and a much lower one above it.
    sketch_length: int = 4
    n_sketches: int = 20
    seed: int = 0
    # Block size limits. They bound memory use per task and do not affect the result.
    block_shingles: int = 1 << 18
    block_texts: int = 1 << 9


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster ``docs`` and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    ``class_id`` is the smallest ``doc_id`` in the cluster. ``kept`` marks exactly one row per cluster: the one with
    that id, with ties broken by text hash. Null ids sort last, so ``class_id`` is null only if all ids in the cluster
    are null.

    Case, whitespace and punctuation around words are ignored. Null, empty and blank texts form one cluster, texts
    shorter than a shingle match only their duplicates, and long texts are not truncated. Duplicate rows are treated
    like any other duplicates. Empty input returns no rows, and other columns are not read.
    """
    return _build_clusters(docs, method).select(
        "doc.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the one row per cluster that ``cluster_near_duplicates`` marks as ``kept``, with all its columns."""
    temp_col = unused_column_name(docs)
    representatives = (
        _build_clusters(docs, method)
        .filter("kept")
        .select(F.col("doc").alias(temp_col))
    )
    retained_docs = docs.withColumn(temp_col, doc_key()).join(
        representatives, temp_col, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(temp_col).orderBy(temp_col))
    return (
        retained_docs.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _build_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    texts = docs.select(doc_key().alias("doc"), sanitized_text().alias("text"))
    sketch = apply_per_slice(
        partial(_compute_sketches, method=method), _SKETCH_SCHEMA, F.col("text")
    ).alias("sketch")
    # Generated row ids are non-deterministic, so they are only safe to use as keys once materialized.
    row_id = F.monotonically_increasing_id().alias("row")
    sketches = materialize(
        texts.select("doc", sketch).select("doc", "sketch.*", row_id)
    )
    rows = materialize(
        with_group_aggregates(sketches, "digest", "row", node=F.min("row")).drop(
            "digest"
        )
    )
    roots = find_component_roots(
        _find_similarity_edges(
            rows.filter(F.col("row") == F.col("node")), texts, method
        )
    )
    clustered = salted_join(
        rows.select("doc", "row", "node"), roots, "node", "row", "left"
    )
    clustered = materialize(clustered.withColumn("root", F.coalesce("root", "node")))
    representative = F.min(
        F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc", "row")
    )
    return with_group_aggregates(
        clustered, "root", "row", first=representative, class_size=F.count("*")
    ).select(
        "doc",
        F.col("first.doc.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    members = materialize(_get_bucket_members(nodes, method))
    candidates = nodes.select("doc", "node").join(members, "node", "left_semi")
    candidate_texts = texts.join(candidates, "doc").dropDuplicates(["doc"])
    words = materialize(
        candidate_texts.select(
            "node",
            apply_per_slice(_encode_words, "binary", F.col("text")).alias("words"),
        )
    )
    verify = partial(_verify_candidate_pairs, words=words, method=method)

    small_bucket_tiles = _replicate_to_tiles(
        members.filter(F.col("blocks") == 1), F.lit(0), F.array(F.lit(0))
    )
    large_bucket_members = members.filter(F.col("blocks") > 1).drop("blocks")
    if large_bucket_members.isEmpty():
        return verify(small_bucket_tiles).drop("bucket")
    centre = F.min(F.struct("own_share", "node")).node
    filtered_members = materialize(
        _filter_by_shingle_overlap(large_bucket_members, words, method)
    )
    with_centre = materialize(
        with_group_aggregates(
            filtered_members,
            "bucket",
            "node",
            centre=centre,
            blocks=_block_count(F.col("load")),
        )
    )
    centre_edges = materialize(verify(_build_centre_tiles(with_centre)))
    return (
        verify(
            small_bucket_tiles.union(_build_pairwise_tiles(with_centre, centre_edges))
        )
        .union(centre_edges)
        .drop("bucket")
    )


def _get_bucket_members(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the members of buckets with at least two nodes. ``load`` is the fraction of a block a member occupies."""
    load = F.greatest(
        F.col("n_shingles") / method.block_shingles, F.lit(1 / method.block_texts)
    ).alias("load")
    node_sketches = nodes.select(
        "node", "n_shingles", load, F.explode("sketches").alias("sketch")
    )
    aggregates = {
        "n": F.count("*"),
        "bucket": F.bit_xor(F.xxhash64("node")),
        "blocks": _block_count(F.col("load")),
    }
    members = with_group_aggregates(
        node_sketches,
        "sketch",
        "node",
        F.col("n") > 1,
        shortest=F.min("n_shingles"),
        **aggregates
    )
    return members.select(
        "bucket", "blocks", "shortest", "node", "n_shingles", "load"
    ).distinct()


def _filter_by_shingle_overlap(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep members that share enough shingles with other members to reach the similarity threshold.

    Adds ``own_share``, the fraction of a member's shingles that are unique to it.
    """
    labelled_shingles = apply_per_slice(
        partial(_build_labelled_shingles, method=method), "array<long>", F.col("words")
    )
    shingles = words.join(members, "node", "left_semi").select(
        "node", F.explode(labelled_shingles).alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    n_shingles = F.col("n_shingles")
    n_unique = F.zeroifnull("own")
    min_candidate_size = F.greatest("shortest", n_shingles * method.threshold)
    can_reach_threshold = n_shingles - n_unique >= min_required_matches(
        n_shingles, min_candidate_size, method.threshold
    )
    return (
        members.join(unique_counts, "node", "left")
        .filter(can_reach_threshold)
        .withColumn("own_share", n_unique / n_shingles)
    )


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket's centre (block -1) with every block of its other members."""
    is_centre = F.col("node") == F.col("centre")
    block = F.when(is_centre, -1).otherwise(_assign_block(F.col("blocks")))
    paired_blocks = F.when(
        is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(F.lit(-1)))
    return _replicate_to_tiles(members, block, paired_blocks)


def _build_pairwise_tiles(members: DataFrame, centre_edges: DataFrame) -> DataFrame:
    """Build tiles that pair members not matching their centre with each other and with the members that do match."""
    matched = centre_edges.select(
        "bucket", F.col("other").alias("node"), F.lit(True).alias("matched")
    )
    non_centre_members = members.filter(F.col("node") != F.col("centre")).join(
        matched, ["bucket", "node"], "left"
    )
    is_unmatched = F.col("matched").isNull()
    n_unmatched_blocks = F.col("loose")
    n_matched_blocks = F.col("tied")
    block_counts = {
        "loose": _block_count(F.when(is_unmatched, F.col("load"))),
        "tied": _block_count(F.when(~is_unmatched, F.col("load"))),
    }
    with_block_counts = with_group_aggregates(
        materialize(non_centre_members),
        "bucket",
        "node",
        n_unmatched_blocks > 0,
        **block_counts
    )
    block = F.when(is_unmatched, _assign_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _assign_block(n_matched_blocks)
    )
    return _replicate_to_tiles(
        with_block_counts,
        block,
        F.sequence(
            F.lit(0),
            F.when(is_unmatched, n_unmatched_blocks + n_matched_blocks).otherwise(
                n_unmatched_blocks
            )
            - 1,
        ),
    )


def _block_count(load: Column) -> Column:
    return F.zeroifnull(F.ceil(F.sum(load)))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.greatest(n_blocks, F.lit(1)))


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each member to one tile per entry in ``paired_blocks``, which may include its own block."""
    replicated = members.select(
        "bucket",
        "node",
        block.cast("long").alias("block"),
        F.explode(paired_blocks).alias("met"),
    )
    low = F.least("block", "met").alias("low")
    high = F.greatest("block", "met").alias("high")
    return replicated.select("bucket", low, high, "block", "node")


def _verify_candidate_pairs(
    tiles: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges from nodes in each tile's low block (``one``) to similar nodes in its high block (``other``)."""

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        bucket, low, high = (scalar.as_py() for scalar in key)
        shingles = _build_shingles(tile["words"].combine_chunks(), method)
        left_idx, right_idx = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        pairs = np.array(
            list(shingles.links(left_idx, right_idx, method.threshold)), np.int64
        ).reshape(-1, 2)
        left_nodes, right_nodes = tile["node"].to_numpy()[pairs.T]
        return pa.table(
            {
                "bucket": np.full(len(left_nodes), bucket, np.int64),
                "one": left_nodes,
                "other": right_nodes,
            }
        )

    grouped_tiles = tiles.join(words, "node").groupBy("bucket", "low", "high")
    return grouped_tiles.applyInArrow(verify_tile, "bucket long, one long, other long")


def _compute_sketches(texts: pa.Array, method: OrderMinHash) -> pa.Array:
    codes, offsets = hash_normalized_words(texts)
    shingles = Shingles.of(codes, offsets, method.shingle_words)
    sketches = shingles.sketches(method.n_sketches, method.sketch_length, method.seed)
    return to_struct_array(
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(codes[start:stop])
                for start, stop in pairwise(offsets)
            ]
        ),
        n_shingles=shingles.sizes,
        sketches=to_list_array(
            sketches.ravel().view(np.int64),
            np.arange(len(texts) + 1) * method.n_sketches,
        ),
    )


def _encode_words(texts: pa.Array) -> pa.Array:
    return split_bytes(*hash_normalized_words(texts)).cast(pa.binary())


def _build_shingles(words: pa.Array, method: OrderMinHash) -> Shingles:
    data, offsets = flatten_bytes(words)
    return Shingles.of(data.view(np.uint32), offsets // 4, method.shingle_words)


def _build_labelled_shingles(words: pa.Array, method: OrderMinHash) -> pa.Array:
    shingles = _build_shingles(words, method)
    return to_list_array(shingles.labelled.view(np.int64), shingles.offsets)
