"""Pack tokenized documents into fixed-length training sequences using non-negative least squares.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps the n-th piece of each length
to a sequence. Pieces are ranked block-wise within each length and joined to the plan to find their positions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.numeric import integer_divide
from foldline.llm.corpus import unused_column_name, sanitized_text
from foldline.llm.packing_plan import PackingPattern, plan_packing
from foldline.llm.tokens import Encoder
from foldline.llm.words import (
    apply_per_slice,
    split_bytes,
    to_list_array,
    to_struct_array,
)
from foldline.operators.ordering import Ordered
from foldline.session import create_scratch_dir
from foldline.sources.tables import arrow_schema

WINDOW = 1024
ID_BYTES = 4

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_SLOTS_SCHEMA = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"
_ROW_GROUP_BYTES = 16 << 20


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (32-bit little-endian) for every piece.

    Each document is tokenized, terminated with the EOS token, and split into full windows plus a remainder. Texts are
    never truncated, and a null or empty text produces a single-token piece. Duplicate rows each produce their own
    pieces, and null document ids stay null. Empty input returns no rows, and other columns are not read.
    """
    tokenize = partial(
        _tokenize_and_split,
        encoder=encoder.kept_by_workers(docs.sparkSession),
        window=window,
    )
    return docs.select(
        "doc_id", F.inline(apply_per_slice(tokenize, _PIECES_SCHEMA, sanitized_text()))
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal ``length`` are ordered by a seeded hash of their columns, so the result is independent of
    partitioning. Duplicate rows each get their own position, and empty input returns no rows. Columns pass through
    unless their names match an output column. Raises ValueError if a length is null or outside 1 to ``window``.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    # Stage to Parquet instead of checkpointing, so column pruning lets counts read two narrow columns and skip the ids.
    staging_path = f"{create_scratch_dir(spark)}/pieces"
    renamed = pieces.toDF(*[f"column{i}" for i in range(len(pieces.columns))])
    length = renamed[pieces.columns.index("length")].cast("long").alias("length")
    row_hash = F.xxhash64(
        *[name for name, dtype in renamed.dtypes if "map<" not in dtype]
    ).alias("key")
    staged = renamed.select(length, row_hash, F.struct("*").alias("piece"))
    staged.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        staging_path, compression="zstd"
    )
    stored = spark.read.schema(staged.schema).parquet(staging_path)

    slots = _build_slots(spark, plan_packing(_compute_length_histogram(stored, window)))
    ranked = Ordered.at_random(stored, ["length"], "key", seed).numbered("rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        rank_in_slot.between(0, F.col("pieces") - 1)
    )
    return assigned.select(
        "piece.*",
        F.col("first_sequence") + integer_divide(rank_in_slot, F.col("per_sequence")),
        F.col("first_offset") + rank_in_slot % F.col("per_sequence") * F.col("length"),
    ).toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and its pieces' ``doc_ids`` and ``lengths``."""
    temp_col = unused_column_name(packed)
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias(temp_col)
    ids = F.aggregate(
        F.col(temp_col).ids, F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids, ID_BYTES * window, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    metadata_cols = [
        F.col(temp_col).doc_id.alias("doc_ids"),
        F.col(temp_col)["length"].alias("lengths"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", padded_ids.alias("ids"), *metadata_cols)
    )


def _tokenize_and_split(texts: pa.Array, encoder: Encoder, window: int) -> pa.Array:
    encoded = encoder.pieces(texts, window)
    ids = split_bytes(encoded.ids.astype("<u4", copy=False), encoded.offsets).cast(
        pa.binary()
    )
    pieces = to_struct_array(
        start=encoded.start,
        length=np.diff(encoded.offsets),
        doc_tokens=encoded.doc_tokens,
        ids=ids,
    )
    return to_list_array(
        pieces, np.searchsorted(encoded.text, np.arange(len(texts) + 1))
    )


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length_bin = F.when(F.col("length").between(1, window), F.col("length")).otherwise(
        0
    )
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length between 1 and {window}")
    return histogram


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per run of each pattern, mapping a range of ranks for that length to sequences and offsets."""
    schema = arrow_schema(_SLOTS_SCHEMA)
    rows = []
    next_rank_by_length = {}
    first_sequence = 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank_by_length.get(length, 0)
            rows.append(
                dict(
                    zip(
                        schema.names,
                        (
                            length,
                            first_rank,
                            n_sequences * per_sequence,
                            per_sequence,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank_by_length[length] = first_rank + n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
