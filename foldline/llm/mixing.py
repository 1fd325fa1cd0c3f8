"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

The integer part of a source's sampling rate is the base number of copies of each document, and the fractional part
is the inclusion probability of one more. The flight phase moves these probabilities to 0 or 1 along random directions
that preserve the source's expected word and document counts. Each block of a source runs this phase independently.
The few undecided units from each block are pooled and the phase repeats, until at most ``LANDING_UNITS`` remain for
the landing phase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.corpus import (
    WORD_PATTERN,
    join_doc_results,
    doc_key,
    unused_column_name,
    sanitized_text,
)
from foldline.operators.lookup import LookupTable
from foldline.operators.ordering import Ordered
from foldline.session import materialize

LANDING_UNITS = 12
_EPSILON = 1e-9
# In the landing phase, an error of one document costs as much as this fraction of the mean document's word count.
_WORDS_PER_DOCUMENT_OFF = 0.02


@dataclass(frozen=True)
class MixConfig:
    # Output size as a multiple of the corpus size, and the cap on each source as a multiple of its own size.
    total: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    # Number of documents that one task balances at a time.
    block_units: int = 2048

    def __post_init__(self):
        if (
            self.total < 0
            or self.max_epochs < 0
            or self.block_units < 2 * LANDING_UNITS
        ):
            raise ValueError(
                f"total and max_epochs can't be negative, nor block_units under {2 * LANDING_UNITS}"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = Ordered.by(sources, [], [F.col("source").asc_nulls_last()]).numbered(
        "rank"
    )
    return ranked.select(
        "source", F.lit(list(cycle))[F.col("rank") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``copies`` and the per-source ``source_size`` and ``target`` to every row of ``docs``.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight get no copies. Targets are
    proportional to the weights but capped at ``max_epochs`` times the source size, with the excess redistributed to
    the other sources. ``size`` is a document's token count and defaults to its word count.

    A null source is treated as a separate source. Null or empty texts have size 0, and long texts are never truncated.
    Copies are distributed as evenly as possible among rows with the same id, text, source and size. Ties in size are
    broken by a seeded hash, so results are deterministic regardless of partitioning. Empty input returns no rows.
    Other columns pass through unless their names match an output column.
    """
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    docs_with_size = docs.withColumn("size", size.cast("long"))
    unit_key = F.struct(
        F.struct("source").alias("stratum"), doc_key().alias("key"), "size"
    )
    units = materialize(
        docs_with_size.groupBy(unit_key.alias("doc"))
        .agg(F.count("*").alias("n_rows"))
        .select("*", "doc.stratum")
    )
    source_targets = LookupTable(
        _compute_source_targets(units, weights, config), ["stratum"]
    )
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")) * F.col(
        "n_rows"
    )
    units_with_probs = source_targets.join(units, ["doc"]).withColumns(
        {"copies": F.floor(expected_copies), "chance": expected_copies % 1}
    )
    sampled = _draw_balanced_sample(units_with_probs, config)

    def distribute_copies(doc: Column, unit: Column) -> dict[str, Column]:
        duplicate_idx = F.row_number().over(Window.partitionBy(doc).orderBy(doc)) - 1
        copies = F.floor((unit.copies + duplicate_idx) / unit.n_rows)
        return {
            "source_size": unit.source_size,
            "target": unit.target,
            "copies": copies,
        }

    return join_doc_results(
        docs_with_size,
        unit_key,
        sampled.select("doc", "n_rows", "source_size", "target", "copies"),
        distribute_copies,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    temp_col = unused_column_name(mixed_docs)
    return mixed_docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(temp_col)


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    weight = F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    source_size = F.sum(F.col("doc.size") * F.col("n_rows")).alias("source_size")
    sources = units.groupBy("stratum").agg(source_size, F.count("*").alias("n_open"))
    sources = sources.join(
        weights.groupBy(F.struct("source").alias("stratum")).agg(weight),
        "stratum",
        "left",
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    # Water-filling: `level` is the size allocated per unit of weight. It rises as more sources reach their cap.
    cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = config.total * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, cap)
            ).drop("weight")
        level = next_level


def _draw_balanced_sample(units: DataFrame, config: MixConfig) -> DataFrame:
    """Increment ``copies`` with probability ``chance``. ``n_open`` is an upper bound on a source's undecided units."""
    decided = []
    while True:
        seeded_hash = F.xxhash64(F.lit(config.seed), F.lit(len(decided)), "doc")
        partitioned = units.withColumns(
            {
                "draw": seeded_hash,
                "blocks": F.ceil(F.col("n_open") / config.block_units),
            }
        )
        partitioned = partitioned.withColumns(
            {"block": F.pmod("draw", "blocks"), "size": F.col("doc.size")}
        )
        balanced = materialize(
            partitioned.groupBy("stratum", "block").applyInArrow(
                _balance_block, partitioned.schema
            )
        )
        is_decided = F.col("chance").isin(0.0, 1.0)
        decided.append(
            balanced.filter(is_decided).withColumn(
                "copies", F.col("copies") + F.col("chance").cast("long")
            )
        )
        units = balanced.filter(~is_decided).withColumn(
            "n_open", F.col("blocks") * LANDING_UNITS
        )
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "ascending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    rng = np.random.default_rng(
        np.bitwise_xor.reduce(block["draw"].to_numpy().view(np.uint64))
    )
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain fractional.

    Their sum, size-weighted sum and individual expected values are preserved. Any three units have a direction
    orthogonal to both balancing constraints. All triples move along theirs simultaneously, each until one of its
    probabilities reaches 0 or 1. The sign of the step is chosen at random so that the expected step is zero.
    """
    probs = probs.copy()
    while (n_excess := len(undecided := np.flatnonzero(probs % 1)) - LANDING_UNITS) > 0:
        triples = undecided[: 3 * min(n_excess, len(undecided) // 3)].reshape(-1, 3)
        current = probs[triples]
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            forward_step = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward_step = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(current)) * (forward_step + backward_step) < backward_step,
            forward_step,
            -backward_step,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _EPSILON,
            np.abs(updated.round()),
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search, minimizing the error in total size and document count."""
    probs, undecided = probs.copy(), np.flatnonzero(probs % 1)
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deviations = outcomes - probs[undecided]
    scaled_count_error = (
        deviations.sum(axis=1) * _WORDS_PER_DOCUMENT_OFF * (sizes.mean() + 1)
    )
    probs[undecided] = outcomes[
        np.argmin(np.hypot(deviations @ sizes[undecided], scaled_count_error))
    ]
    return probs
