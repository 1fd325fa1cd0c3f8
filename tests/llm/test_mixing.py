from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldline.llm import queries
from foldline.llm.mixing import (
    LANDING_UNITS,
    MixConfig,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    explode_copies,
)
from tests.llm.texts import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, split_words
from tests.support import assert_rows_equal, make_df, load


def redistribute_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def expected_targets(rows: list[tuple]) -> list[tuple]:
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes)
    return [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    sizes = np.append(rng.integers(0, 500, 50), [7] * 10).astype(float)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert (
        np.count_nonzero(samples % 1, axis=1) <= LANDING_UNITS
    ).all() and 0 <= samples.min() <= samples.max() <= 1
    assert abs(samples.mean(axis=0) - probabilities).max() < 0.05


def test_landing_phase_minimizes_balancing_error():
    assert run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([9, 10, 20, 30, 40, 9.0])
    ).tolist() == [1, 0, 1, 1, 0, 0]


@pytest.mark.parametrize("block_units", [2048, 100])
def test_balances_token_and_document_counts_for_any_block_size(spark, block_units):
    docs_df = spark.range(4000).selectExpr(
        "id as doc_id",
        "'' as text",
        "if(id % 4 = 0, 'small', 'large') as source",
        "pmod(hash(id), 300) as tokens",
    )
    weights_df = make_df(
        spark, "source string, weight double", [("small", 1.0), ("large", 1.0)]
    )
    config = MixConfig(total=0.8, max_epochs=3, block_units=block_units)
    mixed_rows, repartitioned_rows = (
        mix_sources(
            docs_df.repartition(n), weights_df, config, F.col("tokens")
        ).collect()
        for n in (1, 5)
    )
    assert_rows_equal(mixed_rows, repartitioned_rows)
    for source, copies in (("small", {1, 2}), ("large", {0, 1})):
        rows = [row for row in mixed_rows if row.source == source]
        assert {row.copies for row in rows} == copies
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) < 20
        assert (
            abs(
                sum(row.copies for row in rows)
                - len(rows) * rows[0].target / rows[0].source_size
            )
            < 3
        )


def test_excludes_sources_without_positive_weight_and_enforces_max_epochs(spark):
    docs_df = corpus(spark, ["one two"] * 9)
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("s0", 1.0), ("s1", -1.0), ("unused", 5.0)],
    )
    mixed_df = explode_copies(
        mix_sources(docs_df, weights_df, MixConfig(total=5, max_epochs=2))
    )
    assert_rows_equal(mixed_df.select("doc_id"), [(0,), (3,), (6,)] * 2)


def test_distributes_copies_across_duplicate_rows(spark):
    docs_df = make_df(
        spark, "doc_id long, text string, source string", [(1, "a b", "s")] * 10
    )
    mixed_df = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [1.0]),
        MixConfig(total=1.5, max_epochs=2),
    )
    assert_rows_equal(mixed_df.select("copies"), [(1,), (2,)] * 5)


def test_sample_sources_meet_targets_within_tolerance(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in load(medium_data, "documents")
    ]
    assert_rows_equal([row[:4] for row in rows], expected_targets(docs))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in {(row.source, row.target) for row in rows}:
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.02
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_corpus(spark)
    empty_df = corpus(spark, [])
    mixed_df = mix_sources(
        edge_case_df,
        assign_cyclic_weights(edge_case_df, queries.SOURCE_WEIGHTS),
        queries.TRAINING_MIX,
    )
    expected = expected_targets([(row[0], row[1], row[3]) for row in EDGE_CASE_ROWS])
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert {row.copies for row in mixed_df.select("copies").collect()} <= {0, 1, 2}
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1.0])).collect() == []
