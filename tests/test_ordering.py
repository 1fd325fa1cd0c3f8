import random

import pytest
from pyspark.sql import functions as F

from foldline.operators.ordering import (
    Ordered,
    WindowFrame,
    running_max,
    running_min,
    total,
)
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def skewed():
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 8 + ["a", "b", ""]), n, rng.choice([None, *range(50)]))
        for n in range(900)
    ]


@pytest.mark.parametrize("many_blocks", [False, True])
def test_running_aggregates_match_brute_force(spark, skewed, request, many_blocks):
    if many_blocks:
        request.getfixturevalue("like_a_large_table")
    value = F.col("value")
    ordered = Ordered.by(
        make_df(spark, "name string, n int, value int", skewed), ["name"], [F.desc("n")]
    )
    assert (ordered.divided is not None) == many_blocks
    result = ordered.running(
        so_far=total(value),
        top=running_max(value, WindowFrame.BEFORE),
        least=running_min(value, WindowFrame.ALL),
    )
    expected = []
    for name, n, current in skewed:
        group = [
            (other_n, amount)
            for key, other_n, amount in skewed
            if key == name and amount is not None
        ]
        preceding = [amount for other_n, amount in group if other_n > n]
        expected.append(
            (
                name,
                n,
                current,
                sum(preceding) + (current or 0),
                max(preceding, default=None),
                min(a for _, a in group),
            )
        )
    assert_rows_equal(
        result.rows.select("name", "n", "value", "so_far", "top", "least"), expected
    )


def test_hot_key_is_split_across_blocks(spark, skewed, like_a_large_table):
    df = make_df(spark, "name string, n int, value int", skewed)
    for ordered in (
        Ordered.by(df, ["name"], ["n"]),
        Ordered.at_random(df, ["name"], "n", seed=1),
    ):
        max_block_size = (
            ordered.blocked.groupBy("name", "_block")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_block_size < len(skewed) / 5


def test_random_order_is_a_permutation_independent_of_partitioning(spark, skewed):
    def collect_positions(df):
        return (
            Ordered.at_random(df, ["name"], "n", seed=3)
            .numbered("position", "size")
            .collect()
        )

    df = make_df(spark, "name string, n int, value int", skewed)
    baseline = collect_positions(df)
    hot_key_rows = [row for row in baseline if row.name == "hot"]
    assert sorted(row.position for row in hot_key_rows) == list(
        range(hot_key_rows[0].size)
    )
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        assert_rows_equal(collect_positions(df.repartition(3)), baseline)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
