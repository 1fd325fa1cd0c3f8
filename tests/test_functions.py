import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from foldline.functions import names, numeric
from foldline.functions import probabilities as P
from tests.support import make_df


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_format_learning_rate_matches_python_repr(spark):
    rates = [
        0.0001,
        0.001,
        0.002,
        1e-05,
        2.5e-05,
        9.999e-05,
        1.0,
        120.5,
        0.1 + 0.2,
        5e-324,
        1 / 3000,
    ]
    formatted_df = make_df(spark, "rate double", [(rate,) for rate in rates]).select(
        "rate", names.format_learning_rate(F.col("rate"))
    )
    assert dict(formatted_df.collect()) == {rate: repr(rate) for rate in rates}


@pytest.mark.parametrize(
    ("config", "expected"),
    [
        ("hu=8,lr=0.0001", (8, 0.0001)),
        ("lr= 1e-05 ,hu= 16", (16, 1e-05)),
        ("hu=8.5,hu=8,lr=auto", (None, None)),
        ("hu=99999999999,lr=1d", (None, None)),
    ],
)
def test_parses_hyperparameters_from_config(value, config, expected):
    assert (
        value(names.parse_hidden_units(F.lit(config))),
        value(names.parse_learning_rate(F.lit(config))),
    ) == expected


def test_shares_have_no_floating_point_error(value):
    assert value(numeric.floor_share(F.lit(100), 0.29)) == 29
    assert (
        names.format_dataset_name("d", 0.29, {"train": 0.57, "val": 0.29, "test": 0.14})
        == "d_29%_tr57_va29_te14"
    )
    assert (
        names.experiment_name("d", datetime(2024, 1, 2, 3, 4, 5))
        == "d_2024-01-02_03-04-05"
    )


def test_softmax_is_numerically_stable_and_shift_invariant(value):
    small_logits = F.lit([1.0, 2.0, 3.0])
    large_logits = F.lit([1001.0, 1002.0, 1003.0])
    assert value(P.softmax(large_logits)) == value(P.softmax(small_logits))
    assert sum(value(P.softmax(small_logits))) == pytest.approx(1)
    assert (
        value(P.softmax(F.lit([0.0, 0.0]), P.SERVING_EPSILON)) == [1 / (2 + 1e-12)] * 2
    )
    assert value(P.cross_entropy(F.lit([-1000.0, 1000.0]), F.lit(0))) == 2000


def test_probabilities_pass_through(value):
    probs = F.lit([0.25, 0.75, 0.0])
    assert value(P.to_probabilities(probs, output_is_logits=False)) == [0.25, 0.75, 0.0]
    assert value(
        P.cross_entropy(probs, F.lit(0), output_is_logits=False)
    ) == pytest.approx(math.log(4))
    assert value(P.cross_entropy(probs, F.lit(2), output_is_logits=False)) == math.inf


@pytest.mark.parametrize(
    ("k", "expected"), [(3, [1, 2, 3]), (10, [1, 2, 3, 0]), (0, [1]), (-5, [1])]
)
def test_top_k_class_ids_clamps_k_and_breaks_ties_by_id(value, k, expected):
    assert value(P.top_k_class_ids(F.lit([0.1, 0.5, 0.2, 0.2]), k)) == expected


def test_class_name_falls_back_to_class_id(value):
    assert [value(P.class_name(F.lit(["pie", ""]), F.lit(n))) for n in range(3)] == [
        "pie",
        "",
        "2",
    ]
    assert value(P.class_name(F.lit(None).cast("array<string>"), F.lit(0))) == "0"


def test_min_max_scale_is_null_when_range_is_only_rounding_error(value):
    low = F.lit(0.3 + 0.2 + 0.1)
    high = F.lit(0.1 + 0.2 + 0.3)
    assert value(high > low) and value(numeric.min_max_scale(high, low, high)) is None
