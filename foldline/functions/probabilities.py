"""Convert raw network outputs to probabilities, losses and ranked classes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.numeric import is_finite

# Added to the softmax denominator in serving, but not in evaluation.
SERVING_EPSILON = 1e-12


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``func``. Inlined in an array lambda, it would run once per element."""
    return F.transform(F.array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _shifted_exponentials(logits: Column) -> Column:
    max_logit = F.array_max(logits).cast("double")
    return _evaluate_once(
        max_logit, lambda shift: F.transform(logits, lambda logit: F.exp(logit - shift))
    )


def all_finite(values: Column) -> Column:
    """Check that an array is non-null, non-empty and contains no null, NaN or infinity."""
    # When the search value is absent, array_contains returns null if and only if the array contains a null.
    has_no_nulls = F.array_contains(
        values, F.lit(float("nan")).cast("float")
    ).isNotNull()
    return (
        is_finite(F.array_max(values)) & is_finite(F.array_min(values)) & has_no_nulls
    )


def softmax(logits: Column, epsilon: float = 0.0) -> Column:
    """Compute class probabilities in double precision. Numerically stable for logits of any magnitude."""
    return _evaluate_once(
        _shifted_exponentials(logits),
        lambda exps: _evaluate_once(
            _array_sum(exps) + epsilon,
            lambda total: F.transform(exps, lambda x: x / total),
        ),
    )


def to_probabilities(
    outputs: Column, output_is_logits: bool = True, epsilon: float = 0.0
) -> Column:
    """Apply softmax to logits, or pass the outputs through if they are already probabilities."""
    return (
        softmax(outputs, epsilon) if output_is_logits else outputs.cast("array<double>")
    )


def cross_entropy(
    outputs: Column, label: Column, output_is_logits: bool = True
) -> Column:
    """Compute the label's negative log probability. For logits, it stays finite even if the probability underflows."""
    label_output = F.get(outputs, label).cast("double")
    if not output_is_logits:
        return F.when(label_output == 0, float("inf")).otherwise(-F.log(label_output))
    return F.log(_array_sum(_shifted_exponentials(outputs))) + (
        F.array_max(outputs) - label_output
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def top_k_class_ids(values: Column, k: int) -> Column:
    """Return the ids of the ``k`` largest values, breaking ties by lowest id. ``k`` is clamped to 1..array length."""
    sort_keys = F.transform(
        values,
        lambda value, index: F.struct((-value).alias("rank"), index.alias("class_id")),
    )
    return F.slice(F.sort_array(sort_keys), 1, max(1, k))["class_id"]


def class_name(names: Column, class_id: Column) -> Column:
    """Look up the class name, falling back to the id as a string if ``names`` is null or too short."""
    return F.coalesce(F.get(names, class_id), class_id.cast("string"))


def labelled(class_ids: Column, probs: Column, names: Column) -> Column:
    """Return a (class_id, class_name, prob) struct for each class id, preserving order."""

    def build_entry(class_id: Column, values: Column) -> Column:
        name = class_name(names, class_id)
        return F.struct(
            class_id.alias("class_id"),
            name.alias("class_name"),
            values[class_id].alias("prob"),
        )

    return _evaluate_once(
        probs,
        lambda values: F.transform(
            class_ids, lambda class_id: build_entry(class_id, values)
        ),
    )
