"""Salted aggregations and joins for skewed data, where a single key may hold a third of all rows.

Every row gets a salt. The other side of the join is replicated only for the salts that occur for each key, so rare
keys add little overhead, hot keys are spread over all partitions, and no skew detection or broadcast is needed.
``rows`` is read twice, so it should be materialized or cheap to recompute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.session import get_shuffle_partitions

_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 4


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    projected_df: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, keeping only groups that satisfy ``having``.

    ``projected_df`` is an optional, cheaper aggregation input: the same rows with only the required columns.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = _add_salt(rows if projected_df is None else projected_df, salt_by).groupBy(
        key
    )
    agg_df = groups.agg(*agg_exprs, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN))
    return _join_on_salted_key(
        _add_salt(rows, salt_by),
        agg_df if having is None else agg_df.filter(having),
        key,
        "inner",
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a ``lookup_df`` that has few rows per key."""
    salted_df = _add_salt(rows, salt_by)
    key_salts_df = salted_df.groupBy(key).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_on_salted_key(salted_df, lookup_df.join(key_salts_df, key), key, how)


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )


def _join_on_salted_key(
    salted_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    return salted_df.join(
        lookup_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [key, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)
