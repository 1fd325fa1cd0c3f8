"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.session import materialize, get_shuffle_partitions

_BROADCAST_THRESHOLD_BYTES = 16 << 20
_SALTS_PER_PARTITION = 4


class LookupTable:
    """A lookup table that measures its size once, then uses a broadcast join if small or a salted join otherwise.

    Adaptive query execution also handles skew, but it splits by compressed size rather than downstream cost.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table, self.on = materialize(table), list(on)
        size_bytes = (
            self.table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        broadcast_enabled = not table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.is_small = broadcast_enabled and size_bytes <= _BROADCAST_THRESHOLD_BYTES

    def join(
        self, df: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return the equivalent of ``df.join(table, on, how)``. ``salt_cols`` distinguish rows that share a key."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        # Fewer than `n_partitions` keys can exceed the average partition size, so only the top keys are salted.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        top_keys = materialize(
            df.groupBy(*self.on).count().orderBy(F.desc("count")).limit(n_partitions)
        )
        n_salts = F.ceil(
            _SALTS_PER_PARTITION
            * n_partitions
            * F.col("count")
            / top_keys.agg(F.max("count")).scalar()
        )
        hot_keys = F.broadcast(top_keys.select(*self.on, n_salts.alias("_salts")))
        salt_buckets = F.coalesce("_salts", F.lit(1))
        # Null keys never match the lookup table, so they can take any salt.
        has_null_key = F.array_contains(
            F.array(*[F.isnull(name) for name in self.on]), True
        )
        salt = F.when(has_null_key, F.xxhash64(*salt_cols)).otherwise(
            F.pmod(F.xxhash64(*salt_cols), salt_buckets)
        )
        salted = df.join(hot_keys, self.on, "left").withColumn("_salt", salt)
        replicated = self.table.join(hot_keys, self.on, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        # Force a sort-merge join so Spark does not broadcast based on its own, less accurate size estimate.
        salted_lookup = replicated.drop("_salts").hint("merge")
        return (
            salted.drop("_salts")
            .join(salted_lookup, [*self.on, "_salt"], how)
            .drop("_salt")
        )
