"""Parquet tables with atomic commits, safe against interrupted writes.

Every write goes to a new directory ``commit=<n>`` and becomes visible only once its marker file exists, so readers
never see a partial write. Each commit stores a manifest of the active commits, and a version hint points to the
latest commit, so readers don't need to list the table's history. When enough commits accumulate at one level, they
are compacted into a single commit at the next level. After n writes, the table therefore spans about log n
directories, and each row has been rewritten about log n times.

Data written by earlier jobs is never overwritten or deleted: ``list_obsolete_commits`` lists inactive directories
for the storage retention policy to handle. A table supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldline.sources.folders import Folder

_MARKER = "_COMMITTED"
_LIVE = "_LIVE"
_HINT = "_NEWEST"
_DELETED = "_deleted"
_MAX_IN_LIST_VALUES = 1000
_MERGED_AT_ONCE = 8
# For rows containing weights or tensors: check page sizes often, keep row groups small, disable dictionary encoding.
_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
}


class _Commit(NamedTuple):
    name: str
    # Whether the commit contains updates or deletes by key, rather than only appended rows.
    changes: bool
    # Compaction level: the number of times its rows have been compacted.
    level: int


@dataclass
class StoredTable:
    """A Parquet table stored under ``path``.

    ``partition_by`` columns become partition directories. With ``sort_by``, each write is rebalanced into evenly
    sized files and sorted so that scans can skip row groups; otherwise the input's partitioning is preserved.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    wide_rows: bool = False

    def __post_init__(self):
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._written_here = []

    def exists(self) -> bool:
        return bool(_list_active_commits(self.spark, self.path))

    def read(self, where: Column | bool = True) -> DataFrame:
        """Read the current snapshot. ``where`` is pushed down, so it may only use columns immutable for a key."""
        commits = _list_active_commits(self.spark, self.path)
        if not commits:
            return empty_table(self.spark, self.schema)
        return (
            self._scan(commits, where)
            .filter(F.col(_DELETED).isNull())
            .select(*self.schema.names)
        )

    def near(self, rows: DataFrame, *columns: str) -> Column | bool:
        """Build a predicate that prunes files containing none of the ``columns`` values found in ``rows``."""
        return build_pruning_filter(rows, *columns) if self.exists() else True

    def within(self, rows: DataFrame, column: str) -> Column | bool:
        """Build a predicate that prunes files outside the min/max range of ``column`` in ``rows``."""
        if not self.exists():
            return True
        bounds = rows.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        low, high = (
            F.lit(bound).cast(self.schema[column].dataType) for bound in bounds
        )
        return F.col(column).between(low, high) | F.col(column).isNull()

    def matching(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the stored rows whose ``column`` value appears in ``rows``."""
        return self.read(self.near(rows, column)).join(
            rows.select(column).distinct(), column, "left_semi"
        )

    def unseen(self, rows: DataFrame, where: Column | bool = True) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. ``where`` limits the scan for existing keys."""
        return rows.join(
            self.read(where).select(*self.key), list(self.key), "left_anti"
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(self._conformed(rows), beside=[])

    def append(self, rows: DataFrame) -> None:
        self._extend(self._conformed(rows), changes=False)

    def append_new(self, rows: DataFrame, where: Column | bool = True) -> None:
        """Deduplicate ``rows`` by key and append only new keys, which makes the load idempotent."""
        self.append(self.unseen(rows.dropDuplicates(list(self.key)), where))

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert or update ``rows`` by key. Keys in ``replacing`` that are absent from ``rows`` are deleted."""
        if not self.exists():
            self.replace(rows)
            return
        changes = self._conformed(rows)
        if replacing is not None:
            deletes = self._conformed(replacing).join(
                changes, list(self.key), "left_anti"
            )
            changes = changes.unionByName(
                deletes.withColumn(_DELETED, F.lit(True)), allowMissingColumns=True
            )
        self._extend(changes, changes=True)

    def compact(self) -> None:
        """Rewrite the table as a single commit to avoid merging commits on read."""
        self.replace(self.read())

    def discard_own_obsolete_commits(self) -> None:
        """Delete the commit directories written by this instance that have since been superseded."""
        active_names = {
            commit.name for commit in _list_active_commits(self.spark, self.path)
        }
        for name in [name for name in self._written_here if name not in active_names]:
            Folder(self.spark, f"{self.path}/{name}").discard()
            self._written_here.remove(name)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *[
                f"cast(`{field.name}` as {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )

    def _scan(
        self, commits: Sequence[_Commit], where: Column | bool = True
    ) -> DataFrame:
        """Return the latest version of each row in ``commits``, including tombstones."""
        read_schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add("commit", "long")
        )
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        rows = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .filter(F.lit(where))
        )
        if not any(commit.changes for commit in commits):
            return rows.select(*self.schema.names, _DELETED)
        latest_version = F.max_by(
            F.struct(*self.schema.names, _DELETED), "commit"
        ).alias("newest")
        return rows.groupBy(*self.key).agg(latest_version).select("newest.*")

    def _extend(self, rows: DataFrame, changes: bool) -> None:
        active = self._commit(
            rows, _list_active_commits(self.spark, self.path), changes
        )
        while (
            len(active) >= _MERGED_AT_ONCE
            and active[-_MERGED_AT_ONCE].level == active[-1].level
        ):
            older, newer = active[:-_MERGED_AT_ONCE], active[-_MERGED_AT_ONCE:]
            merged = (
                self._scan(newer)
                if self.sort_by
                else self._scan(newer).hint("rebalance", *self.partition_by)
            )
            active = self._commit(
                merged,
                older,
                any(commit.changes for commit in newer),
                active[-1].level + 1,
            )

    def _commit(
        self,
        rows: DataFrame,
        beside: list[_Commit],
        changes: bool = False,
        level: int = 0,
    ) -> list[_Commit]:
        """Commit ``rows``, retaining only the existing commits in ``beside``, and return the active commits."""
        if self.sort_by:
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        table = Folder(self.spark, self.path)
        number = _get_latest_commit_number(table) + 1
        name = _commit_name(number)
        writer = rows.write.partitionBy(*self.partition_by).options(
            **(_WIDE_ROW_OPTIONS if self.wide_rows else {})
        )
        writer.mode("errorifexists").parquet(f"{self.path}/{name}")
        self._written_here.append(name)
        active = [*beside, _Commit(name, changes, level)]
        commit_dir = Folder(self.spark, f"{self.path}/{name}")
        commit_dir.write(_LIVE, json.dumps(active))
        # Write the hint before the marker: it may be ahead of the latest completed commit, but never behind it.
        table.write(_HINT, json.dumps({"commit": number}))
        commit_dir.mark(_MARKER)
        return active


def build_pruning_filter(rows: DataFrame, *columns: str) -> Column:
    """Build a file-pruning predicate from the distinct values of ``columns`` in ``rows``.

    Above 1,000 distinct values it prunes nothing, so it is only a scan optimization and cannot replace a join.
    """
    distinct_rows = rows.select(*columns).distinct().take(_MAX_IN_LIST_VALUES + 1)
    predicate = F.lit(True)
    for column in columns if len(distinct_rows) <= _MAX_IN_LIST_VALUES else ():
        values = {row[column] for row in distinct_rows}
        in_list = F.col(column).isin(sorted(values - {None}))
        predicate &= (in_list | F.col(column).isNull()) if None in values else in_list
    return predicate


def read_stored(spark: SparkSession, path: str, key: Sequence[str] = ()) -> DataFrame:
    """Read a stored table's current snapshot, inferring its schema. Upserted tables require ``key``."""
    commits = _list_active_commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"Nothing has been committed to {path}.")
    if any(commit.changes for commit in commits) and not key:
        raise ValueError(
            f"{path} holds several versions of its rows, so its key must be given."
        )
    raw_df = spark.read.option("basePath", path).parquet(
        *[f"{path}/{commit.name}" for commit in commits]
    )
    return StoredTable(spark, path, raw_df.drop(_DELETED, "commit").schema, key).read()


def list_obsolete_commits(spark: SparkSession, path: str) -> list[str]:
    """List commit directories that were superseded or left incomplete by an interrupted job. Readers ignore them."""
    active_names = {commit.name for commit in _list_active_commits(spark, path)}
    return [
        folder
        for folder in Folder(spark, path).glob("commit=*")
        if folder.rsplit("/", 1)[1] not in active_names
    ]


def _commit_name(number: int) -> str:
    return f"commit={number:010d}"


def _get_latest_commit_number(table: Folder) -> int:
    """Return the highest commit number, even if incomplete. Lists directories only if the hint is unreadable."""
    try:
        number = json.loads(table.read(_HINT))["commit"] if table.exists() else 0
    except (OSError, ValueError):
        number = max(
            (int(folder.rsplit("=", 1)[1]) for folder in table.glob("commit=*")),
            default=0,
        )
    while table.has(_commit_name(number + 1)):
        number += 1
    return number


def _list_active_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """List the commits in the current snapshot, oldest first."""
    table = Folder(spark, path)
    for name in map(_commit_name, range(_get_latest_commit_number(table), 0, -1)):
        if table.has(f"{name}/{_MARKER}"):
            return [
                _Commit(*fields) for fields in json.loads(table.read(f"{name}/{_LIVE}"))
            ]
    return []


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of joins and unions."""
    columns = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
