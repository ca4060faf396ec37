"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory is not atomic, and it destroys a table that the same job is reading. Instead, every
write goes to a new directory, and a small numbered commit file then lists the directories that make up the table::

    <table>/_commits/0000000007.json
    <table>/data/<write>/part=<partition>/*.parquet

A job that fails before committing leaves the table unchanged, and a DataFrame keeps reading the snapshot it was
created from. This module never deletes data; see :meth:`Table.superseded`. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.rows import (
    conform_to_schema,
    distinct_values,
    create_literal_df,
    union_all,
)
from flightmart.schemas import Columns, to_ddl
from flightmart.sources.filesystem import Folder, escape_glob
from flightmart.sources.scratch import PARQUET_OPTIONS, ScratchDir

UNDATED = "undated"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


def by_month(column: str) -> str:
    """Return a SQL expression that partitions by the month of a date column."""
    return f"coalesce(left(cast({column} as string), 7), '{UNDATED}')"


def by_day(column: str) -> str:
    """Return a SQL expression that partitions by day, for feeds where rewriting a month is too expensive."""
    return f"coalesce(cast({column} as string), '{UNDATED}')"


def with_buckets(partition_by: str, column: str, num_buckets: int) -> str:
    """Extend a partition expression to split each partition into hash buckets on a column."""
    return (
        f"concat({partition_by}, '_', pmod(hash({column}), {num_buckets}))"
        if num_buckets > 1
        else partition_by
    )


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        partition_by: a SQL expression that evaluates to each row's non-empty partition name.
        folders: the directory of each partition, relative to the table path.
        appended: additional directories per partition, written by appends.
        adopted: the path of external Parquet data that the table was initialized from.
        withdrawn: partitions whose rows in the external data are logically deleted.
        notes: metadata that writers commit with their data, such as the last batch applied.
    """

    version: int
    columns: Columns
    partition_by: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    appended: Mapping[str, Sequence[str]] = field(default_factory=dict)
    adopted: str | None = None
    withdrawn: Collection[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def with_columns(self, extra: Columns) -> "Commit":
        return replace(self, columns={**self.columns, **extra})

    def without(self, partitions: Collection[str]) -> "Commit":
        dropped = set(partitions)
        return replace(
            self,
            folders={
                name: folder
                for name, folder in self.folders.items()
                if name not in dropped
            },
            appended={
                name: folders
                for name, folders in self.appended.items()
                if name not in dropped
            },
            withdrawn=sorted(dropped.union(self.withdrawn)) if self.adopted else (),
        )

    def written(self) -> dict[str, list[str]]:
        """Map each written partition to all of its directories, including appended ones."""
        base = {name: [folder] for name, folder in self.folders.items()}
        return base | {
            name: [*base.get(name, ()), *folders]
            for name, folders in self.appended.items()
        }


class Table:
    """A versioned table at ``path``. Each method operates on the latest version at the time of the call."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._has_version(1)

    def current(self) -> Commit:
        """Return the latest commit, using binary search because streaming creates too many to list each time."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        upper = 2
        while self._has_version(upper):
            upper *= 2
        next_version = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not self._has_version(n),
        )
        return Commit(
            **json.loads(self._commits.read_text(_commit_file_name(next_version - 1)))
        )

    def create(
        self, schema: Columns, partition_by: str | None = None, adopt: str | None = None
    ) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        The table starts empty, or with the Parquet data at ``adopt``, which is read in place and never modified.
        """
        if self.exists():
            return False
        self._commit(
            Commit(
                0,
                dict(schema),
                partition_by,
                adopted=adopt and Folder(self.spark, adopt).resolve(),
            )
        )
        return True

    def read(
        self, partitions: Collection[str] | None = None, commit: Commit | None = None
    ) -> DataFrame:
        """Read the table as of ``commit`` (the latest by default), optionally limited to ``partitions``."""
        commit = commit or self.current()
        partition_folders = commit.written()
        selected = (
            partition_folders
            if partitions is None
            else sorted(partition_folders.keys() & partitions)
        )
        paths = [
            f"{self.path}/{folder}"
            for name in selected
            for folder in partition_folders[name]
        ]
        dfs = [self._scan(commit, paths)] if paths else []
        if commit.adopted:
            external_df = self._scan(commit, [commit.adopted])
            if commit.withdrawn:
                external_df = external_df.where(
                    ~F.expr(commit.partition_by).isin(*commit.withdrawn)
                )
            if partitions is not None:
                external_df = external_df.where(
                    F.expr(commit.partition_by).isin(*partitions)
                )
            dfs.append(external_df)
        return (
            union_all(dfs) if dfs else create_literal_df(self.spark, [], commit.columns)
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table in one commit."""
        commit = self.current()
        folders = self._write(df, commit, rebalance=True)
        self._commit(
            replace(
                commit,
                folders=folders,
                appended={},
                adopted=None,
                withdrawn=(),
                notes=notes,
            )
        )

    def replace_partitions(
        self, df: DataFrame, *, rebalance: bool = True, **notes: Any
    ) -> None:
        """Add or overwrite the partitions present in ``df`` in one commit (dynamic partition overwrite).

        Rebalancing produces evenly sized files and spreads a large partition across many tasks. Disable it
        to avoid the shuffle when the rows are already clustered by partition.
        """
        commit = self.current()
        new_folders = self._write(df, commit, rebalance)
        retained = commit.without(new_folders)
        self._commit(
            replace(
                retained,
                folders={**retained.folders, **new_folders},
                notes={**commit.notes, **notes},
            )
        )

    def append(
        self,
        df: DataFrame,
        partitions_to_drop: Collection[str] = (),
        *,
        rebalance: bool = True,
        extra: Columns | None = None,
        **notes: Any,
    ) -> None:
        """Append rows without rewriting existing data, first dropping ``partitions_to_drop`` in the same commit.

        Args:
            rebalance: see :meth:`replace_partitions`.
            extra: additional columns to store with these rows, visible only through :meth:`Commit.with_columns`.
        """
        commit = self.current().without(partitions_to_drop)
        new_folders = self._write(df, commit.with_columns(extra or {}), rebalance)
        appended = {
            name: [*commit.appended.get(name, ()), folder]
            for name, folder in new_folders.items()
        }
        self._commit(
            replace(
                commit,
                appended={**commit.appended, **appended},
                notes={**commit.notes, **notes},
            )
        )

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update to ``notes``."""
        commit = self.current()
        self._commit(replace(commit, notes={**commit.notes, **notes}))

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop partitions from the table in one commit."""
        commit = self.current()
        if commit.adopted or not commit.written().keys().isdisjoint(partitions):
            self._commit(commit.without(partitions))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return distinct_values(df, F.expr(self.current().partition_by))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite only the partitions affected by ``changes_df``, using ``merge_fn(existing_df, changes_df)``."""
        with ScratchDir(self.spark) as scratch:
            changes_df = scratch.keep(changes_df)
            self.replace_partitions(
                merge_fn(self.read(self.partitions_of(changes_df)), changes_df), **notes
            )

    def superseded(self) -> list[str]:
        """List the data directories that the latest version does not reference.

        A retention job may delete them while no writer is active, once readers of older versions have finished.
        """
        referenced = {
            folder
            for folders in self.current().written().values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        unreferenced = []
        for write_dir in self._children("data"):
            candidates = (
                self._children(write_dir, f"{_PARTITION_COLUMN}=")
                if write_dir in referenced_parents
                else [write_dir]
            )
            unreferenced += [
                f"{self.path}/{folder}"
                for folder in candidates
                if folder not in referenced
            ]
        return unreferenced

    def _scan(self, commit: Commit, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(commit.columns)).parquet(
            *map(escape_glob, paths)
        )

    def _write(self, df: DataFrame, commit: Commit, rebalance: bool) -> dict[str, str]:
        write_dir = f"data/{uuid4().hex}"
        partition_cols = (
            {_PARTITION_COLUMN: F.expr(commit.partition_by)}
            if commit.partition_by
            else {}
        )
        output_df = conform_to_schema(df, commit.columns).withColumns(partition_cols)
        if rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        output_df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(
            f"{self.path}/{write_dir}"
        )
        if not partition_cols:
            return {_UNPARTITIONED: write_dir}
        partition_folders = self._children(write_dir, f"{_PARTITION_COLUMN}=")
        return dict(
            sorted(
                (unquote(folder.partition("=")[2]), folder)
                for folder in partition_folders
            )
        )

    def _children(self, folder: str, prefix: str = "") -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in names if name.startswith(prefix)]

    def _has_version(self, version: int) -> bool:
        return self._commits.contains(_commit_file_name(version))

    def _commit(self, pending_commit: Commit) -> None:
        """Publish ``pending_commit`` as the version after its base version, failing if that already exists."""
        commit = replace(pending_commit, version=pending_commit.version + 1)
        self._commits.publish_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit), indent=1)
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
