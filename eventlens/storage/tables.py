"""Result tables stored as Parquet directories and modified only through atomic, numbered commits.

A commit is written to a hidden staging directory and renamed into place, so readers never see a partial
commit and existing data is never overwritten. ``batch=N`` inserts, updates or deletes rows; ``snapshot=N``
contains the full table as of N. Writing a commit that already exists is a no-op, which makes
micro-batch retries idempotent.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.storage.files import Location

TOMBSTONE_COLUMN = "_withdrawn"

_COMMIT_NAME_PATTERN = re.compile(r"(batch|snapshot)=(\d+)")
_COMMIT_METADATA_FILE = "_commit.json"


class Commit(NamedTuple):
    """A commit identifier. Commits sort by number, with a snapshot after the batch of the same number."""

    number: int
    kind: str


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a table written by any job in this library."""
    return Table(spark, path).read()


class Table:
    """A versioned result table that supports a single writer and any number of concurrent readers."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.partition_by = list(partition_by)
        self._written: set[Commit] = set()

    def exists(self, before: int | None = None) -> bool:
        return bool(self._visible(before))

    def depth(self, before: int | None = None) -> int:
        """Return the number of commits a reader has to scan."""
        return len(self._visible(before))

    def read(
        self, before: int | None = None, *, empty_like: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, or the latest one numbered below ``before``.

        If there are no commits, return an empty DataFrame with the schema of ``empty_like``, or raise if it is None.
        """
        commits = self._visible(before)
        if not commits:
            if empty_like is None:
                raise FileNotFoundError(f"{self.folder.path} holds no committed rows")
            return empty_like.limit(0)
        metadata = self._describe(commits[-1])
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        snapshot, batches = (
            self._scan(commits, kind, schema) for kind in ("snapshot", "batch")
        )
        if keys and batches is not None:
            latest_batch_per_key = batches.groupBy(F.struct(*keys).alias("_key")).agg(
                F.max("batch").alias("_newest")
            )
            keys_match = F.struct(*keys) == F.col("_key")
            batches = batches.filter(~F.col(TOMBSTONE_COLUMN))
            batches = batches.join(
                latest_batch_per_key,
                keys_match & (F.col("batch") == F.col("_newest")),
                "left_semi",
            )
            if snapshot is not None:
                snapshot = snapshot.join(latest_batch_per_key, keys_match, "left_anti")
        dfs = [df.select(*schema.names) for df in (snapshot, batches) if df is not None]
        return reduce(DataFrame.unionByName, dfs)

    def read_commit(self, number: int) -> DataFrame | None:
        """Return the rows inserted or updated by commit ``number``, or None if it does not exist."""
        for kind in ("batch", "snapshot"):
            commit = Commit(number, kind)
            if Location(self.spark, self._path(commit)).exists():
                schema = StructType.fromJson(self._describe(commit)["schema"])
                return (
                    self._scan([commit], kind, schema)
                    .filter(~F.col(TOMBSTONE_COLUMN))
                    .select(*schema.names)
                )
        return None

    def changes(self, after: int = -1) -> DataFrame:
        """Return the change feed of commits numbered above ``after``, for incremental consumers.

        Each row has its ``commit`` number and a `TOMBSTONE_COLUMN` flag that distinguishes deletes from upserts.
        A snapshot contributes all of its rows, unless it only compacts earlier commits.
        """
        commits = self._commits()
        commits_by_number = {commit.number: commit for commit in reversed(commits)}
        schema = StructType.fromJson(self._describe(commits[-1])["schema"])
        scans = {
            kind: self._scan(list(commits_by_number.values()), kind, schema)
            for kind in ("snapshot", "batch")
        }
        dfs = [
            scan.withColumnRenamed(kind, "commit")
            for kind, scan in scans.items()
            if scan is not None
        ]
        change_feed = reduce(DataFrame.unionByName, dfs).filter(F.col("commit") > after)
        return change_feed.select("commit", TOMBSTONE_COLUMN, *schema.names)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Stream the rows appended to the table. The table need not exist yet."""
        return self.spark.readStream.schema(schema).parquet(
            f"{self.folder.path}/batch=*", recursiveFileLookup=True
        )

    def note(self, before: int | None = None) -> dict:
        """Return the custom metadata that the writer stored with the latest commit."""
        commits = self._visible(before)
        return self._describe(commits[-1])["note"] if commits else {}

    def next_number(self) -> int:
        """Return the default number for the next commit."""
        return max((number for number, _ in self._commits()), default=-1) + 1

    def append(
        self, df: DataFrame, number: int | None = None, note: dict | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self._commit("batch", df, number, (), note)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        number: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching ``keys`` and keeping the rest.

        A row whose optional `TOMBSTONE_COLUMN` is true deletes the matching rows and is not inserted.
        """
        if self.exists(number):
            self._commit("batch", df, number, keys, note)
        else:
            active_df = (
                df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
                if TOMBSTONE_COLUMN in df.columns
                else df
            )
            self._commit(
                "snapshot", active_df.drop(TOMBSTONE_COLUMN), number, keys, note
            )

    def replace(
        self, df: DataFrame, number: int | None = None, note: dict | None = None
    ) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._commit("snapshot", df, number, (), note)

    def compact(self) -> None:
        """Compact existing commits into one snapshot to speed up reads without changing the data."""
        before = self.next_number()
        df = self.read(before)
        metadata = self._describe(self._visible(before)[-1])
        self.partition_by = metadata["partition_by"]
        self._commit("snapshot", df, before - 1, metadata["keys"], metadata["note"])

    def superseded(self) -> list[str]:
        """Return the commit directories that new readers no longer need. A retention policy may delete them."""
        visible_commits = set(self._visible())
        return [
            self._path(commit)
            for commit in self._commits()
            if commit not in visible_commits
        ]

    def drop_own_superseded(self, before: int) -> None:
        """Delete commits written by this instance that are not needed for reads as of ``before`` or later."""
        visible_commits = self._visible(before)
        for commit in [
            commit
            for commit in self._written
            if visible_commits and commit < visible_commits[0]
        ]:
            Location(self.spark, self._path(commit)).remove()
            self._written.remove(commit)

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        number: int | None,
        keys: Sequence[str],
        note: dict | None,
    ) -> None:
        commit = Commit(self.next_number() if number is None else number, kind)
        target = Location(self.spark, self._path(commit))
        if target.exists():
            return
        rebalanced_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        metadata = {
            "schema": df.drop(TOMBSTONE_COLUMN).schema.toNullable().jsonValue(),
            "keys": list(keys),
            "partition_by": self.partition_by,
            "note": note or {},
        }
        with target.staged() as staging:
            rebalanced_df.write.partitionBy(*self.partition_by).parquet(staging.path)
            (staging / _COMMIT_METADATA_FILE).create_text(json.dumps(metadata))
        self._written.add(commit)

    def _commits(self) -> list[Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return sorted(Commit(int(match[2]), match[1]) for match in matches)

    def _visible(self, before: int | None = None) -> list[Commit]:
        """Return the latest snapshot, if any, and all subsequent batch commits."""
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.number < before
        ]
        start = max(
            (
                index
                for index, commit in enumerate(commits)
                if commit.kind == "snapshot"
            ),
            default=0,
        )
        return commits[start:]

    def _path(self, commit: Commit) -> str:
        return f"{self.folder.path}/{commit.kind}={commit.number}"

    def _describe(self, commit: Commit) -> dict:
        return json.loads(
            Location(
                self.spark, f"{self._path(commit)}/{_COMMIT_METADATA_FILE}"
            ).read_text()
        )

    def _scan(
        self, commits: list[Commit], kind: str, schema: StructType
    ) -> DataFrame | None:
        paths = [self._path(commit) for commit in commits if commit.kind == kind]
        if not paths:
            return None
        read_schema = (
            StructType(list(schema.fields))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(kind, "long")
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.withColumn(TOMBSTONE_COLUMN, F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
