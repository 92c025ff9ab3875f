"""Output tables and state that a job reads and writes while processing a micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_concurrently
from eventlens.storage.tables import TOMBSTONE_COLUMN, Table
from eventlens.streaming import journal
from eventlens.streaming.journal import Revision, RecomputeScope

Outputs = dict[str, DataFrame]

MIN_EVENT_TIME = -(2**62)
MAX_OUTPUT_DEPTH = 256
MAX_CARRY_DEPTH = 30


@dataclass
class JobFolder:
    """A job's output folder: one table per named output, plus a ``checkpoint`` folder with the state to resume from."""

    spark: SparkSession
    path: str
    _tables: dict[str, Table] = field(default_factory=dict)

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.path}/{name}")
        return self._tables[name]

    def write(
        self, outputs: Outputs, commit: Callable[[Table, DataFrame], None]
    ) -> None:
        """Commit the outputs to their tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(commit, self.table(name), df) for name, df in outputs.items()),
        )


@dataclass(frozen=True)
class CarryoverState:
    """Rows carried over between micro-batches, and the event time up to which results are published (the horizon).

    A micro-batch always reads the state saved by the previous one, so retries are idempotent.
    """

    table: Table
    number: int

    def rows(self, like: DataFrame) -> DataFrame:
        return self.table.read(before=self.number, empty_like=like)

    def horizon(self) -> int:
        return self.table.note(before=self.number).get("horizon", MIN_EVENT_TIME)

    def save(
        self, df: DataFrame, horizon: int, additions: DataFrame | None = None
    ) -> None:
        """Save ``df`` as the state for the next micro-batch.

        Jobs that filter out expired rows on read also pass ``additions``. Usually only those rows are then
        written, so the cost scales with the size of the micro-batch rather than the size of the state.
        """
        metadata = {"horizon": horizon}
        if additions is not None and self.table.depth(self.number) < MAX_CARRY_DEPTH:
            self.table.append(additions, self.number, metadata)
        else:
            self.table.replace(df, self.number, metadata)
        self.table.drop_own_superseded(before=self.number)


@dataclass(frozen=True)
class MicroBatch:
    """Commits writes under the micro-batch ID, so they are idempotent across restarts."""

    folder: JobFolder
    number: int

    def append(self, outputs: Outputs) -> None:
        self.folder.write(outputs, partial(Table.append, number=self.number))

    def upsert(self, outputs: Outputs, keys: list[str]) -> None:
        self.folder.write(outputs, partial(Table.upsert, keys=keys, number=self.number))

    def revise(
        self, revision: Revision, transform: Callable[[DataFrame], Outputs]
    ) -> None:
        """Diff the results of ``transform`` before and after this micro-batch; upsert new rows, retract stale ones."""
        changes = transform(revision.after)
        if revision.before is not None:
            changes = {
                name: _compute_changelog(before, changes[name])
                for name, before in transform(revision.before).items()
            }

        def commit(table: Table, changes_df: DataFrame) -> None:
            table.upsert(
                changes_df, changes_df.drop(TOMBSTONE_COLUMN).columns, self.number
            )

        self.folder.write(changes, commit)

    def record(self, name: str, df: DataFrame, scope: RecomputeScope) -> Revision:
        """Append rows to a journal and return the affected part of it."""
        return journal.extend(
            self._tidy(f"checkpoint/journal/{name}"), self.number, df, scope
        )

    def published(self, name: str, like: DataFrame) -> DataFrame:
        """Read an output table as of the previous micro-batch."""
        return self._tidy(name).read(before=self.number, empty_like=like)

    def carry(self, name: str) -> CarryoverState:
        return CarryoverState(
            self.folder.table(f"checkpoint/carried/{name}"), self.number
        )

    def _tidy(self, name: str) -> Table:
        """Return a table, compacting it when its depth exceeds `MAX_OUTPUT_DEPTH` to keep reads fast."""
        table = self.folder.table(name)
        if table.depth() > MAX_OUTPUT_DEPTH:
            table.compact()
        return table


def _compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose count changed: once per copy in ``after``, or once with `TOMBSTONE_COLUMN` set if deleted."""
    combined = before.withColumn("_now", F.lit(False)).unionByName(
        after.withColumn("_now", F.lit(True))
    )
    counts = combined.groupBy(*after.columns).agg(
        F.count_if("_now").alias("_copies"), F.count("*").alias("_both")
    )
    after_count = F.col("_copies").cast("int")
    is_tombstone = F.explode(
        F.array_repeat(after_count == 0, F.greatest(after_count, F.lit(1)))
    )
    return counts.filter(2 * after_count != F.col("_both")).select(
        *after.columns, is_tombstone.alias(TOMBSTONE_COLUMN)
    )
