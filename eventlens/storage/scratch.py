"""Scratch directories on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from eventlens.session import is_local
from eventlens.storage.files import Location

_current_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")
_folders_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing `scratch_scope` ends or, outside of one, until the application does.
    """
    scratch_dir = Location(
        spark, f"{_get_checkpoint_root(spark)}/eventlens-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    _current_scope.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so that streaming jobs do not accumulate them."""
    scratch_dirs: list[Location] = []
    token = _current_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing broadcast joins.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/rows")
    materialized_df = (
        (session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(f"{scratch_dir}/rows")
    )
    _folders_by_df[materialized_df] = scratch_dir
    return materialized_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by this module. They must not be read afterwards."""
    for table in tables:
        Location(table.sparkSession, _folders_by_df.pop(table)).remove()


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and also return the aggregate ``measure``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]


def checkpoint_with_metric(
    rows: DataFrame, measure: Column
) -> tuple[DataFrame, object]:
    """Like `materialize_measured`, but use a Spark checkpoint, which is faster but does not record the actual size."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(_get_checkpoint_root(rows.sparkSession))
    observation = Observation()
    checkpointed_df = rows.observe(observation, measure.alias("measure")).checkpoint()
    _folders_by_df[checkpointed_df] = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df, observation.get["measure"]


def _get_checkpoint_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Location(spark, f"{tempfile.gettempdir()}/eventlens-{uuid.uuid4().hex}")
    temp_dir.create_temporary()
    spark_context.setCheckpointDir(temp_dir.path)
    return spark_context.getCheckpointDir()
