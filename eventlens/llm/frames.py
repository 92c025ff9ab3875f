"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import doc_id, text_or_empty
from eventlens.storage.scratch import materialize_measured

BROADCAST_BYTES = 48 * 2**20
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 32


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its estimated size is at most `BROADCAST_BYTES`.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    materialized_df, size_bytes = materialize_measured(df, F.sum(row_bytes))
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns ``keys`` using null-safe equality. Supports inner and left joins."""
    right_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` columns, which distinguish documents even when their IDs are null or duplicated."""
    return [doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def pack_rows(documents: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so that ``columns`` can be added without name collisions."""
    return documents.select(F.struct("*").alias("row"), *columns)


def sample_texts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``text`` values per ``label``, along with their sampling key ``draw``.

    The key is a hash of the text, so the sample is deterministic. Before the shuffle, rows are prefiltered to somewhat
    more than ``sample_size`` distinct texts, so a label that is mostly duplicates still gets a full sample.
    """
    counts = prepare_lookup_table(
        labelled_df.groupBy("label").agg(
            F.approx_count_distinct("text").alias("available")
        )
    )
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    prefiltered_df = null_safe_join(labelled_df, counts, ["label"]).filter(
        draw * F.col("available") < 1.5 * sample_size + 32
    )
    distinct_df = prefiltered_df.select("label", "text", draw.alias("draw")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    return (
        distinct_df.withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .drop("place")
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as their output table is written, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
