"""Salting utilities that mitigate data skew by distributing the rows of a hot key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventlens.session import get_shuffle_partitions
from eventlens.storage.scratch import materialize

_SALTS_PER_TASK = 4
_MAX_SALTS = 1024
_HEAVY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_MOST_HEAVY_KEYS = 10_000


def compute_salt(rows: DataFrame) -> Column:
    """Compute a salt bucket by hashing the row's content, so it is deterministic across task retries."""
    num_buckets = min(
        _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS
    )
    return F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets)).cast("int")


def group_by_salted(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` and a salt from the input partition ID, for partial aggregates that are later merged per key.

    Every task emits one sketch per key. With few keys and large sketches, a single-stage merge
    would shuffle the sketches of all tasks to one reducer.
    """
    return rows.withColumn("_part", F.spark_partition_id() % _MAX_SALTS).groupBy(
        *keys, "_part"
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], period: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of regular keys and those of hot keys, which have too many rows in some ``period`` for one task.

    Hot keys are detected by sampling and capped at the top `_MOST_HEAVY_KEYS` to bound the broadcast size. They
    are materialized, so all rows of a key land in exactly one output, even if the outputs are recomputed.
    """
    key_hash = F.xxhash64(F.struct(*keys))
    sample_df = rows.sample(_SAMPLES_PER_HOT_KEY / _HEAVY_ROWS, seed=0)
    hot_periods = (
        sample_df.groupBy(key_hash.alias("_heavy"), period)
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    ranked_keys = (
        hot_periods.groupBy("_heavy")
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"))
    )
    hot_keys = F.broadcast(
        materialize(ranked_keys.limit(_MOST_HEAVY_KEYS).select("_heavy"))
    )
    join_condition = key_hash == F.col("_heavy")
    return rows.join(hot_keys, join_condition, "left_anti"), rows.join(
        hot_keys, join_condition, "left_semi"
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join of skewed ``rows`` to a ``lookup_df`` with few rows per key.

    A lookup row is replicated only to the salt buckets that its key occupies, which limits fan-out for rare keys.
    The input rows should be distinct.
    """
    salted_df = rows.withColumn("_salt", compute_salt(rows))
    replicated_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a whole group to one task.

    Aggregates are replicated only to the salt buckets that their group occupies, which limits fan-out for
    small groups. The input rows should be distinct and their keys non-null.
    """
    salted_df = rows.withColumn("_salt", compute_salt(rows))
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated_aggregates = aggregated_df.select(
        *keys, F.explode("_salts").alias("_salt"), *aggregates
    )
    return salted_df.join(replicated_aggregates, [*keys, "_salt"]).select(
        *rows.columns, *aggregates
    )
