"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.salting import compute_salt


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, with a 1-based row number in ``rank_col``.

    Spark pushes a small limit down before the shuffle, so each task shuffles at most ``n`` rows for a
    hot key. Above the threshold for that optimization, a salted first pass has the same effect.
    """
    if n < 0:
        raise ValueError("n must not be negative")

    def limit_per_group(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, [*keys, compute_salt(df)])
    return limit_per_group(df, keys)
