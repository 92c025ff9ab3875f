"""An incrementally maintained table of hourly views and unique visitors per item."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.epoch import DAY, floor_div, window_end_ms
from eventlens.plans.activity import views
from eventlens.storage.tables import Table

_KEY_COLUMNS = ["window_end_ms", "item_id"]


class HourlyItemCounts:
    """Maintain the aggregate table ``<table_dir>/counts`` and its source events in ``<table_dir>/views``.

    Distinct counts are not additive across batches, so affected keys are recomputed from the stored
    views. Views are deduplicated on ``seq``, so batches may overlap, repeat or arrive out of order.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.views = Table(spark, f"{table_dir}/views", partition_by=["day"])
        self.counts = Table(spark, f"{table_dir}/counts")

    def apply(self, batch: DataFrame) -> None:
        """Ingest a batch of the behavior log and upsert its counts. If interrupted, retry with the same batch."""
        incoming_views = views(batch, "item_id").select(
            "seq",
            window_end_ms("event_time"),
            "item_id",
            "user_id",
            floor_div("event_time", DAY).alias("day"),
        )
        first_seq, last_seq, days = incoming_views.agg(
            F.min("seq"), F.max("seq"), F.collect_set("day")
        ).first()
        in_seq_range = F.col("seq").between(first_seq, last_seq)
        in_affected_partitions = F.col("day").isin(days)

        existing_views = self.views.read(empty_like=incoming_views).filter(
            in_affected_partitions & in_seq_range
        )
        self.views.append(incoming_views.join(existing_views, "seq", "left_anti"))

        affected_windows = incoming_views.select("window_end_ms").distinct()
        recomputed_counts = (
            self.views.read()
            .filter(in_affected_partitions)
            .join(affected_windows, "window_end_ms", "left_semi")
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.count("*").alias("views"),
                F.count_distinct("user_id").alias("visitors"),
                F.max("seq").alias("last_seq"),
                F.bool_or(in_seq_range).alias("touched"),
            )
        )
        self.counts.upsert(
            recomputed_counts.filter("touched").drop("touched"), _KEY_COLUMNS
        )


def upsert_window_counts(
    behavior_log: DataFrame, output: str, *, loads: int = 1
) -> DataFrame:
    """Ingest the log in ``loads`` batches of roughly equal size and return the updated count table."""
    table = HourlyItemCounts(behavior_log.sparkSession, output)
    boundaries = (
        behavior_log.approxQuantile("seq", [i / loads for i in range(1, loads)], 0.01)
        if loads > 1
        else []
    )
    for start, end in pairwise(
        [None, *(min(int(boundary), 2**63 - 1) for boundary in boundaries), None]
    ):
        batch = (
            behavior_log
            if start is None
            else behavior_log.filter(F.col("seq") >= start)
        )
        table.apply(batch if end is None else batch.filter(F.col("seq") < end))
    return table.counts.read()
