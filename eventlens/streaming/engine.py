"""Start streaming queries with settings tuned for large state."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import get_shuffle_partitions

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_query_start_lock = threading.Lock()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, interval: int | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` seconds or, if None, block until available data is processed.

    State is stored off-heap in RocksDB unless the session configures another provider.
    """
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    with _query_start_lock, _stream_settings(spark):
        query = writer.trigger(**trigger).start()
    if interval is None:
        query.awaitTermination()
    return query


def file_source_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file source options that include files of any age and optionally limit the files per micro-batch."""
    options = {"maxFileAge": "36500d"}
    return (
        options
        if files_per_batch is None
        else options | {"maxFilesPerTrigger": files_per_batch}
    )


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming settings. A query copies them at startup, so they can be restored afterwards."""
    settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    settings["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
