"""Helpers for building inputs and comparing results."""

import itertools
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.sources.logs import DATASETS
from eventlens.storage.files import Location

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}
_EVENTS_SCHEMA = "event_id bigint, ts timestamp, event_type string"
_arrival_times = itertools.count(int(time.time()) - 100_000)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_seq(rows, start: int = 0) -> list[tuple]:
    """Prepend a ``seq`` number to each row. Rows must be in arrival order."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def make_log_df(spark, log, rows):
    return frame(spark, log.schema, with_seq(rows))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = _EVENTS_SCHEMA if name == "events" else DATASETS[name].schema
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_input_batch(input_dir: Path, log, rows) -> None:
    """Write rows as the next Parquet file in a streaming input directory."""
    path = _next_file_path(input_dir, "parquet")
    pq.write_table(make_arrow_table(log.schema, rows), path)
    _set_arrival_mtime(path)


def write_input_lines(input_dir: Path, *lines: str) -> None:
    """Write lines as the next CSV file in a streaming input directory."""
    path = _next_file_path(input_dir, "csv")
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    _set_arrival_mtime(path)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


@contextmanager
def worked_ahead(work, cases):
    """Yield a cached function that returns ``work(case)`` while a thread pool precomputes upcoming cases.

    Small Spark jobs leave most cores idle, so running many independent cases concurrently is much faster.
    """
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(work, case) for case in cases}
    try:
        yield cache(
            lambda case: (
                work(case) if futures[case].cancel() else futures[case].result()
            )
        )
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def interrupted_before(table_name: str):
    """Inject a failure just before a commit to ``table_name`` becomes visible and assert that the block raises."""
    original_move = Location.move_to

    def failing_move(source, target):
        if Path(target.path).parent.name == table_name:
            raise OSError("power cut")
        original_move(source, target)

    with mock.patch.object(Location, "move_to", failing_move), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def _next_file_path(input_dir: Path, suffix: str) -> Path:
    input_dir.mkdir(parents=True, exist_ok=True)
    return input_dir / f"part-{len(list(input_dir.iterdir())):03}.{suffix}"


def _set_arrival_mtime(path: Path) -> None:
    arrival_time = next(_arrival_times)
    os.utime(path, (arrival_time, arrival_time))
