"""Sinks that write results to tables, named routes, or formats that other tools can read."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.operators.union import union_all
from eventlens.session import run_concurrently
from eventlens.storage.scratch import materialize
from eventlens.storage.tables import Table

SinkFormat = Literal["parquet", "csv", "json", "console"]

_SINK_OPTIONS = {
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "console": {"numRows": 2**31 - 1, "truncate": False},
}


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read the table back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def publish_all(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish all results concurrently, each to ``output_dir/<name>``."""
    spark = next(iter(results.values())).sparkSession
    writes = (
        partial(publish, rows, f"{output_dir}/{name}") for name, rows in results.items()
    )
    return dict(zip(results, run_concurrently(spark, writes)))


def publish_routes(routes: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Publish each route to ``output_dir/<name>``, with its name in a ``route`` column, and return their union."""
    labelled_routes = {
        name: _with_label(rows, "route", name) for name, rows in routes.items()
    }
    return union_all(*publish_all(labelled_routes, output_dir).values())


def split_routes(
    rows: DataFrame, default_route: str, route_conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Assign each row to the first matching route, or to ``default_route``. ``rows`` is computed only once."""
    route = F.coalesce(
        *(F.when(condition, name) for name, condition in route_conditions.items()),
        F.lit(default_route),
    )
    routed_df = materialize(
        rows.withColumn("destination", route), partition_by=["destination"]
    )
    return {
        name: routed_df.filter(F.col("destination") == name).drop("destination")
        for name in (default_route, *route_conditions)
    }


def format_csv_line(columns: Sequence[str]) -> Column:
    """Concatenate ``columns`` into a comma-separated ``line`` column."""
    return F.concat_ws(
        ",",
        *(F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns),
    ).alias("line")


def print_lines(lines: DataFrame) -> None:
    """Print all rows of a single text column, fetching one partition at a time."""
    for (line,) in lines.toLocalIterator():
        print(line)


def write_results(
    rows: DataFrame, path: str, sink: SinkFormat = "parquet", label: str | None = None
) -> None:
    """Write plain files to a new directory at ``path``, or print every row. A ``label`` becomes the first column."""
    rows = _with_label(rows, "label", label)
    if sink == "console":
        print_lines(rows.select(format_csv_line(rows.columns)))
    else:
        rows.write.format(sink).options(**_SINK_OPTIONS.get(sink, {})).save(path)


def build_stream_writer(
    stream: DataFrame, path: str, sink: SinkFormat = "parquet", label: str | None = None
) -> DataStreamWriter:
    """Build the append-mode streaming equivalent of `write_results`. The checkpoint is stored under ``path``."""
    writer = _with_label(stream, "label", label).writeStream.format(sink)
    return writer.options(
        path=path,
        checkpointLocation=f"{path}/_checkpoint",
        **_SINK_OPTIONS.get(sink, {}),
    )


def _with_label(rows: DataFrame, label_col: str, label: str | None) -> DataFrame:
    return rows if label is None else rows.select(F.lit(label).alias(label_col), "*")
