from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.storage.scratch import materialize, release_scratch_tables, scratch_scope
from eventlens.storage.sinks import (
    publish_routes,
    build_stream_writer,
    split_routes,
    write_results,
)
from eventlens.storage.tables import TOMBSTONE_COLUMN, Table, read_table
from eventlens.streaming.engine import start_query
from tests.support import to_multiset, frame


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value bigint", pairs)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path))


def test_repeated_commit_is_idempotent(spark, table, rows, tmp_path):
    for batch_id in (0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    assert (
        to_multiset(table.read())
        == to_multiset(spark.read.parquet(str(tmp_path)).drop("batch"))
        == to_multiset([("a", 0), ("a", 1)])
    )
    assert to_multiset(table.read(before=1)) == to_multiset([("a", 0)])


def test_upsert_replaces_all_rows_for_matching_keys(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)), ["key"])
    table.upsert(rows(("a", 5), (None, 6), ("c", 7)), ["key"])
    table.upsert(rows(("c", 8), ("c", 9)), ["key"])
    assert to_multiset(table.read()) == to_multiset(
        [("a", 5), (None, 6), ("b", 4), ("c", 8), ("c", 9)]
    )


def test_compaction_preserves_rows_and_batch_ids(table, rows):
    for batch_id in range(2):
        table.upsert(
            rows(("a", batch_id), (str(batch_id), batch_id)), ["key"], batch_id
        )
    table.compact()
    table.upsert(rows(("a", 2)), ["key"], 2)
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("0", 0), ("1", 1)])
    assert len(table.superseded()) == 2


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 1), ("c", 2))
            .repartition(2)
            .filter(F.assert_true(F.col("value") == 1).isNull())
        )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.replace(rows(("d", 4)))
    assert to_multiset(table.read()) == to_multiset([("d", 4)])


def test_replace_preserves_reader_snapshots_and_unrelated_files(table, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([("a", 1)]),
        to_multiset([("b", 2)]),
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_tombstones_delete_keys_and_appear_in_change_feed(table, rows):
    table.upsert(rows(("a", 1), (None, 2)), ["key"])
    table.upsert(
        rows((None, 2), ("b", 3)).withColumn(TOMBSTONE_COLUMN, F.isnull("key")), ["key"]
    )
    for _ in range(2):
        assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 3)])
        assert to_multiset(table.changes(after=0)) == to_multiset(
            [(1, True, None, 2), (1, False, "b", 3)]
        )
        table.compact()


def test_console_sink_prints_all_rows(spark, capsys):
    write_results(
        spark.range(100).withColumn("none", F.lit(None)), "", "console", label="test"
    )
    assert capsys.readouterr().out.splitlines() == [
        f"test,{row_id},null" for row_id in range(100)
    ]


def test_released_scratch_tables_are_removed(rows):
    materialized_df = materialize(rows(("a", 1)))
    data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release_scratch_tables(materialized_df)
    assert not data_file.exists()


def test_snapshot_cleanup_preserves_snapshots_from_other_writers(
    spark, table, rows, tmp_path
):
    Table(spark, str(tmp_path)).replace(rows(("earlier run", 0)))
    for snapshot_id in range(1, 4):
        table.replace(rows(("a", snapshot_id)))
        table.drop_own_superseded(before=snapshot_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "snapshot=0",
        "snapshot=2",
        "snapshot=3",
    ]


def test_missing_table_raises_and_empty_table_preserves_schema(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_publish_routes_labels_rows_and_is_idempotent(spark, rows, tmp_path):
    for _ in range(2):
        published_df = publish_routes(
            {"main": rows(("a", 1)), "side": rows(("b", 2))}, str(tmp_path)
        )
    assert to_multiset(published_df) == to_multiset(
        [("main", "a", 1), ("side", "b", 2)]
    )
    assert to_multiset(read_table(spark, f"{tmp_path}/side")) == to_multiset(
        [("side", "b", 2)]
    )


def test_scratch_data_is_stored_in_checkpoint_dir_and_removed_on_scope_exit(
    spark, rows
):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        data_file = Path(urlparse(materialize(rows(("a", 1))).inputFiles()[0]).path)
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not data_file.exists()


def test_split_routes_assigns_each_row_to_exactly_one_route(rows):
    route_conditions = {"big": F.col("value") > 5, "positive": F.col("value") > 0}
    routes = split_routes(
        rows(("a", 9), ("b", 1), ("c", None)), "main", route_conditions
    )
    assert {name: list(to_multiset(route_df)) for name, route_df in routes.items()} == {
        "main": [("c", None)],
        "big": [("a", 9)],
        "positive": [("b", 1)],
    }


@pytest.mark.parametrize("sink", ["parquet", "csv", "json"])
def test_labelled_results_round_trip_through_batch_and_streaming_sinks(
    spark, rows, tmp_path, sink
):
    results_df = rows((" a,b ", 1), (None, 2))
    write_results(results_df, f"{tmp_path}/source")
    write_results(results_df, f"{tmp_path}/batch", sink, label="test")
    stream_df = spark.readStream.schema(results_df.schema).parquet(f"{tmp_path}/source")
    start_query(
        spark, build_stream_writer(stream_df, f"{tmp_path}/stream", sink, label="test")
    )
    for output_dir in ("batch", "stream"):
        stored_df = spark.read.load(
            f"{tmp_path}/{output_dir}",
            sink,
            "label string, key string, value bigint",
            header=True,
        )
        assert to_multiset(stored_df) == to_multiset(
            [("test", " a,b ", 1), ("test", None, 2)]
        )
