"""Tests for reading text logs. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from eventlens.sources.ingest import ingest_files
from eventlens.sources.lines import parse_lines, read_log_files
from eventlens.sources.logs import BEHAVIOR, ORDERS, RECEIPTS
from tests.support import to_multiset, write_input_lines, frame


def test_parse_lines_returns_status_and_fields(spark):
    null_fields = (None, None, None, None)
    expected = [
        ("5,create,,60", "ok", 5, "create", "", 60),
        ('+005, pay,"t,-0,extra', "ok", 5, " pay", '"t', 0),
        ("5,pay,t,", "bad_number", *null_fields),
        (" 5,pay,t,60", "bad_number", *null_fields),
        ("5,pay,t,6e1", "bad_number", *null_fields),
        ("9223372036854775808,pay,t,60", "bad_number", *null_fields),
        ("x,pay,t", "too_few_fields", *null_fields),
        ("", "too_few_fields", *null_fields),
        (None, "too_few_fields", *null_fields),
    ]
    assert to_multiset(
        parse_lines(
            frame(spark, "line_text string", [row[:1] for row in expected]), ORDERS
        )
    ) == to_multiset(expected)


def test_strict_read_fails_even_if_malformed_line_is_filtered_out(spark, tmp_path):
    write_input_lines(tmp_path, "1,2,3,pv,60", "1,2,2147483648,buy,60")
    with pytest.raises(
        PySparkException, match="malformed behavior line: bad_number: .*part-000.csv"
    ):
        read_log_files(spark, BEHAVIOR, str(tmp_path)).filter("behavior = 'pv'").select(
            "user_id"
        ).count()


def test_lines_are_numbered_in_order_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    for start in range(0, 600, 150):
        write_input_lines(
            tmp_path, *(f"t,card,{number}\r" for number in range(start, start + 150))
        )
    assert to_multiset(read_log_files(spark, RECEIPTS, str(tmp_path))) == to_multiset(
        (n, "t", "card", n) for n in range(600)
    )


def test_ingest_processes_each_file_once_and_quarantines_malformed_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for lines in (["a,card,1", "b;card;2"], ["c,card,three", "d,card,4"], []):
        write_input_lines(input_dir, *lines)
        ingest = ingest_files(spark, str(input_dir), output_dir, log="receipt")
    assert to_multiset(ingest.records.read()) == to_multiset(
        [(0, "a", "card", 1), (3, "d", "card", 4)]
    )
    quarantined = [
        (row.seq, row.file_name[-12:], row.line_text, row.reason)
        for row in ingest.quarantine.read().collect()
    ]
    assert sorted(quarantined) == [
        (1, "part-000.csv", "b;card;2", "too_few_fields"),
        (2, "part-001.csv", "c,card,three", "bad_number"),
    ]
