import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventlens.functions.epoch import (
    epoch_seconds,
    floor_div,
    utc_date,
    format_utc_timestamp,
)
from eventlens.functions.offsets import bitmap_offset
from tests.support import to_multiset, frame


def test_known_bitmap_offsets(spark):
    ids = frame(spark, "id bigint", [(7,), (2**63 - 1,), (None,)])
    assert to_multiset(ids.select(bitmap_offset("id"))) == to_multiset(
        [(55,), (743_714_716,), (None,)]
    )


@pytest.mark.parametrize(("size_log2", "base"), [(4, 61), (30, 61), (48, 131)])
def test_bitmap_offset_matches_polynomial_hash_of_id_string(spark, size_log2, base):
    rng = random.Random(0)
    ids = [0, -1, 10, -10, 10**18, -(2**63)]
    ids += [
        rng.randint(-(10**exponent), 10**exponent)
        for exponent in range(19)
        for _ in range(5)
    ]
    expected = [
        (
            n,
            sum(ord(c) * base**p for p, c in enumerate(reversed(str(n))))
            % 2**size_log2,
        )
        for n in ids
    ]
    assert to_multiset(
        frame(spark, "id bigint", zip(ids)).select(
            "id", bitmap_offset("id", size_log2, base)
        )
    ) == to_multiset(expected)


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_timezone(spark):
    # The third timestamp falls in the session time zone's daylight saving time gap.
    df = frame(
        spark, "t bigint", [(-1,), (0,), (1_741_487_400,), (253_402_300_799,), (None,)]
    )
    assert to_multiset(
        df.select(floor_div("t", 86_400), utc_date("t"), format_utc_timestamp("t"))
    ) == to_multiset(
        [
            (-1, date(1969, 12, 31), "1969-12-31 23:59:59"),
            (0, date(1970, 1, 1), "1970-01-01 00:00:00"),
            (20_156, date(2025, 3, 9), "2025-03-09 02:30:00"),
            (2_932_896, date(9999, 12, 31), "9999-12-31 23:59:59"),
            (None, None, None),
        ]
    )


def test_epoch_seconds_match_for_timestamp_and_timestamp_ntz(spark):
    naive_datetimes = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    df = spark.createDataFrame(
        zip(naive_datetimes, [1_741_487_400_999_999, -999_999]),
        "plain timestamp_ntz, micros long",
    )
    df = df.withColumn("zoned", F.timestamp_micros("micros"))
    seconds_df = df.select(epoch_seconds(df, "plain"), epoch_seconds(df, "zoned"))
    assert to_multiset(seconds_df) == to_multiset(
        [(1_741_487_400, 1_741_487_400), (-1, -1)]
    )
