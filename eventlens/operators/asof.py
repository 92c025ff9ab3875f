"""As-of joins, which match rows by join key and nearest time. Both sides have ``event_time`` and a unique ``seq``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.operators.scan import OrderedScan, greatest, nearest


def next_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], gap: tuple[int, int]
) -> DataFrame:
    """Add ``match``: the first right row, by time and seq, that is ``gap[0]`` to ``gap[1]`` seconds later.

    Every left row is returned once, with a null ``match`` if there is none. The sides are unioned and
    scanned in order, which avoids a join explosion when many rows share a key.
    """
    scan = _build_union_scan(left, right, keys, gap[0], right_first=False).following(
        match=nearest("_right")
    )
    return _select_left_rows(scan, left, gap)


def last_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], gap: tuple[int, int]
) -> DataFrame:
    """Add ``match`` like `next_match`, but take the last right row in range. Negative gaps look back in time."""
    scan = _build_union_scan(left, right, keys, gap[1], right_first=True).preceding(
        match=nearest("_right")
    )
    return _select_left_rows(scan, left, gap)


def bidirectional_asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the nearest earlier right row as ``before``, and the nearest one at the same time or later as ``after``.

    The time difference is unbounded. Ties between right rows in the same second go to the smallest seq.
    """
    right_row = F.col("_right")
    sort_key = F.when(
        right_row.isNotNull(), F.struct("_time", F.bitwise_not("seq"), right_row)
    )
    scan = _build_union_scan(left, right, keys, 0, right_first=False)
    scan = scan.around({"before": greatest(sort_key)}, {"after": nearest(right_row)})
    return scan.rows.filter(right_row.isNull()).select(
        *left.columns, F.col("before._right").alias("before"), "after"
    )


def _build_union_scan(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    offset_seconds: int,
    right_first: bool,
) -> OrderedScan:
    payload = F.struct(*(name for name in right.columns if name not in keys))
    left_events = left.withColumns(
        {
            "_time": F.col("event_time") + offset_seconds,
            "_goes_last": F.lit(right_first),
        }
    )
    right_events = right.filter(all_not_null(*keys, "event_time")).select(
        *keys,
        "seq",
        F.col("event_time").alias("_time"),
        F.lit(not right_first).alias("_goes_last"),
        payload.alias("_right"),
    )
    return OrderedScan(
        left_events.unionByName(right_events, allowMissingColumns=True),
        keys,
        ["_time", "_goes_last", "seq"],
    )


def _select_left_rows(
    scan: OrderedScan, left: DataFrame, gap: tuple[int, int]
) -> DataFrame:
    within_gap = (F.col("match.event_time") - F.col("event_time")).between(*gap)
    return scan.rows.filter(F.col("_right").isNull()).select(
        *left.columns, F.when(within_gap, F.col("match")).alias("match")
    )
