"""Epoch time arithmetic, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from eventlens.functions import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
END_OF_YEAR_9999 = 253_402_300_800


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def window_end_ms(seconds: Column | str, window_size: int = HOUR) -> Column:
    """Return the end of the enclosing tumbling window of ``window_size`` seconds, in epoch milliseconds."""
    return ((floor_to(seconds, window_size) + window_size) * 1000).alias(
        "window_end_ms"
    )


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def format_utc_timestamp(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    elapsed = as_column(seconds).cast("interval second")
    return (_unix_epoch() + elapsed).cast("string")


def epoch_seconds(df: DataFrame, col_name: str) -> Column:
    """Convert a numeric or timestamp column to whole epoch seconds, treating ``timestamp_ntz`` as UTC."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampNTZType):
        return F.floor((F.col(col_name) - _unix_epoch()).cast("decimal(20, 6)")).cast(
            "long"
        )
    if isinstance(data_type, TimestampType):
        return F.unix_seconds(col_name)
    return F.col(col_name).cast("long")


def _unix_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
