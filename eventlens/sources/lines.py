"""Read and parse comma-separated log lines with no header, quoting or trimming.

Spark's CSV reader would trim numbers, convert empty strings to null and skip blank lines, hiding the
malformed input that these functions are meant to report. Both batch and streaming input are supported.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import all_not_null
from eventlens.functions.epoch import END_OF_YEAR_9999
from eventlens.operators.scan import OrderedScan, total
from eventlens.sources.logs import LOGS, Log, to_stream_path
from eventlens.storage.scratch import materialize, materialize_measured

OK = "ok"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FILE_SPLIT_COLUMNS = ["file_modified", "file_name", "piece_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``line_text`` rows with source file and split metadata."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as `read_lines`."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(
            to_stream_path(spark, path), recursiveFileLookup=True
        )
    )


def read_log_files(spark: SparkSession, log: Log, path: str) -> DataFrame:
    """Read a file or directory as typed records with ``seq``. A malformed line fails the query that reads it."""
    lines, _ = number_lines(read_lines(spark, path))
    return parse_lines(lines, log, strict=True).select(*log.columns)


def number_lines(lines: DataFrame, first_seq: int = 0) -> tuple[DataFrame, int]:
    """Assign ``seq`` in arrival order and return the numbered lines and the next sequence number.

    Files are ordered by modification time, then name. A line's number is the line count of all
    earlier file splits plus its position in its own split, which avoids sorting the lines. Positions
    are materialized first because Spark may split the files differently on a later scan.
    """
    indexed_df = materialize(
        lines.withColumn("_place", F.monotonically_increasing_id())
    )
    splits = indexed_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("_lines"), F.min("_place").alias("_first_place")
    )
    splits, line_count = materialize_measured(splits, F.sum("_lines"))
    offsets = materialize(
        OrderedScan(splits, [], _FILE_SPLIT_COLUMNS)
        .preceding(_offset=total("_lines"))
        .rows
    )
    seq = F.col("_offset") + F.col("_place") - F.col("_first_place") + first_seq
    numbered_df = indexed_df.join(offsets, _FILE_SPLIT_COLUMNS).select(
        seq.alias("seq"), "file_name", "line_text"
    )
    return numbered_df, first_seq + (line_count or 0)


def parse_lines(
    lines: DataFrame, log: Log, *, check_time: bool = False, strict: bool = False
) -> DataFrame:
    """Parse the ``line_text`` column, adding ``status`` and the log's typed fields.

    The status is ``too_few_fields``, ``bad_number``, ``bad_time`` (with ``check_time``, for times
    outside the years 1970 to 9999) or ``ok``. Fields of a malformed line are null and extra fields are
    ignored. With ``strict``, a malformed line fails the query instead.
    """
    field_count = len(log.fields)
    typed_df = lines.withColumn(
        "_parts", F.split("line_text", ",", field_count + 1)
    ).withColumns(
        {
            name: _cast_field(F.get("_parts", index), data_type)
            for index, (name, data_type) in enumerate(log.fields.items())
        }
    )
    status = F.when(F.get("_parts", field_count - 1).isNull(), "too_few_fields").when(
        ~all_not_null(*log.fields), "bad_number"
    )
    if check_time:
        is_valid_time = log.time_ms().between(0, END_OF_YEAR_9999 * 1000 - 1)
        status = status.when(~is_valid_time.eqNullSafe(True), "bad_time")
    validated_df = typed_df.withColumn("status", status.otherwise(OK))

    is_valid = F.col("status") == OK
    output_status = (
        F.when(is_valid, OK).otherwise(_malformed_line_error(lines, log))
        if strict
        else F.col("status")
    )
    record = F.struct(
        output_status.alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in log.fields),
    )
    # Emit the record through a generator so downstream filters cannot repeat or skip the parsing.
    return validated_df.select(*lines.columns, F.inline(F.array(record)))


def is_valid_line(line_col: str, label_col: str) -> Column:
    """Return a non-null boolean column: whether `parse_lines` accepts the line for the log named in ``label_col``."""
    parts = F.split(line_col, ",", max(len(log.fields) for log in LOGS.values()) + 1)
    log_checks = []
    for log in LOGS.values():
        field_checks = (
            _cast_field(F.get(parts, index), data_type).isNotNull()
            for index, data_type in enumerate(log.fields.values())
        )
        log_checks.append(
            reduce(and_, field_checks, F.col(label_col).eqNullSafe(log.label))
        )
    return reduce(or_, log_checks)


def _cast_field(raw_value: Column, data_type: str) -> Column:
    return (
        raw_value
        if data_type == "string"
        else F.when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(data_type))
    )


def _malformed_line_error(lines: DataFrame, log: Log) -> Column:
    detail_cols = [name for name in ("file_name", "line_text") if name in lines.columns]
    return F.raise_error(
        F.concat_ws(": ", F.lit(f"malformed {log.label} line"), "status", *detail_cols)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.unix_millis("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.col("value").alias("line_text"),
    )
