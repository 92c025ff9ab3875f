"""Text and array column expressions that scale roughly linearly with text length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside higher-order functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not inline it into every downstream filter and projection."""
    return F.explode(F.array(value))


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or struct literal, sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums of an integer array with a Hillis-Steele scan, which avoids repeated array appends."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            places(F.ceil(F.log2(F.size(arr))).cast("int")), arr, scan_step
        ),
    )


def places(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_starts(items: Column, size: Column | int) -> Column:
    """Return the start index of each sliding window of ``size`` items."""
    return places(F.size(items) - size + 1)


def get_window_items(items: Column, start: Column, size: int) -> list[Column]:
    """Return ``size`` items beginning at ``start``, with null for out-of-bounds indices.

    After exploding `window_starts`, generated code reads these in place, several times faster than a lambda would.
    """
    return [F.get(items, start + offset) for offset in range(size)]


def count_covered_positions(starts: Column, size: Column | int) -> Column:
    """Count the distinct positions covered by windows of ``size`` items beginning at ``starts``."""

    def get_coverage_increments(sorted_starts: Column) -> Column:
        return F.transform(
            sorted_starts,
            lambda start, i: F.least(F.lit(size), start - F.get(sorted_starts, i - 1)),
        )

    return array_sum(let(F.sort_array(starts), get_coverage_increments))
