"""Deduplicate rows before processing, then replicate the results to restore the original row counts.

Rows with the same id and text share every possible key, so a shuffle cannot spread them across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import places, text_or_empty
from eventlens.llm.frames import (
    ROW_KEY,
    null_safe_join,
    prepare_lookup_table,
    row_key_columns,
)
from eventlens.session import get_shuffle_partitions
from eventlens.storage.scratch import (
    materialize,
    materialize_measured,
    release_scratch_tables,
)

_COPIES_PER_BLOCK = 2**16
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class DeduplicatedTexts:
    """Deduplicated ``texts``, with ``text`` and a ``copies`` count per row key, and their estimated byte ``size``."""

    texts: DataFrame
    size: int
    most_copies: int

    def unfold(self, results: DataFrame) -> DataFrame:
        """Replicate each row of ``results`` ``copies`` times, splitting large counts into blocks to avoid skew."""
        copies = F.col("copies")
        first_copy = F.col("first_copy")
        if self.most_copies > _COPIES_PER_BLOCK:
            block_size = F.lit(_COPIES_PER_BLOCK)
            blocks = results.withColumn(
                "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, block_size))
            )
            # Use an explicit partition count, since these few rows explode into many.
            repartitioned = blocks.repartition(
                get_shuffle_partitions(results.sparkSession)
            )
            results = repartitioned.withColumn(
                "copies", F.least(copies - first_copy, block_size)
            ).drop("first_copy")
        return results.withColumn("copies", F.explode(places(copies))).drop("copies")


def fold(documents: DataFrame) -> DeduplicatedTexts:
    """Deduplicate rows by id and text, treating null text as empty. Only duplicated texts are shuffled."""
    texts = documents.select(*row_key_columns(), text_or_empty().alias("text"))
    counts = texts.groupBy(*ROW_KEY).agg(
        F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("bytes")
    )
    metrics = F.array(F.sum(F.col("bytes") + _ROW_OVERHEAD_BYTES), F.max("copies"))
    counts, (size_bytes, max_copies) = materialize_measured(counts, metrics)
    deduplicated = texts.withColumn("copies", F.lit(1).cast("long"))
    if (max_copies or 0) > 1:
        duplicate_counts = prepare_lookup_table(
            counts.filter(F.col("copies") > 1).drop("bytes")
        )
        representatives = materialize(
            null_safe_join(texts, duplicate_counts, ROW_KEY).distinct()
        )
        deduplicated = null_safe_join(
            deduplicated, duplicate_counts, ROW_KEY, "left_anti"
        ).unionByName(representatives)
    release_scratch_tables(counts)
    return DeduplicatedTexts(deduplicated, size_bytes or 0, max_copies or 0)
