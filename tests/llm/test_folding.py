import pytest
from pyspark.sql import functions as F

from eventlens.llm import folding
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset


@pytest.fixture
def blocks_of_ten(monkeypatch):
    monkeypatch.setattr(folding, "_COPIES_PER_BLOCK", 10)


@pytest.mark.parametrize("copies", [1, 10, 11, 30])
def test_unfold_restores_all_duplicate_rows(spark, blocks_of_ten, copies):
    rows = [(1, "a"), (2, "a"), (None, "a"), *[(1, "b"), (None, None)] * copies]
    deduplicated = folding.fold(with_conflicting_columns(documents(spark, rows)))
    assert (deduplicated.texts.count(), deduplicated.most_copies) == (5, copies)
    assert to_multiset(
        deduplicated.unfold(deduplicated.texts.drop("text_hash"))
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)


def test_unfold_balances_skewed_duplicates_across_partitions(spark, blocks_of_ten):
    deduplicated = folding.fold(documents(spark, [(1, "same")] * 900 + [(2, "other")]))
    partition_counts = (
        deduplicated.unfold(deduplicated.texts)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_counts] == pytest.approx(
        [300] * 3, abs=20
    )


def test_empty_table(spark):
    deduplicated = folding.fold(documents(spark, []))
    assert (deduplicated.size, deduplicated.most_copies) == (0, 0)
    assert deduplicated.unfold(deduplicated.texts).isEmpty()
