import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm.mixing import MixConfig, allocate_copies, mix_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

COUNTS = {
    "B": 20,
    "a": 1_500,
    "b": 600,
    "é": 300,
    "\uff5e": 400,
    "\U0001f6d2": 500,
    None: 200,
}
WEIGHTED_MIX = MixConfig(weights=(5, 2, 1))


def allocate_capped_quotas(sizes, weights, max_copies=3):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - max_copies * sum(
            sizes[name] for name in capped
        )
        rate = remaining_budget / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {
            name for name in sizes if rate * weights[name] > max_copies * sizes[name]
        }
        if over_cap <= capped:
            return {
                name: min(rate * weights[name], max_copies * size)
                for name, size in sizes.items()
            }
        capped |= over_cap


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    texts = [
        "w " * int(rng.lognormvariate(3.5, 1)) for _ in sources[len(EDGE_CASE_TEXTS) :]
    ] + EDGE_CASE_TEXTS
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", source)
            for doc_id, (text, source) in enumerate(zip(texts, sources))
        ],
    )


@pytest.fixture(scope="module")
def allocated(corpus):
    return sorted(allocate_copies(corpus, WEIGHTED_MIX).collect())


def test_source_totals_approximate_capped_targets(allocated):
    rows_by_source = group_rows(allocated, lambda row: row.source)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    targets = allocate_capped_quotas(sizes, dict(zip(COUNTS, [5, 2, 1] * 3)))
    assert targets["B"] == 3 * sizes["B"]
    for name, rows in rows_by_source.items():
        assert (len(rows), rows[0].source_size) == (COUNTS[name], sizes[name])
        assert rows[0].target == pytest.approx(targets[name])
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            targets[name], rel=0.02
        )
        base_copies = targets[name] // sizes[name]
        assert {row.copies for row in rows} <= {base_copies, min(base_copies + 1, 3)}
        assert sum(
            row.size * (base_copies + row.inclusion) for row in rows
        ) == pytest.approx(targets[name])


def test_selects_lowest_odds_ratios_per_size_bucket(corpus, allocated):
    hashed_df = corpus.select(
        "doc_id", F.xxhash64(F.lit(0), "doc_id", F.coalesce("text", F.lit("")))
    )
    uniform = {doc_id: value % 2**64 / 2**64 for doc_id, value in hashed_df.collect()}

    def compute_odds_ratio(row):
        return (
            uniform[row.doc_id]
            / (1 - uniform[row.doc_id])
            / (row.inclusion / (1 - row.inclusion))
        )

    candidates = [row for row in allocated if 0 < row.inclusion < 1]
    buckets = group_rows(
        candidates, lambda row: (row.source, math.floor(4 * math.log2(row.size)))
    )
    assert any(
        len({row.inclusion for row in bucket}) > 1 for bucket in buckets.values()
    )
    for bucket in buckets.values():
        copies = [row.copies for row in sorted(bucket, key=compute_odds_ratio)]
        assert copies == sorted(copies, reverse=True)


def test_mix_matches_allocation_regardless_of_partitioning(
    monkeypatch, configure, corpus, allocated
):
    monkeypatch.setattr("eventlens.llm.frames.BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_df = with_conflicting_columns(corpus.repartition(5))
    mixed_df = mix_documents(input_df, WEIGHTED_MIX)
    assert mixed_df.dtypes == input_df.dtypes
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in allocated for _ in range(row.copies)
    )


def test_sample_is_priority_weighted_with_fixed_size(spark):
    priority = F.get(F.lit([1, 2, 100, None]), (F.col("id") % 4).cast("int")).alias(
        "score"
    )
    input_df = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text"), priority
    )
    config = MixConfig(weights={None: 1}, share=0.4, priority="score")
    allocation_df = allocate_copies(input_df.withColumn("source", F.lit(None)), config)
    counts = dict(allocation_df.groupBy(F.col("doc_id") % 4).sum("copies").collect())
    assert sum(counts.values()) == 1_600
    assert counts == {
        0: pytest.approx(200, abs=35),
        1: pytest.approx(400, abs=35),
        2: 1_000,
        3: 0,
    }


@pytest.mark.parametrize(
    ("sizes", "target"),
    [
        ([2_000, 400, 300, 250, 200, 150, 100, 60, 30, 10], 1_400),
        ([1_000, 8, 4, 2, 1], 1_005),
    ],
)
def test_selects_large_document_only_if_it_fits_target(spark, sizes, target):
    config = MixConfig(weights=(1,), share=target / sum(sizes))
    allocations = allocate_copies(
        documents(spark, ["w " * size for size in sizes]), config
    ).collect()
    assert sum(row.size * row.copies for row in allocations) == pytest.approx(
        target, rel=0.01
    )


def test_handles_unweighted_sources_duplicates_and_budget_above_caps(spark):
    input_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]).union(
        documents(spark, [(2, "d")], source="other")
    )
    allocation_df = allocate_copies(
        input_df, MixConfig(weights={"web": 1}, share=100)
    ).select("doc_id", "target", "copies")
    assert to_multiset(allocation_df) == to_multiset(
        [(1, 15, 3), (1, 15, 3), (None, 15, 3), (2, 0, 0)]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpora_without_words(spark, texts):
    allocation_df = allocate_copies(documents(spark, texts), WEIGHTED_MIX).select(
        "size", "target", "copies"
    )
    assert to_multiset(allocation_df) == to_multiset([(0, 0, 0)] * len(texts))
