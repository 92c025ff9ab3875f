import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from eventlens.llm.components import find_connected_components
from eventlens.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bit_counts = (np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def classes(fingerprints, max_distance):
    similar_pairs = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return brute_force.components(brute_force.build_adjacency(similar_pairs))


def test_clusters_match_all_pairs_comparison(spark):
    words = split(generate_text(1, 400))
    edited_texts = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 400, 16)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                edited_texts[0].upper(),
                generate_text(2, 50_000),
                "two words",
            ]
        ),
        (3, "one"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    cluster_by_fp = classes(fingerprints, 3)
    first_doc_by_cluster = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        first_doc_by_cluster.setdefault(cluster_by_fp.get(fp, fp), doc_id)
    expected = [
        (doc_id, fp, first_doc_by_cluster[cluster_by_fp.get(fp, fp)])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert cluster_by_fp
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_similar_pairs_yield_same_components_as_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(5):
            fingerprints.add(to_signed_int64(fp))
            fp ^= sum(
                1 << bit
                for bit in rng.sample([0, 1, 30, 31, 32, 33, 62, 63], rng.randint(1, 5))
            )
    pairs = find_similar_pairs(
        frame(spark, "fingerprint bigint", zip(fingerprints)), max_distance
    ).collect()
    assert brute_force.components(brute_force.build_adjacency(pairs)) == classes(
        fingerprints, max_distance
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-500, 500), 200)
    edges = [*zip(chain, chain[1:]), *((10_000, leaf) for leaf in range(1_000, 1_300))]
    edges_df = frame(
        spark, "source bigint, target bigint", [*edges, *edges, (700, 700), (701, None)]
    )
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(
        brute_force.components(brute_force.build_adjacency(edges)).items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_keeps_exactly_one_row_per_cluster(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr("eventlens.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    first, second, third, fourth = (generate_text(seed, 100) for seed in range(4))
    expected_rows = [(1, first), (2, second), (2, third), (None, fourth), (5, None)]
    duplicate_rows = [(9, first), (None, first), (2, second), (None, fourth), (6, "")]
    input_df = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
