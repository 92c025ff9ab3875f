"""Cluster near-duplicate documents by SimHash fingerprint, using a meet-in-the-middle Hamming ball search.

Two fingerprints within a small Hamming distance share a variant halfway between them. Each distinct fingerprint
is expanded into its bit-flipped variants, which are shuffled and used as the join key to link fingerprints.
A variant is a full 64-bit value, so the number of fingerprints per join key is bounded by the size of one Hamming
ball, regardless of how many duplicates the corpus contains.
"""

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import (
    array_sum,
    complex_literal,
    places,
    get_window_items,
    words,
)
from eventlens.llm.components import find_connected_components
from eventlens.llm.folding import fold
from eventlens.llm.frames import (
    ROW_KEY,
    null_safe_join,
    prepare_lookup_table,
    pack_rows,
    row_key_columns,
    short_lived_shuffles,
)
from eventlens.operators.union import union_all
from eventlens.session import get_shuffle_partitions
from eventlens.storage.scratch import (
    materialize,
    materialize_measured,
    release_scratch_tables,
)

FINGERPRINT_BITS = 64
_LANE_BITS = 32
_MASKS_PER_TASK = 4_000_000


def cluster_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row of ``documents``.

    A fingerprint bit is set if it is set in the XXH64 of more than half of the text's shingles, counting repeats.
    ASCII letters are lowercased, and a text shorter than a shingle is treated as one shingle. Fingerprints within
    Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the connected component.

    Text that is null or has no words gets fingerprint zero and is linked as usual. Duplicate rows each get a result
    row. Null-id rows can link other rows but never supply the component id, which is null if all its ids are null.
    Empty input returns an empty result.
    """
    deduplicated = fold(documents)
    clusters = _assign_representatives(deduplicated.texts, shingle_words, max_distance)
    return deduplicated.unfold(
        clusters.select(
            "doc_id",
            "fingerprint",
            F.col("keeper.doc_id").alias("component_id"),
            "copies",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: the one with the smallest id, nulls last.

    Ties between rows with the same id are broken by the smallest text hash, then by the smallest JSON-serialized row.
    """
    is_representative = F.struct(*ROW_KEY) == F.struct(
        *(F.col("keeper")[name].alias(name) for name in ROW_KEY)
    )
    clusters = _assign_representatives(
        fold(documents).texts, shingle_words, max_distance
    )
    duplicate_keys = prepare_lookup_table(
        clusters.filter(~is_representative | (F.col("copies") > 1)).select(
            *ROW_KEY, is_representative.alias("stays")
        )
    )
    rows = pack_rows(documents, *row_key_columns())
    deduplicated = null_safe_join(rows, duplicate_keys, ROW_KEY, "left_anti").select(
        "row"
    )
    duplicated_representatives = duplicate_keys.filter("stays")
    if duplicated_representatives.count():
        duplicate_groups = null_safe_join(
            rows, duplicated_representatives, ROW_KEY, "left_semi"
        ).groupBy(*ROW_KEY)
        deduplicated = deduplicated.union(
            duplicate_groups.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return deduplicated.select("row.*")


def compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the row key, ``copies`` and SimHash ``fingerprint`` for each of the deduplicated ``texts``.

    Shingles are aggregated map-side. Each sum packs the counters for two bit positions into the two halves of a
    long. Each half is large enough to count the shingles of the longest string Spark supports.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    word_array, start = F.col("words"), F.col("start")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(word_array) - shingle_words, F.lit(0))
    )
    digest = F.when(
        F.size(word_array) > 0,
        F.xxhash64(
            F.concat_ws(" ", *get_window_items(word_array, start, shingle_words))
        ),
    )
    shingles = (
        texts.select(*ROW_KEY, "copies", words(lowercased).alias("words"))
        .withColumn("start", F.explode(starts))
        .select(*ROW_KEY, "copies", digest.otherwise(0).alias("digest"))
    )
    packed_sums = (
        F.sum(F.shiftright("digest", bit).bitwiseAND(2**_LANE_BITS + 1))
        for bit in range(_LANE_BITS)
    )
    bit_counts = shingles.groupBy(*ROW_KEY, "copies").agg(
        F.array(*packed_sums).alias("votes"), F.count("*").alias("shingles")
    )

    def compute_majority_bits(votes: Column, bit: Column) -> Column:
        lane_counts = votes.bitwiseAND(2**_LANE_BITS - 1), F.shiftright(
            votes, _LANE_BITS
        )
        low, high = (
            (2 * count > F.col("shingles")).cast("long") for count in lane_counts
        )
        return F.call_function("shiftleft", F.shiftleft(high, _LANE_BITS) + low, bit)

    return bit_counts.select(
        *ROW_KEY,
        "copies",
        array_sum(F.transform("votes", compute_majority_bits)).alias("fingerprint"),
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, passes: int = 2
) -> DataFrame:
    """Return ``(source, target)`` edges that connect all ``fingerprint`` values within ``max_distance`` bits.

    Each value is expanded into its Hamming ball: all variants within half the distance, rounded down. An odd distance
    needs one extra flip on one side. When an odd number of bits differ, one side has more than half of them set, so
    the outer shell only needs variants that clear bits. At distance 3, that is a quarter of the shell.

    All values that share a variant are within the distance of any value whose ball contains it. Each is therefore
    paired only with the smallest such value, which gives the same connected components as emitting all pairs.

    The variants are larger than the texts, so they are shuffled in several ``passes`` to limit peak disk usage.
    """
    if not 0 <= max_distance <= 6 or passes < 1:
        raise ValueError(
            "max_distance must be from 0 to 6, since balls grow steeply with it, and passes at least 1"
        )
    spark = fingerprints.sparkSession
    inner_radius = max_distance // 2
    masks = _generate_flip_masks(max_distance - inner_radius)
    variant = F.col("variant")
    flip_mask = F.get(complex_literal(masks, "array<long>"), F.col("mask"))
    distinct, count = materialize_measured(
        fingerprints.select("fingerprint").distinct(), F.count("*")
    )
    # Fix the partition count: these few rows explode into many, and each task's variants must fit in memory.
    num_partitions = max(
        get_shuffle_partitions(spark), count * len(masks) // (passes * _MASKS_PER_TASK)
    )

    def generate_variants(radius: int, pass_index: int) -> DataFrame:
        """Return this pass's variants with their ``mask`` index, which is much smaller than the original fingerprint."""
        fingerprint = F.col("fingerprint")
        mask_indices = places(F.lit(len(_generate_flip_masks(radius))))
        exploded = distinct.repartition(num_partitions).withColumn(
            "mask", F.explode(mask_indices)
        )
        pruned = exploded.filter(
            (F.bit_count(flip_mask) <= inner_radius)
            | (fingerprint.bitwiseAND(flip_mask) == flip_mask)
        )
        variants = pruned.select(
            fingerprint.bitwiseXOR(flip_mask).alias("variant"), "mask"
        )
        return variants.filter(
            F.pmod(F.xxhash64(variant), F.lit(passes)) == pass_index
        ).repartition(num_partitions, variant)

    def find_candidate_pairs(pass_index: int) -> DataFrame:
        fingerprint = variant.bitwiseXOR(flip_mask)
        targets = (
            generate_variants(inner_radius, pass_index)
            .groupBy(variant)
            .agg(F.min(fingerprint).alias("target"))
        )
        matches = generate_variants(max_distance - inner_radius, pass_index).join(
            targets.hint("shuffle_hash"), "variant"
        )
        return materialize(
            matches.select(fingerprint.alias("source"), "target")
            .filter("source <> target")
            .distinct()
        )

    with short_lived_shuffles(spark):
        pairs = union_all(*map(find_candidate_pairs, range(passes))).distinct()
    release_scratch_tables(distinct)
    return pairs.filter(
        F.bit_count(F.col("source").bitwiseXOR(F.col("target"))) <= max_distance
    )


def _assign_representatives(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `compute_fingerprints` rows, each with the row key of its cluster's representative as ``keeper``."""
    with short_lived_shuffles(texts.sparkSession):
        fingerprints = materialize(compute_fingerprints(texts, shingle_words))
        components = find_connected_components(
            find_similar_pairs(fingerprints, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        members = fingerprints.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        release_scratch_tables(fingerprints)
        min_row_key = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY))
        representatives = materialize(
            members.groupBy("component").agg(min_row_key.alias("keeper"))
        )
    return members.join(representatives, "component")


def _generate_flip_masks(radius: int) -> list[int]:
    """Return all signed 64-bit values with at most ``radius`` bits set."""
    bit_values = [2**bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(2 ** (FINGERPRINT_BITS - 1))
    ]
    return [
        sum(bits)
        for count in range(radius + 1)
        for bits in combinations(bit_values, count)
    ]
