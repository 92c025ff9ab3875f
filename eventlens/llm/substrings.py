"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

1. *Detect.* Documents are split into segments of windows at content-defined boundaries. Duplicate segments are
   mapped to their owner, the earliest document that contains them. Only segments that share an anchor but are not
   identical, such as those at passage boundaries, are compared window by window.
2. *Partition.* Adjacent segments with the same owner are merged into passages. Documents are hash-partitioned into
   small shards, and each shard receives the text of the passages that its documents duplicate.
3. *Match.* Each document is scanned with its shard's automata, which locate all occurrences in the actual text.

Hashes only identify candidates; removal requires an exact text match. Sharding is by document rather than by
passage, so even a passage that occurs in a third of the corpus adds only one phrase to each shard.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import substring_steps as steps
from eventlens.llm.columns import words
from eventlens.llm.folding import fold
from eventlens.llm.frames import ROW_KEY, short_lived_shuffles
from eventlens.storage.scratch import materialize, release_scratch_tables

_SEGMENT_SCHEMA = "doc_id long, text_hash long, start int, windows int, digest long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"
_OWNER_KEYS = ["owner", "owner_hash"]
_PASSAGE_KEYS = [*_OWNER_KEYS, "start", "windows"]
_PASSAGE_WINDOWS = 1024


def remove_repeated_passages(
    documents: DataFrame, *, window: int = 50, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for every row of ``documents``.

    A word is removed if it is part of ``window`` consecutive words that also occur in the original text of a document
    with a smaller id. ``removed`` lists end-exclusive spans of word offsets, and ``kept_text`` joins the remaining
    words with single spaces. Each shard holds about ``shard_bytes`` of text.

    Null text has no words. Repeats within a document, or between rows with the same id, are kept. Rows that share
    an id are processed independently, and all of them count as earlier documents for larger ids. Null-id rows have
    no words removed and cause no removals from other rows. Empty input returns an empty result.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be at least 1")
    with short_lived_shuffles(documents.sparkSession):
        deduplicated = fold(documents)
        texts = deduplicated.texts
        duplicate_passages = _find_duplicate_passages(
            texts.filter(F.isnotnull("doc_id")), window
        )
        source_passages = _with_words(
            duplicate_passages.select(*_PASSAGE_KEYS).toDF(
                *ROW_KEY, "start", "windows"
            ),
            texts,
            window,
        )
        passage_texts = source_passages.select(
            *ROW_KEY, "start", "windows", F.concat_ws(" ", "words")
        )
        passage_texts = materialize(passage_texts.toDF(*_PASSAGE_KEYS, "phrase"))
    shard = F.pmod(
        F.xxhash64(*ROW_KEY), F.lit(deduplicated.size // shard_bytes + 1)
    ).alias("shard")
    phrases = (
        duplicate_passages.select(shard, *_PASSAGE_KEYS)
        .distinct()
        .join(passage_texts, _PASSAGE_KEYS)
    )
    sharded_texts = texts.select(shard, "doc_id", "text", "copies")
    cogrouped = sharded_texts.groupBy("shard").cogroup(
        phrases.select("shard", "owner", "phrase").groupBy("shard")
    )
    return deduplicated.unfold(
        cogrouped.applyInArrow(steps.erase_phrases, f"{_RESULT_SCHEMA}, copies long")
    )


def _find_duplicate_passages(texts: DataFrame, window: int) -> DataFrame:
    """For each row key, return passages from earlier documents that together cover all of its duplicate windows."""
    hashed = texts.select(*ROW_KEY, _hash_words(words(F.col("text"))))
    segments = materialize(
        hashed.mapInArrow(
            partial(steps.cut_stretches, window=window),
            f"{_SEGMENT_SCHEMA}, anchor long",
        )
    )
    candidates = _filter_by_shared_anchor(segments)
    release_scratch_tables(segments)
    segments_with_owners = _with_owners(candidates)
    unresolved_segments = _filter_by_shared_anchor(
        segments_with_owners.filter(F.col("owner") == F.col("doc_id"))
    )

    hashed = _with_words(unresolved_segments, texts, window).select(
        *ROW_KEY, "start", _hash_words(F.col("words"))
    )
    windows = materialize(
        hashed.mapInArrow(
            partial(steps.split_stretches, window=window), _SEGMENT_SCHEMA
        )
    )
    windows_with_owners = _with_owners(windows)
    release_scratch_tables(candidates, unresolved_segments, windows)
    passages = materialize(
        _merge_adjacent_segments(
            segments_with_owners.drop("anchor").unionByName(windows_with_owners)
        )
    )
    release_scratch_tables(segments_with_owners, windows_with_owners)
    return passages


def _hash_words(word_array: Column) -> Column:
    return F.transform(word_array, lambda word: F.xxhash64(word)).alias("hashes")


def _filter_by_shared_anchor(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor also occurs in another document. Only these can share a window across documents."""
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return _join_aggregate(
        segments, anchors.filter("shared").select("anchor"), "anchor"
    )


def _with_owners(segments: DataFrame) -> DataFrame:
    """Add the row key (`_OWNER_KEYS`) and word offset (``owner_start``) of each segment's first occurrence."""
    owner_columns = (
        F.col(key).alias(owner_key) for key, owner_key in zip(ROW_KEY, _OWNER_KEYS)
    )
    first_occurrence = F.min(
        F.struct(*owner_columns, F.col("start").alias("owner_start"))
    ).alias("first")
    return _join_aggregate(
        segments,
        segments.groupBy("digest").agg(first_occurrence).select("digest", "first.*"),
        "digest",
    )


def _join_aggregate(df: DataFrame, aggregate: DataFrame, join_key: str) -> DataFrame:
    """Materialize a join with an aggregate. The aggregate is materialized first so that AQE can split skewed keys."""
    aggregate = materialize(aggregate)
    joined = materialize(df.join(aggregate, join_key))
    release_scratch_tables(aggregate)
    return joined


def _with_words(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the distinct segments with their ``words``. Each text is split once, regardless of its segment count."""
    segments_by_doc = segments.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "windows")).alias("stretches")
    )
    tokenized = texts.join(
        segments_by_doc.hint("shuffle_hash"), list(ROW_KEY)
    ).withColumn("all", words(F.col("text")))
    segment_words = F.slice("all", F.col("start") + 1, F.col("windows") + (window - 1))
    return (
        tokenized.select(*ROW_KEY, "all", F.inline("stretches"))
        .withColumn("words", segment_words)
        .drop("all")
    )


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge duplicate segments that are adjacent in both documents, up to about `_PASSAGE_WINDOWS` windows."""
    duplicates = segments.filter(F.col("owner") < F.col("doc_id")).select(
        *ROW_KEY,
        *_OWNER_KEYS,
        (F.col("start") - F.col("owner_start")).alias("shift"),
        F.floor(F.col("owner_start") / _PASSAGE_WINDOWS).alias("block"),
        "owner_start",
        "windows",
    )
    alignment_keys = [*ROW_KEY, *_OWNER_KEYS, "shift", "block"]
    preceding_windows = F.sum("windows").over(
        Window.partitionBy(*alignment_keys).orderBy("owner_start")
    ) - F.col("windows")
    runs = (
        duplicates.repartition(*ROW_KEY)
        .distinct()
        .withColumn("skipped", F.col("owner_start") - preceding_windows)
    )
    merged = runs.groupBy(*alignment_keys, "skipped").agg(
        F.min("owner_start").alias("start"),
        F.sum("windows").cast("int").alias("windows"),
    )
    return merged.select(*ROW_KEY, *_PASSAGE_KEYS)
