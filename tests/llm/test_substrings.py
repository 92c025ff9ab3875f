import random

import pyarrow as pa
import pytest

from eventlens.llm import substring_steps
from eventlens.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset


def deduplicate_brute_force(rows, window):
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


def join_random_slices(rng, source_words):
    starts = [rng.randrange(len(source_words)) for _ in range(rng.randint(1, 3))]
    separator = rng.choice([" ", "\n", " \t"])
    return separator.join(
        word
        for start in starts
        for word in source_words[start : start + rng.randint(40, 130)]
    )


def test_matches_brute_force_with_fifty_word_windows(spark):
    rng = random.Random(0)
    source_words = split(generate_text(1, 1_500))
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same " * 700,
        "a b c " * 90,
        "b c a " * 30,
        long_text,
        f"x {long_text} y",
    ]
    texts += [
        f"{i} {' '.join(split(generate_text(3, 60))[:size])} {i}"
        for i, size in enumerate([49, 49, 50, 51])
    ]
    texts += [
        f"{generate_text(4, 70)} {generate_text(4, 70)}",
        *(join_random_slices(rng, source_words) for _ in range(40)),
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += rows[-5:]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), shard_bytes=20_000
    )
    assert to_multiset(cleaned_df.drop("removed")) == to_multiset(
        deduplicate_brute_force(rows, 50)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (4, 5), (12, 2)])
def test_matches_brute_force_with_small_vocabularies(spark, window, vocabulary):
    rng = random.Random(window)
    words = ["é" * (i + 1) for i in range(vocabulary)]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window=window, shard_bytes=2_000
    )
    assert to_multiset(cleaned_df.drop("removed")) == to_multiset(
        deduplicate_brute_force(rows, window)
    )


def test_distinct_texts_with_same_id_are_not_merged(spark):
    first, second, other = (generate_text(seed, 240) for seed in range(3))
    shared = generate_text(3, 240)
    alternate_shared = generate_text(4, 240)
    rows = [
        (1, f"{first} {shared} {other}"),
        (1, f"{other} {shared} {second}"),
        (2, f"{first} {shared} {second}"),
    ]
    rows += [
        (doc_id, text.replace(shared, alternate_shared).upper())
        for doc_id, (_, text) in zip([4, 4, 3], rows)
    ]
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)).drop("removed")
    ) == to_multiset(deduplicate_brute_force(rows, 50))


def test_shard_size_is_bounded_with_skewed_ids_and_duplicate_rows(spark, monkeypatch):
    erase_phrases = substring_steps.erase_phrases
    shard_bytes = 10_000

    def erase_with_size_check(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        if shard["text"].nbytes > 3 * shard_bytes:
            raise MemoryError(f"a shard holds {len(shard)} rows")
        return erase_phrases(shard, phrases)

    monkeypatch.setattr(substring_steps, "erase_phrases", erase_with_size_check)
    rows = (
        [(7, generate_text(seed, 60)) for seed in range(200)]
        + [(8, generate_text(0, 60))] * 200
        + [(1, generate_text(1, 60))]
    )
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), shard_bytes=shard_bytes
    )
    assert to_multiset(cleaned_df.drop("removed")) == to_multiset(
        deduplicate_brute_force(rows, 50)
    )


def test_spans_use_word_offsets_and_null_id_rows_are_unchanged(spark):
    rows = [
        (None, "a b c x y z"),
        (1, "a b c"),
        (2, "x y z a b c a b c ab c q a b c"),
        (None, "a b c"),
    ]
    removed_spans_by_text = dict(
        remove_repeated_passages(documents(spark, rows), window=3)
        .select("kept_text", "removed")
        .collect()
    )
    assert removed_spans_by_text == {
        "a b c x y z": [],
        "a b c": [],
        "x y z ab c q": [(3, 9), (12, 15)],
    }


def test_finds_all_phrases_across_multiple_automata(monkeypatch):
    monkeypatch.setattr(substring_steps, "_AUTOMATON_CHARACTERS", 5)
    phrases = pa.table(
        {"phrase": ["a b", "c d", "c d", "e f", "g h"], "owner": [1, 9, 2, 3, 5]}
    )
    shard = pa.table({"doc_id": [5], "text": ["a b 1 c d 2 e f 3 g h"], "copies": [1]})
    cleaned = substring_steps.erase_phrases(shard, phrases)
    assert cleaned["kept_text"].to_pylist() == ["1 2 3 g h"]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
