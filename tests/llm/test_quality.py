import math
import random
import re
from collections import Counter

import pytest

from eventlens.llm.quality import (
    QualityRules,
    LanguageProfile,
    drop_low_quality,
    fit_language_profiles,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset


def base_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def jensen_shannon_distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    english_df, russian_df = (
        documents(spark, [generate_text(seed, 300, lang) for seed in range(12)], lang)
        for lang in ("en", "ru")
    )
    edge_cases_df = documents(spark, EDGE_CASE_TEXTS, "rare").union(
        documents(spark, [generate_text(0, 5_000, "de")], None)
    )
    return fit_language_profiles(
        english_df.union(russian_df).union(edge_cases_df), common_terms=10
    )


def test_profiles_contain_function_words_for_languages_with_enough_text(references):
    assert [profile.lang for profile in references] == ["en", "ru"]
    assert set(references[0].terms) == set("the of and to a in is that it for".split())
    assert sum(references[0].term_shares) == pytest.approx(0.3, abs=0.05)
    assert sum(references[1].class_shares) == pytest.approx(1)


def test_base_counts_match_reference_implementation(spark, references):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("abc", k=size)) for size in (4, 5, 6, 9, 10, 30, 60, 200)
    ]
    boundary_texts = [
        f"{generate_text(1, 5)} {generate_text(2, filler_size)} {generate_text(1, 5)}"
        for filler_size in (39, 40)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                *boundary_texts,
                generate_text(3, 30_000) * 2,
            ]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    quality_df = evaluate_quality(documents(spark, rows), references)
    assert to_multiset(quality_df.select(quality_df.columns[:7])) == to_multiset(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_distances_are_jensen_shannon(spark):
    profile = LanguageProfile(
        "en",
        [0.15, 0.75, 0.04, 0.03, 0.02, 0.01],
        ["the", "of", "and"],
        [0.2, 0.1, 0.05],
    )
    rules = QualityRules(min_class_words=1, min_term_words=1)
    row = evaluate_quality(
        documents(spark, ["the Été, of\tthe 42 #"]), [profile], rules
    ).first()
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance([5, 10, 1, 1, 2, 1], profile.class_shares)
    )
    assert row.term_distance == pytest.approx(
        jensen_shannon_distance([2, 1, 0, 3], [0.2, 0.1, 0.05, 0.65])
    )


def test_drops_only_low_quality_text_regardless_of_language_label(spark, references):
    words = split(generate_text(50, 2_000))
    clean_texts = [
        generate_text(51, 12),
        generate_text(52, 60),
        generate_text(53, 2_000, "ru"),
        generate_text(54, 200) + " " + generate_text(55, 200, "ru"),
    ]
    # Synthetic low-quality texts: all caps, a navigation menu, numbers and keyword stuffing.
    low_quality_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(map(str, range(100))),
    ]
    low_quality_texts.append(" ".join(word for word in words if len(word) > 4))
    input_df = with_conflicting_columns(
        documents(spark, clean_texts + low_quality_texts, lang=None)
    )
    filtered_df = drop_low_quality(input_df, references)
    assert filtered_df.dtypes == input_df.dtypes
    assert (
        sorted(filtered_df.collect()) == sorted(input_df.collect())[: len(clean_texts)]
    )


def test_applies_only_base_rules_for_short_texts_or_missing_profiles(spark, references):
    # Synthetic all-caps text.
    uppercase_df = documents(spark, [generate_text(1, 30).upper()])
    assert not evaluate_quality(uppercase_df, references).first().kept
    for quality_df in evaluate_quality(
        uppercase_df, references, QualityRules(min_class_words=31)
    ), evaluate_quality(uppercase_df, []):
        assert quality_df.select("kept", "class_distance", "term_distance").first() == (
            True,
            None,
            None,
        )


def test_empty_and_whitespace_only_corpora(spark):
    assert fit_language_profiles(documents(spark, [])) == []
    assert evaluate_quality(documents(spark, []), []).isEmpty()
    blank_df = documents(spark, [" " * 20_000])
    assert to_multiset(
        evaluate_quality(blank_df, fit_language_profiles(blank_df)).select("kept")
    ) == to_multiset([(False,)])
