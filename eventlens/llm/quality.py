"""Quality filtering based on simple counts and on histogram distances from language profiles.

Lists, all-caps text, leftover markup and keyword stuffing have a different character class distribution from
prose, or lack its most common words. Both histograms are compared with profiles fitted on a corpus, using the
base-2 Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). Scoring is a single projection
with no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import (
    array_sum,
    complex_literal,
    count_covered_positions,
    doc_id,
    let,
    evaluate_once,
    text_or_empty,
    get_window_items,
    words,
)
from eventlens.llm.frames import pack_rows

# Each character is assigned to the first matching class. Unmatched characters go to a final symbol class.
CHARACTER_CLASSES = {
    "white space": r"[\s\p{Z}]",
    "small or caseless letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "capitals": r"\p{L}",
    "punctuation of prose": r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    "digits": r"\p{N}",
}
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MAX_LANGUAGES = 1000

_POSITION_MASK = 2**31 - 1
_PROFILES_SCHEMA = "array<struct<lang:string,class_shares:array<double>,terms:array<string>,term_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's typical character class distribution and the relative frequencies of its most common words."""

    lang: str
    class_shares: list[float]
    terms: list[str]
    term_shares: list[float]


@dataclass(frozen=True, kw_only=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows. The character class check applies to texts with at least ``min_class_words`` words, and the common term
    check to those with at least ``min_term_words``. Both distance thresholds are relaxed by the divergence expected
    from sampling noise at the text's word count, scaled by ``noise_allowance``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.15
    max_term_distance: float = 0.3
    min_class_words: int = 10
    min_term_words: int = 50
    noise_allowance: float = 1.5


def fit_language_profiles(
    documents: DataFrame,
    *,
    common_terms: int = 20,
    term_length: int = 5,
    min_characters: int = 10_000,
) -> list[LanguageProfile]:
    """Fit a profile for each non-null ``lang`` with at least ``min_characters`` of text, using all of its documents.

    Character class shares are medians across documents, computed in thousandths, which makes them robust to a
    minority of junk documents. The terms approximate topic-independent function words: they are the most frequent
    words of at most ``term_length`` letters, with ties broken alphabetically.
    """
    text, size = F.col("text"), F.col("size")
    texts = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & (text != ""))
    class_counts = texts.select(
        "lang",
        F.length(text).alias("size"),
        evaluate_once(_count_character_classes(text)).alias("counts"),
    )
    shares = (
        F.rint(F.col("counts")[index] / size * 1000)
        for index in range(len(CHARACTER_CLASSES) + 1)
    )
    medians = class_counts.groupBy("lang").agg(
        F.array(*map(F.median, shares)).alias("shares"), F.sum(size).alias("size")
    )
    language_stats = (
        medians.filter(size >= min_characters)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a language column?"
        )

    eligible_texts = texts.filter(
        F.col("lang").isin([row.lang for row in language_stats])
    )
    top_terms = _count_terms(eligible_texts, common_terms, term_length).collect()
    profiles = []
    for lang, per_mille_shares, _ in language_stats:
        ranked_terms = sorted(
            (row for row in top_terms if row.lang == lang), key=lambda row: row.place
        )
        class_shares = [
            (share + 1) / (sum(per_mille_shares) + len(per_mille_shares))
            for share in per_mille_shares
        ]
        term_shares = [row.uses / ranked_terms[0].uses for row in ranked_terms[1:]]
        profiles.append(
            LanguageProfile(
                lang, class_shares, [row.term for row in ranked_terms[1:]], term_shares
            )
        )
    return profiles


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, quality metrics and the pass/fail flag ``kept`` for every row of ``documents``.

    ``word_chars`` counts the characters in words, and ``n_symbols`` those matching `SYMBOL`. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in five-word windows that
    occur more than once. Each text is scored against ``nearest_lang``, the profile with the lowest sum of the two
    divergences (ties go to the first by name), so a missing or incorrect ``lang`` does not affect its result.

    A null text is treated as empty and flagged as ``base_failed``. A distance is null, and its check is skipped, if
    the text is too short or there are no profiles. Rows are evaluated independently, regardless of their IDs.
    Empty input returns an empty result.
    """
    results = documents.select(
        doc_id(), evaluate_once(_apply_quality_rules(profiles, rules)).alias("verdict")
    )
    return results.select(
        "doc_id",
        "verdict.base.*",
        "verdict.base_failed",
        "verdict.kept",
        "verdict.nearest.*",
    )


def drop_low_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`."""
    return (
        pack_rows(
            documents,
            evaluate_once(_apply_quality_rules(profiles, rules).kept).alias("kept"),
        )
        .filter("kept")
        .select("row.*")
    )


def _count_terms(texts: DataFrame, common_terms: int, term_length: int) -> DataFrame:
    """Rank each language's most frequent terms. The row with ``place`` 1 has an empty term and the total word count."""
    word = F.col("word")
    tokens = texts.select("lang", F.explode(words(F.col("text"))).alias("word"))
    word_counts = tokens.groupBy(
        "lang", F.when(F.length(word) <= term_length, word).alias("word")
    ).count()
    terms = F.array_compact(
        F.array(F.lit(""), F.when(word.rlike(r"^[\p{L}\p{M}]+\z"), word))
    )
    term_counts = (
        word_counts.withColumn("term", F.explode(terms))
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("uses"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "term")
    )
    return term_counts.withColumn("place", rank).filter(
        F.col("place") <= common_terms + 1
    )


def _apply_quality_rules(
    profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    def compute_metrics(tokens: Column) -> Column:
        best_match = _find_nearest_profile(text_or_empty(), tokens, profiles)
        return F.struct(
            _compute_base_metrics(text_or_empty(), tokens).alias("base"),
            best_match.alias("fit"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        base, best_match = metrics.base, metrics.fit
        is_repetitive = (
            100 * base.n_repeat_words > rules.max_repeat_percent * base.n_words
        )
        base_failed = (base.n_words < rules.min_words) | is_repetitive
        passed, distances = ~base_failed, []
        for name, comparison, min_words, max_distance in (
            (
                "class_distance",
                best_match.classes,
                rules.min_class_words,
                rules.max_class_distance,
            ),
            (
                "term_distance",
                best_match.terms,
                rules.min_term_words,
                rules.max_term_distance,
            ),
        ):
            divergence = F.when(
                base.n_words >= max(min_words, 1), comparison.divergence
            )
            sampling_noise = F.try_divide(
                comparison.bins - 1, 8 * math.log(2) * base.n_words
            )
            passed &= F.coalesce(
                divergence <= max_distance**2 + rules.noise_allowance * sampling_noise,
                F.lit(True),
            )
            distances.append(F.sqrt(divergence).alias(name))
        nearest = F.struct(
            F.when(base.n_words > 0, best_match.lang).alias("nearest_lang"), *distances
        )
        flags = base_failed.alias("base_failed"), passed.alias("kept")
        return F.struct(base.alias("base"), *flags, nearest.alias("nearest"))

    return let(let(words(text_or_empty()), compute_metrics), apply_thresholds)


def _compute_base_metrics(text: Column, tokens: Column) -> Column:
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, SYMBOL, "")),
        "n_dup_lines": let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            _count_duplicates,
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. Items with equal keys must be adjacent when sorted."""

    def select_duplicates(sorted_items: Column, keys: Column) -> Column:
        def is_duplicate(_: Column, index: Column) -> Column:
            return (F.get(keys, index) == F.get(keys, index - 1)) | (
                F.get(keys, index) == F.get(keys, index + 1)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(
        F.sort_array(items),
        lambda sorted_items: let(
            F.transform(sorted_items, key), partial(select_duplicates, sorted_items)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash prefilter rules out most texts and windows, so only the remaining candidates are compared as strings.
    """

    def hash_pairs(items: Column, offset: int) -> Column:
        return F.zip_with(
            items,
            F.slice(items, offset + 1, F.size(items)),
            lambda left, right: F.xxhash64(left, right),
        )

    def count_verified_repeats(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes,
            lambda value, index: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(index),
        )
        candidates = _find_duplicates(
            indexed_hashes, lambda value: value.bitwiseAND(~_POSITION_MASK)
        )
        starts = F.transform(
            candidates, lambda value: value.bitwiseAND(_POSITION_MASK).cast("int")
        )
        windows = F.transform(
            F.filter(starts, lambda start: start + REPEAT_WINDOW <= F.size(tokens)),
            lambda start: F.struct(
                F.concat_ws(" ", *get_window_items(tokens, start, REPEAT_WINDOW)).alias(
                    "phrase"
                ),
                start.alias("start"),
            ),
        )
        repeated_windows = _find_duplicates(windows, lambda window: window.phrase)
        return F.when(
            _count_duplicates(hashes) > 0,
            count_covered_positions(repeated_windows.start, REPEAT_WINDOW),
        ).otherwise(0)

    four_word_hashes = let(
        hash_pairs(tokens, 1), lambda bigram_hashes: hash_pairs(bigram_hashes, 2)
    )
    return let(four_word_hashes, count_verified_repeats)


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class by removing one class at a time, so later patterns scan less text."""
    # Spaces and a-z make up most of a text, and simple patterns remove them faster than the full Unicode classes.
    fast_paths = [
        lambda col: F.replace(col, F.lit(" "), F.lit("")),
        lambda col: F.regexp_replace(col, "[a-z]+", ""),
    ]
    steps = list(zip_longest(CHARACTER_CLASSES.values(), fast_paths))

    def count_from_step(step: int, remaining: Column) -> Column:
        if step == len(steps):
            return F.array(F.length(remaining))
        pattern, fast_path = steps[step]
        return let(
            F.regexp_replace(
                fast_path(remaining) if fast_path else remaining, f"{pattern}+", ""
            ),
            lambda stripped: F.concat(
                F.array(F.length(remaining) - F.length(stripped)),
                count_from_step(step + 1, stripped),
            ),
        )

    return count_from_step(0, text)


def _count_values(items: Column) -> Column:
    """Return a map from each distinct item to its count. Intended for low-cardinality arrays."""

    def count_and_remove(acc: Column, item: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            counts = F.map_concat(
                acc.uses, F.create_map(item, F.size(acc.rest) - F.size(remaining))
            )
            return F.struct(remaining.alias("rest"), counts.alias("uses"))

        return let(F.array_remove(acc.rest, item), update_state)

    initial_state = F.struct(
        items.alias("rest"), complex_literal({}, "map<string,int>").alias("uses")
    )
    return F.aggregate(F.array_distinct(items), initial_state, count_and_remove).uses


def _find_nearest_profile(
    text: Column, tokens: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    def score_profile(histograms: Column, profile: Column) -> Column:
        term_counts = F.transform(
            profile.terms,
            lambda term: F.coalesce(
                F.try_element_at(histograms.common, term), F.lit(0)
            ),
        )
        term_divergence = _jensen_shannon_divergence(
            _append_remainder_bin(term_counts, F.size(tokens)),
            _append_remainder_bin(profile.term_shares, F.lit(1)),
        )
        return let(
            F.array(
                _jensen_shannon_divergence(histograms.classes, profile.class_shares),
                term_divergence,
            ),
            lambda comparisons: F.struct(
                (comparisons[0].divergence + comparisons[1].divergence).alias("total"),
                profile.lang.alias("lang"),
                comparisons[0].alias("classes"),
                comparisons[1].alias("terms"),
            ),
        )

    vocabulary = sorted({term for profile in profiles for term in profile.terms})
    vocabulary_counts = let(
        F.filter(tokens, lambda word: word.isin(vocabulary)), _count_values
    )
    candidates = complex_literal(
        [asdict(profile) for profile in profiles], _PROFILES_SCHEMA
    )
    return let(
        F.struct(
            _count_character_classes(text).alias("classes"),
            vocabulary_counts.alias("common"),
        ),
        lambda histograms: F.array_min(
            F.transform(candidates, lambda profile: score_profile(histograms, profile))
        ),
    )


def _append_remainder_bin(bins: Column, total: Column) -> Column:
    """Append a bin containing ``total`` minus the sum of ``bins``."""
    return let(
        bins,
        lambda values: F.concat(values, F.array(total - array_sum(values, "double"))),
    )


def _jensen_shannon_divergence(counts: Column, expected_shares: Column) -> Column:
    """Return a histogram's Jensen-Shannon ``divergence`` from ``expected_shares`` and its number of ``bins``."""

    def relative_entropy_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(bins: Column, total_count: Column) -> Column:
        observed_shares = F.transform(bins, lambda count: count / total_count)
        terms = F.zip_with(
            observed_shares,
            expected_shares,
            lambda p, q: relative_entropy_term(p, q) + relative_entropy_term(q, p),
        )
        divergence = F.greatest(
            array_sum(terms, "double") / (2 * math.log(2)), F.lit(0.0)
        )
        return F.struct(divergence.alias("divergence"), F.size(bins).alias("bins"))

    return let(
        counts,
        lambda bins: let(
            F.greatest(array_sum(bins, "double"), F.lit(1)),
            partial(compute_divergence, bins),
        ),
    )
