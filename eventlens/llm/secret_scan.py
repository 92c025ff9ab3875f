"""Detect credentials in text using known patterns and a character-level randomness model.

Two first-order Markov chains over characters are trained, one on random strings and one on ordinary identifiers.
A long token is flagged as a secret if it is far more likely under the first. The scan is a single projection.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import (
    array_sum,
    complex_literal,
    doc_id,
    let,
    find_matches,
    evaluate_once,
    prefix_sums,
    text_or_empty,
)
from eventlens.llm.frames import sample_texts

# Known patterns: an assignment to a credential-like name, an access key id, and a long hexadecimal string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_letters + string.digits + "+/_-"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_OVERLAPPING_CHUNKS = "(?=(.{2,1025})).{1,1024}"
_ASCII_SIZE = 128
_WORDS_PER_SAMPLE = 12
_SAMPLE_LANES = 8


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier), in bits, for each ASCII character transition."""

    log_ratios: list[float]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token of `ALPHABET` characters. Long blobs are scored in chunks."""
        chunks = find_matches(token, _OVERLAPPING_CHUNKS, 1)

        def score_chunk(table: Column, chunk: Column) -> Column:
            return array_sum(
                F.transform(
                    _encode_transitions(chunk), lambda pair: F.get(table, pair)
                ),
                "double",
            )

        return let(
            complex_literal(self.log_ratios, "array<double>"),
            lambda table: array_sum(
                F.transform(chunks, lambda chunk: score_chunk(table, chunk)), "double"
            ),
        )


def train_randomness_model(
    samples: DataFrame, *, prior_weight: float = 20.0, noise: float = 0.02
) -> RandomnessModel:
    """Fit both Markov chains to the character transitions in ``samples`` (``text``, ``is_random``).

    To handle rare characters, transitions are smoothed toward the chain's overall character frequencies with
    ``prior_weight`` pseudo-counts. A uniform distribution is mixed in with weight ``noise`` so no single pair dominates.

    Rows with a null are ignored, and samples are split at characters outside `ALPHABET`. Only the transition counts
    are collected to the driver. With no samples, both chains are uniform and no token is classified as random.
    """
    tokens = samples.select(
        "is_random",
        F.explode(find_matches(text_or_empty(), f"{_TOKEN_CHARACTER}+")).alias("run"),
    )
    pairs = tokens.select(
        "is_random", F.explode(_encode_transitions(F.col("run"))).alias("pair")
    )
    counts = Counter(
        {
            (label, pair): n
            for label, pair, n in pairs.groupBy("is_random", "pair").count().collect()
        }
    )
    codes = ALPHABET.encode()
    log_ratios = [0.0] * _ASCII_SIZE**2
    for is_random, sign in ((True, 1), (False, -1)):
        count_matrix = [
            [counts[is_random, first * _ASCII_SIZE + second] for second in codes]
            for first in codes
        ]
        priors = _normalize([sum(column) + 1 for column in zip(*count_matrix)])
        for first, row in zip(codes, count_matrix):
            for second, prob in zip(
                codes,
                _normalize([n + prior_weight * prior for n, prior in zip(row, priors)]),
            ):
                log_ratios[first * _ASCII_SIZE + second] += sign * math.log2(
                    (1 - noise) * prob + noise / len(codes)
                )
    return RandomnessModel(log_ratios)


def generate_training_samples(documents: DataFrame, *, texts: int = 1000) -> DataFrame:
    """Generate synthetic labelled samples from at most ``texts`` documents, so no dataset of leaked keys is needed.

    Negative samples are adjacent words joined in common naming styles, mimicking identifiers in the corpus's languages.
    Positive samples are digests of those words in common key encodings, mimicking random strings.
    """
    bucket = F.pmod(F.xxhash64(doc_id()), F.lit(_SAMPLE_LANES)).alias("label")
    sample = sample_texts(
        documents.select(bucket, text_or_empty().alias("text")), texts // _SAMPLE_LANES
    )
    tokenized = sample.select(
        evaluate_once(
            find_matches(
                F.col("text"), r"(?<![A-Za-z0-9])[A-Za-z]{2,24}(?![A-Za-z0-9])"
            )
        ).alias("words")
    )
    starts = F.when(
        F.size("words") >= 3,
        F.sequence(F.lit(1), F.size("words") - 2, F.lit(_WORDS_PER_SAMPLE)),
    )
    phrases = tokenized.select("words", F.explode(starts).alias("start")).select(
        F.lower(F.concat_ws(" ", F.slice("words", F.col("start"), 3))).alias("phrase")
    )
    phrase = F.col("phrase")
    phrase_hash = F.crc32("phrase")

    def choose_style(*styles: Column) -> Column:
        return F.elt((phrase_hash % len(styles) + 1).cast("int"), *styles)

    def replace_spaces(text: Column, separator: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(separator))

    identifier = choose_style(
        *(replace_spaces(phrase, separator) for separator in ("", "_", "-", "/")),
        replace_spaces(F.initcap(phrase), ""),
        replace_spaces(F.upper(phrase), "_"),
        F.concat_ws(
            "_", replace_spaces(phrase, "_"), (phrase_hash % 2030).cast("string")
        ),
    )
    digest = F.sha2(phrase, 224)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    key = choose_style(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base64),
        F.lower(base64),
    )
    return phrases.select(
        F.stack(F.lit(2), identifier, F.lit(False), key, F.lit(True)).alias(
            "text", "is_random"
        )
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_bits_per_character: float = 1.0,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for every row of ``documents``.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by `KINDS` order. Spans of one
    kind are leftmost, non-overlapping matches; different kinds may overlap. An assignment's span includes its name.
    A ``random`` span is a whole token of at least ``min_length`` `ALPHABET` characters that contains a letter and
    whose log-likelihood ratio per transition is at least ``min_bits_per_character``.

    Null or empty text has no spans. Rows are scanned independently regardless of id, and empty input returns
    an empty result.
    """

    def has_min_value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.evidence(token) >= min_bits_per_character * (F.length(token) - 1)
        )

    text = text_or_empty()
    unsorted_spans = F.concat(
        _find_spans(text, "assign", ASSIGNMENT, has_min_value_length),
        _find_spans(text, "access", ACCESS_KEY),
        _find_spans(text, "hex", HEX_RUN),
        _find_spans(
            text, "random", rf"(?<![\w+/-])[\w+/-]{{{min_length},}}", looks_random
        ),
    )
    fields = ("kind", "start", "end")
    spans = F.transform(
        F.sort_array(unsorted_spans),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return documents.select(doc_id(), evaluate_once(spans).alias("spans"))


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return spans of ``pattern`` matches that satisfy ``predicate``, deriving offsets from the gaps between matches."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.length)
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(
                match.passed,
                F.struct(
                    (end - match.length).alias("start"),
                    F.lit(KINDS.index(kind)).alias("rank"),
                    F.lit(kind).alias("kind"),
                    end.alias("end"),
                ),
            ),
        )
        return F.when(
            F.array_contains(matches.passed, True), F.array_compact(spans)
        ).otherwise(F.array())

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), predicate(match).alias("passed")
        )

    return let(F.transform(find_matches(text, pattern), evaluate_match), build_spans)


def _normalize(weights: list[float]) -> list[float]:
    total = sum(weights)
    return [weight / total for weight in weights]


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent characters in an ASCII token as an integer."""
    pairs = find_matches(token, "(?=(..))", 1)
    return F.transform(
        pairs,
        lambda pair: F.ascii(pair) * _ASCII_SIZE + F.ascii(F.right(pair, F.lit(1))),
    )
