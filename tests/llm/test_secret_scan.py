"""All keys, tokens and passwords in this module are fake test data."""

import random
import re
import string

import pytest

from eventlens.llm.secret_scan import (
    ALPHABET,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "to\u212aen",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "🙂",
    "abc",
    "AKIA",
    "12345678",
    "09af" * 4,
]


def find_expected_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def collect_spans(scanned_df):
    return [(row.doc_id, tuple(map(tuple, row.spans))) for row in scanned_df.collect()]


def test_known_patterns_match_reference_regex_search(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "token=token =abcdefgh", "é secret: hunter22 " * 5_000]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(150)]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    untrained_model = train_randomness_model(
        generate_training_samples(documents(spark, []))
    )
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), untrained_model
    )
    assert {span[0] for text in texts for span in find_expected_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    assert to_multiset(collect_spans(scanned_df)) == to_multiset(
        (doc_id, find_expected_spans(text)) for doc_id, text in rows
    )
    assert scan_secrets(documents(spark, []), untrained_model).isEmpty()


def test_distinguishes_unseen_random_strings_from_identifiers(spark):
    rng = random.Random(1)
    words = [
        word.strip(".").lower()
        for word in split(generate_text(99, 500))
        if len(word) > 5
    ]
    model = train_randomness_model(
        generate_training_samples(
            documents(spark, [generate_text(seed, 2_000) for seed in range(10)])
        )
    )
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    identifiers = [
        separator.join(rng.choices(words, k=4))
        for separator in ("", "_", "/")
        for _ in range(30)
    ]
    identifiers += [
        "".join(map(str.capitalize, rng.choices(words, k=4))) for _ in range(30)
    ] + ["4" * 8 + "1234567890"]
    spans_by_doc = dict(
        collect_spans(
            scan_secrets(
                documents(spark, [f"🙂 ({token})" for token in keys + identifiers]),
                model,
            )
        )
    )
    assert sum(
        ("random", 3, 3 + len(key)) in spans_by_doc[i] for i, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert not any(spans_by_doc[len(keys) + i] for i in range(len(identifiers)))


def test_likelihood_ratios_use_smoothed_transition_frequencies(spark):
    samples_df = frame(
        spark,
        "text string, label int",
        [("aab a", 1), ("aa", 0), ("aa", None), (None, 1)],
    )
    model = train_randomness_model(
        samples_df.selectExpr("text", "label = 1 AS is_random"), prior_weight=1, noise=0
    )
    ratios_after_a = {
        next_char: 2 ** model.log_ratios[ord("a") * 128 + ord(next_char)]
        for next_char in "ac"
    }
    assert ratios_after_a == pytest.approx(
        {"a": ((1 + 2 / 68) / 3) / ((1 + 2 / 67) / 2), "c": (1 / 68 / 3) / (1 / 67 / 2)}
    )


def test_counts_each_transition_once_in_long_tokens(spark):
    rng = random.Random(2)
    model = RandomnessModel([float(pair_index) for pair_index in range(128**2)])
    tokens = [
        "".join(rng.choices(ALPHABET, k=size))
        for size in (1, 2, 1_024, 1_025, 1_026, 50_000)
    ]
    tokens_df = frame(spark, "token string", zip(tokens))
    expected = [
        sum(ord(first) * 128 + ord(second) for first, second in zip(token, token[1:]))
        for token in tokens
    ]
    assert [
        row[0] for row in tokens_df.select(model.evidence(tokens_df.token)).collect()
    ] == expected
