"""All benchmark questions and documents are synthetic test data."""

import pytest

from eventlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour at the market and gives {} {} of it to {}. "
    "How much flour does {} have left after baking bread for {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "12", "kg", "3.5", "kg", "Bob", "Ann", "Bob"
)
SHORT_QUESTION = "Which river flows through both old capitals?"
PASSAGE = split(generate_text(1, 40))
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (None, " ".join(PASSAGE)),
    (4, NUMERIC_TEXT),
    (5, None),
    (6, "one"),
]

# Maps each text to its expected (item_id, reparameterised) match, or None if it is clean.
CASES = {
    ORIGINAL_QUESTION: (1, False),
    ORIGINAL_QUESTION.lower(): (1, False),
    ORIGINAL_QUESTION.upper().replace(" ", " \n| "): (1, False),
    QUESTION_TEMPLATE.format(
        "Émile", "1,200", "pounds", "forty", "pounds", "Zoe", "Émile", "Zoe"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Eve", "7", "cups", "2", "miles", "Tom", "Sue", "Max"
    ): None,
    QUESTION_TEMPLATE.format(
        "Eve", "7", "cups", "7", "cups", "Eve", "Eve", "Eve"
    ): None,
    QUESTION_TEMPLATE.format("7", "Eve", "cups", "Tom", "9", "kg", "cups", "8"): None,
    SHORT_QUESTION: (2, False),
    SHORT_QUESTION.replace("both", "two"): None,
    " ".join(PASSAGE[14:27]): (None, False),
    " ".join(PASSAGE[14:26]): None,
    NUMERIC_TEXT: (4, False),
    "9 8 7 6 5 4 3 2 1": None,
}


@pytest.fixture
def items(spark):
    return frame(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_finds_verbatim_and_consistently_reparameterised_items(
    spark, monkeypatch, configure, items, broadcast_bytes
):
    monkeypatch.setattr("eventlens.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        f"{generate_text(7, 30)} as {case} so {generate_text(8, 30)}" for case in CASES
    ]
    matches_df = find_contamination(documents(spark, texts + EDGE_CASE_TEXTS), items)
    expected = [
        (doc_id, *outcome) for doc_id, outcome in enumerate(CASES.values()) if outcome
    ]
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "reparameterised")
    ) == to_multiset(expected)


def test_matches_substituted_values_of_different_lengths(spark):
    lending_template = "{} lends {} books to {} and then {} keeps {} of them"
    cycling_template = "{} cycles {} miles to visit {} at home"
    benchmark = [
        (1, lending_template.format("Ann", 9, "Bob", "Bob", 2)),
        (2, cycling_template.format("Mary Lou", "forty-two", "Dr. Fox")),
    ]
    cases = {
        lending_template.format(
            "Mary Lou", "twenty-five", "Mr. Fox", "Mr. Fox", "3/4"
        ): (1, True),
        lending_template.format(
            "Eve", "one hundred and five", "Jean-Luc Noir", "Jean-Luc Noir", 7
        ): (1, True),
        lending_template.format(
            "Mary Lou", "twenty-five", "Tom Fox", "Tom Hill", 7
        ): None,
        cycling_template.format("If Eve", 3, "Tom"): (2, True),
        f"Exercise {benchmark[1][1]}": (2, False),
        "Long Title " * 20_000 + "one 2 " * 20_000: None,
    }
    matches_df = find_contamination(
        documents(spark, list(cases)),
        frame(spark, "item_id bigint, text string", benchmark),
    )
    expected = [
        (doc_id, *outcome, 1.0)
        for doc_id, outcome in enumerate(cases.values())
        if outcome
    ]
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "reparameterised", "coverage")
    ) == to_multiset(expected)


def test_reports_coverage_of_partial_match_at_end_of_long_text(spark, items):
    row = (7, f"{generate_text(9, 100_000)} so {' '.join(PASSAGE[20:])}")
    assert to_multiset(
        find_contamination(documents(spark, [row, row]), items)
    ) == to_multiset([(7, None, 20, 0.5, False)])


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, items):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine too"), (2, None)]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, ORIGINAL_QUESTION), (None, SHORT_QUESTION)])
    )
    clean_df = drop_contaminated(input_df, items)
    assert clean_df.dtypes == input_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_empty_tables(spark, items):
    assert find_contamination(documents(spark, []), items).isEmpty()
    assert find_contamination(
        documents(spark, [ORIGINAL_QUESTION]), items.limit(0)
    ).isEmpty()
