import re

import numpy as np
import pytest

from eventlens.llm import language
from eventlens.llm.frames import sample_texts
from eventlens.llm.language import (
    identify_languages,
    vectorize_texts,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

LANGUAGES = ["de", "en", "ru"]


def kernel(left, right):
    def extract_ngrams(text):
        normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        return {
            normalized[start : start + size]
            for size in range(1, 5)
            for start in range(len(normalized) - size + 1)
        } - {" "}

    left_ngrams = list(map(extract_ngrams, left))
    right_ngrams = list(map(extract_ngrams, right))
    return np.array(
        [
            [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def make_labelled_documents(spark, labelled_texts):
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(None, text, lang, None) for text, lang in labelled_texts],
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_texts = [
        (generate_text(seed, 60, lang), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    edge_cases = [
        (None, "en"),
        ("123", "digits"),
        (generate_text(0, 50), None),
        labelled_texts[0],
    ]
    return train_language_model(
        make_labelled_documents(spark, labelled_texts + edge_cases),
        texts_per_language=30,
        landmarks=12,
    )


@pytest.mark.parametrize("segment", [7, 2**20])
def test_vector_dot_products_match_presence_kernel(monkeypatch, segment):
    monkeypatch.setattr(language, "_SEGMENT_CHARACTERS", segment)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(seed, 15, lang) for seed in range(2) for lang in LANGUAGES),
    ]
    vectors = vectorize_texts(texts, 4).rows
    assert vectors @ vectors.T == pytest.approx(kernel(texts, texts), abs=1e-5)


def test_scores_match_exact_ridge_regression_when_all_texts_are_landmarks(spark):
    labelled_texts = [
        (generate_text(seed, 20, lang), lang) for lang in LANGUAGES for seed in range(3)
    ]
    train_texts = [text for text, _ in labelled_texts]
    test_texts = [generate_text(9, 8, lang) for lang in LANGUAGES]
    targets = np.equal.outer([lang for _, lang in labelled_texts], LANGUAGES)
    expected = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 9 * 0.01 * np.eye(9), targets
    )
    predictions_df = identify_languages(
        documents(spark, test_texts),
        train_language_model(
            make_labelled_documents(spark, labelled_texts), ridge=0.01
        ),
    )
    assert [row.score for row in sorted(predictions_df.collect())] == pytest.approx(
        expected.max(axis=1), abs=1e-4
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    assert model.languages == LANGUAGES
    labelled_texts = [
        (generate_text(100 + size, size, lang), lang)
        for size in (5, 8, 20, 300, 60_000)
        for lang in LANGUAGES
    ]
    predictions_df = identify_languages(
        documents(spark, [text for text, _ in labelled_texts], lang="wrong"), model
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == [
        lang for _, lang in labelled_texts
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (3, "12 ½ 🙂 _"), (4, "漢")]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert to_multiset(predictions_df) == to_multiset(
        [(1, "und", 0), (1, "und", 0), (None, "und", 0), (3, "und", 0), (4, "de", 0)]
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained_model = train_language_model(documents(spark, []))
    assert to_multiset(
        identify_languages(documents(spark, ["text"]), untrained_model)
    ) == to_multiset([(0, "und", 0)])


def test_sampling_is_deterministic_and_capped_per_label(spark):
    df = spark.range(5_000).selectExpr(
        "if(id < 3, NULL, 'big') AS label", "string(id) AS text"
    )
    sample = to_multiset(sample_texts(df, 100).drop("draw"))
    assert sample == to_multiset(sample_texts(df.repartition(7), 100).drop("draw"))
    assert sum(label is None for label, _ in sample) == 3
    assert sum(label == "big" for label, _ in sample) == 100


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(50_000).selectExpr(
        "'en' AS label", "string(least(id, 999)) AS text"
    )
    sample = sample_texts(df, 100).collect()
    assert len(sample) == 100
    assert to_multiset(sample) == to_multiset(sample_texts(df.distinct(), 100))
