"""Run queries on the sample corpus with production settings and check them against SQL definitions and labels."""

import hashlib
import re
from pathlib import Path

import pytest

from eventlens.llm import queries
from eventlens.llm.__main__ import main
from tests.llm.test_secret_scan import find_expected_spans
from tests.llm.test_simhash import fingerprint
from tests.support import to_multiset, sql, read_table_rows


@pytest.fixture(scope="module")
def texts(shop_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(shop_dir, "documents")
    }


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.divergence_quality, "base_quality_counts"),
        (queries.redirect_url_filter, "url_rule_matches"),
        (queries.repeated_passage_removal, "repeated_passage_removal"),
    ],
)
def test_query_matches_sql_definition(spark, shop_dir, query, definition):
    expected = sql(shop_dir, queries.get_sql_definition(definition))
    actual = query(spark, shop_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def test_quality_filter_agrees_with_labels(spark, shop_dir):
    quality_df = queries.divergence_quality(spark, shop_dir).join(
        queries.read(spark, shop_dir, "labels"), "doc_id"
    )
    predictions_df = quality_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.15


def test_identifies_language_of_held_out_documents(spark, shop_dir):
    predictions_df = queries.string_kernel_language(spark, shop_dir).filter("held_out")
    is_correct = [
        row.lang == row.lang_pred
        for row in predictions_df.join(
            queries.read(spark, shop_dir), "doc_id"
        ).collect()
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_reports_exactly_the_documents_containing_benchmark_items(
    spark, shop_dir, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        (item["item_id"], normalize(item["text"]))
        for item in read_table_rows(shop_dir, "benchmark")
    ]
    normalized_texts = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, item_id)
        for doc_id, text in normalized_texts.items()
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert to_multiset(
        queries.template_contamination(spark, shop_dir).select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_mix_approximates_targets_for_ten_document_sources(spark, shop_dir):
    mixed_df = queries.pareto_source_mix(
        spark, str(Path(shop_dir).with_name("sf0.001"))
    )
    for _, target, sampled_size in (
        mixed_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_secret_digests(spark, shop_dir, texts):
    for row in queries.markov_secret_scan(spark, shop_dir).collect():
        spans = [
            ":".join(map(str, span)) for span in find_expected_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, shop_dir, texts):
    fingerprints_df = queries.simhash_groups(spark, shop_dir).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(fingerprints_df) == to_multiset(
        (doc_id, f"{fingerprint(text) % 2**64:016x}") for doc_id, text in texts.items()
    )


def test_cli_writes_report(spark, shop_dir, texts, tmp_path):
    main(["whole_token_counts", shop_dir, f"{tmp_path}/counts"])
    counts = spark.read.parquet(f"{tmp_path}/counts").collect()
    assert {row.doc_id for row in counts} == texts.keys()
    assert all(row.over_limit == (row.n_tokens > 1024) for row in counts)
