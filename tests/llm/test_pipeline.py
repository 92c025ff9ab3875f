import zlib
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventlens.llm.chunks import build_tokenizer, read_tokenizer_definition
from eventlens.llm.token_store import read_token_store
from eventlens.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset, frame

CLEAN_DOCS = [
    (seed, generate_text(seed, 240), "en", "a" if seed < 20 else None)
    for seed in range(70)
]
# The low-quality documents, duplicates and benchmark item are synthetic test data.
LOW_QUALITY_DOCS = [
    (100 + i, text, None, "a")
    for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(100, 240).upper()])
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1].replace(" ", "\n", 3), "en", None),
]
BENCHMARK_ITEM = generate_text(300, 20)
CONTAMINATED_DOCS = [
    (
        300,
        f"{generate_text(301, 120)} {BENCHMARK_ITEM} {generate_text(302, 120)}",
        "en",
        "a",
    )
]


def write_input_data(input_dir, rows):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), input_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    input_dir = write_input_data(tmp_path, [])
    docs_df = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        )
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(
            docs_df.select("doc_id", "text", "lang", "source")
        ) == to_multiset(expected)


def test_resumed_run_writes_mixed_clean_documents(spark, tmp_path):
    input_dir = write_input_data(
        tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    output_dir = str(tmp_path / "out")
    with mock.patch(
        "eventlens.llm.token_store.read_token_store", side_effect=OSError
    ), pytest.raises(OSError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with mock.patch(
        "eventlens.llm.mixing.mix_documents", side_effect=AssertionError("already done")
    ):
        result_df = corpus_pipeline.run(spark, input_dir, output_dir)
    stored_rows = read_token_store(spark, f"{output_dir}/token_output/store").collect()
    tokenizer = build_tokenizer(read_tokenizer_definition())
    assert to_multiset(result_df) == to_multiset(
        (*row[:3], zlib.crc32(row.token_ids)) for row in stored_rows
    )
    assert Counter(CLEAN_DOCS[row.doc_id][3] for row in stored_rows) == {
        "a": 50,
        None: 20,
    }
    for row in stored_rows:
        *token_ids, end_id = memoryview(row.token_ids).cast("I")
        assert (tokenizer.decode(token_ids), end_id) == (CLEAN_DOCS[row.doc_id][1], 2)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_input_data(tmp_path, rows)).isEmpty()
