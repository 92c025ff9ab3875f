"""Check token counts and token files against the tokenizers library's output for unchunked texts."""

import io
import json
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from eventlens.llm import chunks
from eventlens.llm.shard_file import CorruptShardError, ShardReader, ShardWriter
from eventlens.llm.token_counts import count_tokens, find_single_token_strings
from eventlens.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b<|endoftext|>'s  \n\n it's 3.5%",
    generate_text(1, 300, "ru"),
    generate_text(2, 40_000),
]
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000'sdZ09.,<|>_àр漢🙂\u0301",
    "'ll",
    "<|endoftext|>",
]


def encode_with_reference_tokenizer(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def collect_token_ids(df):
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def byte_level():
    definition = chunks.read_tokenizer_definition()
    return chunks.build_tokenizer(definition), chunks.TextChunker(definition)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_tokenization_matches_full_text(byte_level, texts):
    tokenizer, chunker = byte_level
    unique_chunks, chunk_indices, offsets = chunker.cut(
        pa.array(["before", *texts]).slice(1)
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        token_ids = [
            token_id
            for i in chunk_indices[start:end]
            for token_id in tokenizer.encode(unique_chunks[i]).ids
        ]
        assert token_ids == tokenizer.encode(text).ids


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_ENTRIES", 3)
    cache = {}
    words = ["x" * length for length in range(50)]
    assert (
        chunks.map_with_cache(words, cache, len)
        == chunks.map_with_cache(words, cache, len)
        == list(range(50))
    )
    assert 0 < len(cache) <= 3


def test_single_token_strings_exclude_entries_split_by_bpe():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_reference_tokenizer(spark, tokenizer_dir, name):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), str(tokenizer_dir / name)
    )
    expected = zip(
        rows,
        encode_with_reference_tokenizer(
            tokenizer_dir / name, [text for _, text in rows]
        ),
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in expected
    )


def test_token_counts_ignore_truncation_config(spark, tmp_path):
    tokenizer_config = json.loads(chunks.read_tokenizer_definition())
    tokenizer_config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "limited.json").write_text(json.dumps(tokenizer_config))
    counts_df = count_tokens(
        documents(spark, ["<|endoftext|>" * 5]), str(tmp_path / "limited.json")
    )
    assert counts_df.first().n_tokens == 5


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_store_round_trip_preserves_token_ids_and_order(
    spark, configure, tokenizer_dir, tmp_path, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-(2**63), "first"),
        *enumerate(TEXTS),
        *[(2**63 - 1, "twice")] * 2,
    ]
    path = str(tmp_path / "a store")
    write_token_store(
        with_conflicting_columns(documents(spark, rows[::-1])),
        path,
        end_id=end_id,
        shard_documents=2,
    )
    sequences = [
        [*token_ids, end_id]
        for token_ids in encode_with_reference_tokenizer(
            tokenizer_dir / chunks.DEFAULT_TOKENIZER, [text for _, text in rows]
        )
    ]
    expected = list(
        zip(
            accumulate(map(len, sequences), initial=0),
            (doc_id for doc_id, _ in rows),
            sequences,
        )
    )
    assert collect_token_ids(read_token_store(spark, path)) == expected

    requested_ids_df = frame(
        spark, "doc_id bigint", [(3,), (3,), (10,), (999,), (None,)]
    )
    assert collect_token_ids(read_token_store(spark, path, requested_ids_df)) == [
        row for row in expected if row[1] in (3, 10)
    ]


def test_store_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    write_token_store(documents(spark, ["a", "b"]), str(tmp_path), end_id=2)
    (tmp_path / "data" / "part-0000000-00000-lost.zst").write_bytes(b"half a file")
    assert read_token_store(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["c"]), str(tmp_path), end_id=2)


def test_empty_tables(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), end_id=2)
    assert (
        read_token_store(spark, str(tmp_path)).count()
        == count_tokens(documents(spark, [])).count()
        == 0
    )


@pytest.fixture
def shard():
    sink = io.BytesIO()
    writer = ShardWriter(sink, id_bytes=2, level=3)
    for doc_id in range(3):
        writer.add(doc_id, struct.pack("<4H", *range(doc_id, doc_id + 4)))
    writer.finish()
    return bytearray(sink.getvalue())


def test_shard_conforms_to_zstd_seekable_format(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(shard), read_across_frames=True)
        .read()
    )
    assert struct.unpack("<12H", decompressed) == (0, 1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5)
    assert struct.unpack("<IBI", shard[-9:]) == (4, 0x80, 0x8F92EAB1)
    seek_table = shard[-(8 + 4 * 12 + 9) :]
    assert struct.unpack_from("<II", seek_table) == (0x184D2A5E, len(seek_table) - 8)
    assert struct.unpack_from("<II", seek_table, 12) == (
        8,
        xxhash.xxh64_intdigest(decompressed[:8]) % 2**32,
    )


def test_detects_corruption_only_in_requested_frames(shard):
    # Flip a bit to simulate corruption in the first frame.
    shard[12] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(shard)))
    assert [ids.tolist() for _, batch in reader.read([2]) for ids in batch] == [
        [2, 3, 4, 5]
    ]
    with pytest.raises(CorruptShardError, match="frame 0"):
        list(reader.read([0, 2]))
    for truncated in (shard[:-1], shard[1:], shard[:3]):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(bytes(truncated)))
