"""Compute exact token counts, skipping byte-pair encoding (BPE) merges that cannot affect the result.

A string in the vocabulary does not always encode to one token, since merges apply in a fixed order that may split
it differently. Each vocabulary string is therefore encoded once up front. Pre-tokens known to encode to a single
token are counted directly, and only the rest go through BPE.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventlens.llm.chunks import (
    TextChunker,
    build_tokenizer,
    read_tokenizer_definition,
    map_with_cache,
    split_batches,
)
from eventlens.llm.columns import doc_id, text_or_empty


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (in UTF-8) and ``n_tokens`` for every row of ``documents``, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added, truncation or padding; a special token's
    string inside a text counts as that token. Null text is treated as empty. Rows are counted independently
    regardless of id, and empty input returns an empty result.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    chunker = TextChunker(definition)
    # The broadcast is only vocabulary-sized. Each Python worker reuses its copy, including the cache, across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (definition, find_single_token_strings(build_tokenizer(definition)), {})
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, single_token_strings, cache = broadcast_state.value
        counter = FastTokenCounter(build_tokenizer(definition), single_token_strings)
        for batch in split_batches(batches):
            chunks = chunker.cut(batch["text"])
            counts = np.array(
                map_with_cache(chunks.distinct, cache, counter.count), np.int64
            )
            cumulative_counts = np.concatenate([[0], np.cumsum(counts[chunks.order])])
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": np.diff(cumulative_counts[chunks.bounds]),
                }
            )

    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that the tokenizer's model encodes as exactly one token in isolation."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    strings = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(string for string in strings if len(model.tokenize(string)) == 1)


class FastTokenCounter:
    """Counts the tokens in a text chunk, running BPE only on pre-tokens that are not in ``single_token_strings``."""

    def __init__(self, tokenizer: Tokenizer, single_token_strings: frozenset[str]):
        self._tokenizer = tokenizer
        self._whole = single_token_strings
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def count(self, text: str) -> int:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        if self._splitter is None or any(
            special in text or special in normalized for special in self._special
        ):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        pre_tokens = self._splitter.pre_tokenize_str(normalized)
        return sum(
            1 if pre_token in self._whole else len(self._merge(pre_token))
            for pre_token, _ in pre_tokens
        )
