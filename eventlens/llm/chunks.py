"""Split texts into chunks that tokenize independently, so each distinct chunk is tokenized only once.

A byte-level pre-tokenizer never merges whitespace with a preceding non-whitespace character, or punctuation with
a preceding letter or digit, and it uses no lookbehind. Splitting at these boundaries therefore yields the same
tokens as tokenizing the full text. Boundary detection is vectorized over the bytes of an entire Arrow batch.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

Value = TypeVar("Value")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_BATCH_BYTES = 4 * 2**20

_MEMO_ENTRIES = 500_000
_MAX_CACHED_CHUNK_LENGTH = 32
_MAX_WHITESPACE_CODE_POINT = 0x3000
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded chunks: text ``i`` is ``distinct[j]`` for each ``j`` in ``order[bounds[i]:bounds[i + 1]]``."""

    distinct: list[str]
    order: np.ndarray
    bounds: np.ndarray


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def build_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextChunker:
    """Splits texts at safe boundaries for plain byte-level tokenizers. Texts are not split for other tokenizers."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._left = np.zeros(256, np.uint8)
        self._right = np.zeros(256, np.uint8)
        if _is_plain_byte_level(config):
            whitespace = filter(
                str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
            )
            self._left[:] = _BEFORE_SPACE
            self._left[[char.encode()[-1] for char in whitespace]] = 0
            self._left[
                list((string.ascii_letters + string.digits).encode())
            ] |= _BEFORE_PUNCTUATION
            self._right[list(b" \t\n\r")] = _BEFORE_SPACE
            self._right[list(string.punctuation.encode())] = _BEFORE_PUNCTUATION
            self._right[
                [
                    byte
                    for token in config["added_tokens"]
                    for byte in token["content"].encode()
                ]
            ] = 0

    def cut(self, texts: pa.Array) -> ChunkedTexts:
        """Split an array of non-null texts into dictionary-encoded chunks."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        data = np.frombuffer(data_buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._left[data[:-1]] & self._right[data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        ).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return ChunkedTexts(
            distinct_chunks,
            chunks.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


def map_with_cache(
    chunks: list[str], cache: dict[str, Value], func: Callable[[str], Value]
) -> list[Value]:
    """Apply ``func`` to each chunk, memoizing results for short chunks in a size-limited ``cache``."""
    values = list(map(cache.get, chunks))
    for i in [i for i, value in enumerate(values) if value is None]:
        chunk = chunks[i]
        values[i] = func(chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            if len(cache) >= _MEMO_ENTRIES:
                cache.clear()
            cache[chunk] = values[i]
    return values


def split_batches(
    batches: Iterator[pa.RecordBatch],
    size: int = MAX_BATCH_BYTES,
    rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``rows`` rows and ``size`` bytes of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)]
        )
        start = 0
        while start < len(batch):
            row_capacity = (
                int(np.searchsorted(offsets, offsets[start] + size, side="right"))
                - 1
                - start
            )
            length = max(1, min(row_capacity, rows or row_capacity))
            yield batch.slice(start, length)
            start += length


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
