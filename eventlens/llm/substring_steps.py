"""Executor-side Arrow functions for substring deduplication.

A *segment* (a "stretch" in function names) is a run of ``windows`` consecutive windows beginning at word ``start``.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_BATCH = 2**16
_MAX_SEGMENT_LENGTH = 128
_AUTOMATON_CHARACTERS = 2**19


def cut_stretches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split each document, given as word ``hashes``, into segments whose windows all have the same ``anchor``.

    A window's anchor is its minimizer: the smallest hash among its n-grams, where n is a third of the window size.
    Equal windows have equal anchors, and adjacent windows usually do. ``digest`` is a hash of all words in the segment.
    """
    ngram_size = max(window // 3, 1)
    for batch, offsets, rolling_hash in _iter_rolling_hashes(batches):
        row_indices, positions = _get_window_positions(offsets, window)
        ngram_hashes = rolling_hash.digests(
            np.arange(max(offsets[-1] - ngram_size + 1, 0)), ngram_size
        )
        anchors = _sliding_min(ngram_hashes, window - ngram_size + 1)[positions]
        starts = positions - offsets[row_indices]
        window_indices = np.arange(len(positions))
        is_run_start = (starts == 0) | (anchors != np.roll(anchors, 1))
        segment_starts = np.flatnonzero(
            (window_indices - np.maximum.accumulate(window_indices * is_run_start))
            % _MAX_SEGMENT_LENGTH
            == 0
        )
        window_counts = np.diff(segment_starts, append=len(positions))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices[segment_starts]),
                "text_hash": batch["text_hash"].take(row_indices[segment_starts]),
                "start": starts[segment_starts].astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "digest": rolling_hash.digests(
                    positions[segment_starts], window_counts + window - 1
                ),
                "anchor": anchors[segment_starts],
            }
        )


def split_stretches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split segments, given as their ``start`` and word ``hashes``, into single-window segments."""
    for batch, offsets, rolling_hash in _iter_rolling_hashes(batches):
        row_indices, positions = _get_window_positions(offsets, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": (
                    batch["start"].to_numpy()[row_indices]
                    + positions
                    - offsets[row_indices]
                ).astype(np.int32),
                "windows": np.ones(len(positions), np.int32),
                "digest": rolling_hash.digests(positions, window),
            }
        )


def erase_phrases(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """Match a shard's phrases with Aho-Corasick and remove those whose ``owner`` id is smaller than the document's."""
    doc_ids = documents["doc_id"].to_pylist()
    texts = [
        b" ".join([b"", *text.encode().split(), b""]).decode()
        for text in documents["text"].to_pylist()
    ]
    spans_by_doc: list[list[tuple[int, int]]] = [[] for _ in texts]
    for automaton in _build_automata(
        zip(phrases["phrase"].to_pylist(), phrases["owner"].to_pylist())
    ):
        for doc_id, text, spans in zip(doc_ids, texts, spans_by_doc):
            if doc_id is not None:
                matches = automaton.iter(text)
                spans.extend(
                    (end + 1 - length, end)
                    for end, (owner, length) in matches
                    if owner < doc_id
                )
    kept_texts, removed_spans = (
        zip(*map(_remove_spans, texts, spans_by_doc)) if texts else ((), ())
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": pa.array([text.count(" ") - 1 for text in texts], pa.int64()),
            "n_removed": pa.array(
                [sum(end - start for start, end in spans) for spans in removed_spans],
                pa.int64(),
            ),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            ),
            "kept_text": pa.array(kept_texts, pa.string()),
            "copies": documents["copies"],
        }
    )


class _RollingHash:
    """Uses prefix sums over word hashes to compute the polynomial hash of any contiguous range in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverses = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers)]
        )

    def digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)


def _iter_rolling_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _RollingHash]]:
    """Yield small batch slices, each with its row offsets and a rolling hash over its flattened word hashes."""
    for batch in batches:
        hashes = batch["hashes"].values.to_numpy()
        offsets = batch["hashes"].offsets.to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _WORDS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            rolling_hash = _RollingHash(hashes[offsets[start] : offsets[end]])
            yield batch.slice(start, end - start), offsets[start : end + 1] - offsets[
                start
            ], rolling_hash


def _get_window_positions(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flattened start position of every window that fits within a single row."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices))
        + (offsets[:-1] - np.cumsum(counts) + counts)[row_indices],
    )


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _build_automata(
    phrases: Iterator[tuple[str, int]],
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together match all phrases on word boundaries, each with its smallest owner id."""
    automaton, size = ahocorasick.Automaton(), 0
    for phrase, owner in sorted(phrases, reverse=True):
        size += len(phrase) * automaton.add_word(
            f" {phrase} ", (owner, len(phrase) + 2)
        )
        if size >= _AUTOMATON_CHARACTERS:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        automaton.make_automaton()
        yield automaton


def _remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without ``spans``, which start and end on spaces, and the merged spans as word offsets."""
    kept_parts = []
    removed_spans = []
    position = 0
    word_index = 0
    for start, end in sorted(spans):
        if start > position or not removed_spans:
            kept_parts.append(text[position:start])
            word_index += kept_parts[-1].count(" ")
            removed_spans.append((word_index, word_index))
            position = start
        if end > position:
            word_index += text.count(" ", position, end)
            removed_spans[-1], position = (removed_spans[-1][0], word_index), end
    return "".join([*kept_parts, text[position:]]).strip(" "), removed_spans
