"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams they share, up to a
maximum length, divided by the geometric mean of their distinct n-gram counts. The Nyström method approximates
the full kernel matrix from a few landmark texts, and a one-vs-rest regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.chunks import split_batches
from eventlens.llm.columns import doc_id, text_or_empty
from eventlens.llm.frames import sample_texts
from eventlens.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Each n-gram key packs the n-gram's hash and its text's row index within the batch into 32 bits.
_ROW_INDEX_BITS = 6
_BATCH_BYTES = 2**18
_SEGMENT_CHARACTERS = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANDMARK_LENGTH_RANGE = 200, 20_000
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A linear model with one row of ``weights`` for each landmark n-gram in ``grams``.

    The weights are precomputed from the landmarks' regression coefficients. Reassociating the matrix product
    leaves the scores unchanged and avoids comparing each text with every landmark.
    """

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


class NgramVectors(NamedTuple):
    """L2-normalized presence vectors over the sorted ``grams``, one row per text. Texts without letters are all zeros."""

    grams: np.ndarray
    rows: np.ndarray

    def against(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns for n-grams found in the sorted ``vocabulary``, and their vocabulary indices."""
        indices = np.searchsorted(vocabulary, self.grams)
        in_vocabulary = vocabulary.take(indices, mode="clip") == self.grams
        return self.rows[:, in_vocabulary], indices[in_vocabulary]


def vectorize_texts(texts: list[str], longest_gram: int) -> NgramVectors:
    """Build n-gram vectors for up to 64 full texts, ignoring case and collapsing each run of non-letters to a space."""
    padded_texts = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint8), [len(text) for text in padded_texts]
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    mask = is_letter.copy()
    mask[0] = True
    mask[1:] |= is_letter[:-1] | (text_indices[1:] != text_indices[:-1])
    code_points = np.where(is_letter, code_points, np.uint32(32))[mask]
    text_indices = text_indices[mask]
    is_letter = is_letter[mask]

    keys = np.zeros(0, np.uint32)
    for start in range(0, len(code_points), _SEGMENT_CHARACTERS):
        segment = slice(start, start + _SEGMENT_CHARACTERS + longest_gram - 1)
        segment_keys = _iter_ngram_keys(
            code_points[segment],
            text_indices[segment],
            is_letter[segment],
            longest_gram,
        )
        keys = np.sort(np.concatenate([keys, *segment_keys]))
        keys = keys[_run_start_mask(keys)]
    hashes = keys >> _ROW_INDEX_BITS
    row_indices = keys & (2**_ROW_INDEX_BITS - 1)
    is_new_hash = _run_start_mask(hashes)
    presence = np.zeros(
        (len(texts), np.count_nonzero(is_new_hash)), np.float32, order="F"
    )
    presence[row_indices, np.cumsum(is_new_hash) - 1] = (
        np.maximum(np.bincount(row_indices), 1) ** -0.5
    )[row_indices]
    return NgramVectors(hashes[is_new_hash], presence)


def train_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, using up to ``texts_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored, and duplicates count once. The ``landmarks`` are split
    evenly across languages, preferring texts of moderate length. The normal equations are accumulated per
    partition, so only the landmarks and landmark-sized matrices are collected to the driver. Empty input
    returns a model with no languages.
    """
    training_df = labelled_df.select(
        F.col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    )
    with scratch_scope():
        sample = sample_texts(
            training_df.filter(F.col("label").isNotNull()), texts_per_language
        )
        sample = materialize(sample).filter(F.col("text").rlike(r"\p{L}"))
        languages = sorted(
            row.label
            for row in sample.select("label").distinct().limit(landmarks + 1).collect()
        )
        if len(languages) > landmarks:
            raise ValueError("there must be at least one landmark for each language")
        ngrams, membership = _extract_landmark_ngrams(
            sample, landmarks // max(len(languages), 1), longest_gram
        )
        if not len(ngrams):
            return LanguageModel([], longest_gram, ngrams, np.zeros((0, 0), np.float32))
        moments = _compute_normal_equations(
            sample, languages, ngrams, membership, longest_gram
        )

    landmark_kernel = sum(block.T @ block for block in membership.blocks())
    kernel_moments = moments[:, : -len(languages)]
    target_moments = moments[:, -len(languages) :]
    coefficients = np.linalg.lstsq(
        kernel_moments + ridge * landmark_kernel, target_moments, rcond=1e-9
    )[0]
    weights = np.concatenate([block @ coefficients for block in membership.blocks()])
    return LanguageModel(languages, longest_gram, ngrams, weights.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the highest regression output, clipped to [0, 1]; ties go to the first language by name.
    Null texts and texts without letters are `UNDETERMINED` with score 0, as are all texts if the model has no
    languages. Rows are scored independently, regardless of their IDs. Empty input returns an empty result.
    """
    # Safe to broadcast: the model's size is bounded by the landmarks and does not grow with the corpus.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights)
    )
    labels = np.array([*model.languages, UNDETERMINED])
    longest_gram = model.longest_gram

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, weights = broadcast_model.value
        for batch, vectors in _vectorize_batches(batches, longest_gram):
            label_indices = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            if len(ngrams):
                presence, ngram_indices = vectors.against(ngrams)
                raw_scores = presence.astype(np.float64) @ weights[ngram_indices]
                label_indices = np.where(
                    vectors.rows.any(axis=1), raw_scores.argmax(axis=1), -1
                )
                scores = raw_scores.max(axis=1).clip(0, 1).round(6)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[label_indices].tolist(),
                    "score": scores,
                }
            )

    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


class _LandmarkMembership(NamedTuple):
    """A bit-packed n-gram-by-landmark presence matrix (``bits``) with per-landmark L2 normalization factors (``scales``)."""

    bits: np.ndarray
    scales: np.ndarray

    def rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return (
            np.unpackbits(self.bits[indices], axis=1, count=len(self.scales))
            * self.scales
        )

    def blocks(self, size: int = 2**14) -> Iterator[np.ndarray]:
        return (
            self.rows(slice(start, start + size))
            for start in range(0, len(self.bits), size)
        )

    def kernel(
        self, presence: np.ndarray, indices: np.ndarray, size: int = 2**12
    ) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix from ``presence`` vectors over the given vocabulary ``indices``."""
        chunks = (slice(start, start + size) for start in range(0, len(indices), size))
        products = (presence[:, chunk] @ self.rows(indices[chunk]) for chunk in chunks)
        return sum(products, np.zeros((len(presence), len(self.scales))))


def _extract_landmark_ngrams(
    sample: DataFrame, per_language: int, longest_gram: int
) -> tuple[np.ndarray, _LandmarkMembership]:
    label_window = Window.partitionBy("label").orderBy(
        ~F.length("text").between(*_LANDMARK_LENGTH_RANGE), "draw"
    )
    landmarks = sample.withColumn("place", F.row_number().over(label_window)).filter(
        F.col("place") <= per_language
    )
    texts = [
        row.text for row in sorted(landmarks.select("label", "place", "text").collect())
    ]
    landmark_ngrams = [vectorize_texts([text], longest_gram).grams for text in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint32), *landmark_ngrams]))
    bits = np.zeros((len(vocabulary), (len(landmark_ngrams) + 7) // 8), np.uint8)
    for landmark_index, ngrams in enumerate(landmark_ngrams):
        bits[np.searchsorted(vocabulary, ngrams), landmark_index // 8] |= (
            128 >> landmark_index % 8
        )
    return vocabulary, _LandmarkMembership(
        bits, np.array([max(len(ngrams), 1) ** -0.5 for ngrams in landmark_ngrams])
    )


def _compute_normal_equations(
    sample: DataFrame,
    languages: list[str],
    ngrams: np.ndarray,
    membership: _LandmarkMembership,
    longest_gram: int,
) -> np.ndarray:
    """Compute ``K.T @ [K, Y] / n`` over the n sampled texts, for text-by-landmark kernel K and one-hot labels Y."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(
        (ngrams, *membership)
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, bits, scales = broadcast_landmarks.value
        moments = np.zeros((len(scales), len(scales) + len(languages)))
        text_count = 0
        for batch, vectors in _vectorize_batches(batches, longest_gram):
            kernel = _LandmarkMembership(bits, scales).kernel(
                *vectors.against(vocabulary)
            )
            targets = np.equal.outer(batch["label"].to_pylist(), languages)
            moments += kernel.T @ np.hstack([kernel, targets])
            text_count += len(batch)
        yield pa.record_batch({"texts": [text_count], "moments": [moments.tobytes()]})

    partial_sums = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(accumulate_moments, "texts long, moments binary")
        .collect()
    )
    mean_moments = sum(np.frombuffer(row.moments) for row in partial_sums) / sum(
        row.texts for row in partial_sums
    )
    return mean_moments.reshape(len(membership.scales), -1)


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[tuple[pa.RecordBatch, NgramVectors]]:
    for batch in split_batches(batches, _BATCH_BYTES, 2**_ROW_INDEX_BITS):
        yield batch, vectorize_texts(batch["text"].to_pylist(), longest_gram)


def _iter_ngram_keys(
    code_points: np.ndarray,
    text_indices: np.ndarray,
    is_letter: np.ndarray,
    longest_gram: int,
) -> Iterator[np.ndarray]:
    """Yield packed (hash, text index) keys for each n-gram length, skipping lone spaces and n-grams that span texts."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(longest_gram, len(code_points))):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        is_valid = (
            text_indices[:-offset] == text_indices[offset:] if offset else is_letter
        )
        yield ((hashes >> _ROW_INDEX_BITS << _ROW_INDEX_BITS) | text_indices[offset:])[
            is_valid
        ]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask
