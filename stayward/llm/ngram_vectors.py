"""Sparse vectors of hashed character n-grams and spherical k-means clustering, computed locally within a task."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayward.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
BLOCK_BYTES = 128 << 10
MAX_KMEANS_ITERATIONS = 15

_SPACE, _SEPARATOR = 32, 0


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lower-cased letters, with one space around each run, and each one's text index."""
    padded = [f"\0 {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    code_points = np.where(
        np.strings.isalpha(alphabet.view("U1")), alphabet, np.uint32(_SPACE)
    ).take(code_points)
    code_points[offsets[:-1]] = _SEPARATOR
    code_points = code_points[
        np.append(True, (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE))
    ]
    return code_points, np.cumsum(code_points == _SEPARATOR, dtype=np.uint32) - 1


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counts(cls, texts: pa.Array) -> Self:
        """Count the n-grams of one to three characters in each text of a block, skipping those without a letter."""
        code_points, text_indices = _extract_letters(texts)
        row_prefixes = text_indices << FEATURE_BITS
        keys = []
        hashes = np.zeros_like(code_points)
        within_text = np.ones(len(code_points), bool)
        has_letter = np.zeros(len(code_points), bool)
        for shift in range(MAX_NGRAM_LENGTH):
            shifted = code_points[shift:]
            hashes = (hashes[: len(shifted)] + shifted) * np.uint32(0x9E3779B1)
            within_text = within_text[: len(shifted)] & (shifted != _SEPARATOR)
            has_letter = has_letter[: len(shifted)] | (shifted > _SPACE)
            keys.append(
                (row_prefixes[: len(shifted)] | hashes >> (32 - FEATURE_BITS))[
                    within_text & has_letter
                ]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys)
        unique_keys = keys[run_starts]
        offsets = unique_keys.searchsorted(
            np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        )
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        return cls((unique_keys % N_FEATURES).astype(np.intp), counts, offsets)

    @classmethod
    def stack(cls, blocks: list[Self]) -> Self:
        features = np.concatenate([b.features for b in blocks])
        values = np.concatenate([b.values for b in blocks])
        return cls(
            features,
            values,
            lengths_to_offsets(np.concatenate([block.lengths for block in blocks])),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths), np.float32)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return sums

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Convert counts to L2-normalized TF-IDF weights, using sublinear term frequency."""
        weights = (1 + np.log(self.values)) * idf.take(self.features)
        return replace(
            self,
            values=weights
            / np.repeat(np.sqrt(self._row_sums(weights**2)), self.lengths),
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
        return np.stack(
            [
                self._row_sums(centroid.take(self.features) * self.values)
                for centroid in centroids
            ]
        )

    def mean_direction(self, row_mask: np.ndarray) -> np.ndarray:
        value_mask = row_mask[offsets_to_parent_indices(self.offsets)]
        total = np.bincount(
            self.features[value_mask], self.values[value_mask], N_FEATURES
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


def spherical_k_means(vectors: SparseVectors, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids to non-empty unit vectors, starting from a round-robin cluster assignment."""
    assignments = np.arange(len(vectors.lengths)) % k
    for _ in range(MAX_KMEANS_ITERATIONS):
        cluster_ids = np.unique(assignments)
        centroids = np.stack(
            [
                vectors.mean_direction(assignments == cluster_id)
                for cluster_id in cluster_ids
            ]
        )
        assignments, prev_assignments = (
            cluster_ids[vectors.cosines(centroids).argmax(axis=0)],
            assignments,
        )
        if np.array_equal(assignments, prev_assignments):
            break
    return centroids
