"""The words and word shingles of a block of texts, as arrays inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2 << 20
ROW_BYTES = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Cut between texts about every ``block_bytes``, which bounds a task's working memory. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    blocks = (np.cumsum(sizes) - sizes) // block_bytes
    return (
        slice(start, stop)
        for start, stop in pairwise([*find_run_starts(blocks), len(texts)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, in blocks that are bounded by the size of their ``text``.

    Arrow would keep the memory of finished blocks for as long as the worker lives, through all later stages.
    """
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_block_slices(batch["text"], block_bytes)
        )
        pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _extend_fingerprints(fingerprints: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = fingerprints * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + words


@dataclass(frozen=True)
class Shingles:
    """64-bit fingerprints of the shingles of several texts. Text ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray

    def set_of(self, text: int) -> np.ndarray:
        ordered = np.sort(self.values[self.offsets[text] : self.offsets[text + 1]])
        return ordered[find_run_starts(ordered)]

    def sets(self) -> list[np.ndarray]:
        """Each text's distinct fingerprints, sorted."""
        return [self.set_of(text) for text in range(len(self.offsets) - 1)]


@dataclass(frozen=True)
class Words:
    """Texts as ``codes`` into their own ``vocabulary``, so that work on a word is done once per block."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = lists.flatten().dictionary_encode()
        return cls(
            coded.dictionary, coded.indices.to_numpy(), lists.offsets.to_numpy()
        )._without_empty()

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Like ``split``, in lower case and with only the letters and digits of each word."""
        raw = cls.split(texts)
        bare = pc.utf8_lower(raw.vocabulary)
        marked = pc.invert(pc.utf8_is_alnum(bare))
        stripped = pc.replace_substring_regex(bare.filter(marked), r"[^\pL\pM\pN]+", "")
        coded = pc.replace_with_mask(bare, marked, stripped).dictionary_encode()
        return cls(
            coded.dictionary, coded.indices.to_numpy()[raw.codes], raw.offsets
        )._without_empty()

    def _without_empty(self) -> Self:
        empty = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        offsets = self.offsets - empty.searchsorted(self.offsets)
        return type(self)(self.vocabulary, np.delete(self.codes, empty), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_stems(self, n_letters: int) -> Self:
        """Every word followed by its beginning, marked with a hyphen, under which its inflections count together."""
        stems = pc.utf8_replace_slice(
            self.vocabulary, n_letters, 1 << 31, "-"
        ).dictionary_encode()
        codes = np.column_stack(
            [
                self.codes,
                len(self.vocabulary) + stems.indices.to_numpy().take(self.codes),
            ]
        )
        return type(self)(
            pa.concat_arrays([self.vocabulary, stems.dictionary]),
            codes.ravel(),
            2 * self.offsets,
        )

    def take(self, texts: np.ndarray) -> Self:
        lengths = self.lengths[texts]
        return type(self)(
            self.vocabulary,
            self.codes[concat_ranges(self.offsets[texts], lengths)],
            lengths_to_offsets(lengths),
        )

    @cached_property
    def _fingerprints(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]

    def shingles(self, width: int) -> Shingles:
        """Every run of ``width`` words in order. A shorter text is one shingle, and one without words has none."""
        lengths, firsts = self.lengths, self.offsets[:-1]
        counts = np.where(lengths >= width, lengths - width + 1, lengths > 0)
        words = np.concatenate([self._fingerprints, np.zeros(width, np.uint64)])
        runs = self._fingerprints
        for step in range(1, width):
            complete = firsts[(lengths > 0) & (lengths <= step)]
            longer = _extend_fingerprints(runs, words[step : step + len(runs)])
            longer[complete] = runs[complete]
            runs = longer
        return Shingles(runs[concat_ranges(firsts, counts)], lengths_to_offsets(counts))

    def occurrences(
        self, listed: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each text holds each word of a list, or of the vocabulary: sorted texts, words and counts."""
        texts = offsets_to_parent_indices(self.offsets)
        words = self.codes
        if listed is not None:
            words = pc.index_in(self.vocabulary, listed).fill_null(-1).to_numpy()[words]
            texts = texts[words >= 0]
            words = words[words >= 0]
        pairs, counts = np.unique(texts << 32 | words, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
