"""Encode texts to token ids within a Spark task, using the ``tokenizers`` library."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayward.llm.words import Words, iter_block_slices

WORD_CACHE_BYTES = 20 << 20
ENCODE_BATCH_BYTES = 8 << 10
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Common trailing punctuation, which is cached separately from the preceding word.
_PUNCTUATION = ".,;:!?#$%&*"

# Sample texts for detecting whether whitespace, adjacent words or punctuation affect a tokenizer's ids.
_PROBE_TEXTS = [
    " It's  the 2nd of 10 tries,\tisn't it?!\r\n\n\v\fÉté... \u0301e 東京; (of the) a: b#$ c%&* ",
    "the the.",
]


def _split_punctuation(words: pa.Array) -> pa.Array:
    """Split off trailing punctuation after Latin-1 letters only: others, such as İ, may merge with it once normalised."""
    has_punctuation = pc.not_equal(pc.ascii_rtrim(words, _PUNCTUATION), words)
    separated = pc.replace_substring_regex(
        words.filter(has_punctuation), f"[{_PUNCTUATION}]+$", r" \0"
    )
    can_split = pc.match_substring_regex(separated, "[A-Za-zÀ-ÖØ-öø-ÿ] ")
    return pc.replace_with_mask(
        words,
        has_punctuation,
        pc.if_else(can_split, separated, words.filter(has_punctuation)),
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.flatten())


class Encoder:
    """Encodes blocks of texts to token ids.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. For such a tokenizer,
    ids are kept in an LRU cache and only cache misses are tokenized, which are a small fraction of typical text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def works_by_word(self) -> bool:
        return self._encode_by_word(pa.array(_PROBE_TEXTS)) == self._encode_each(
            pa.array(_PROBE_TEXTS)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encode = self._tokenizer.encode_batch_fast
        block_slices = iter_block_slices(texts, ENCODE_BATCH_BYTES)
        batches = (
            encode(strings[block_slice], add_special_tokens=False)
            for block_slice in block_slices
        )
        return pa.array(
            [encoding.ids for batch in batches for encoding in batch], TOKEN_IDS_TYPE
        )

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the ids of distinct words, moving them to the front of the LRU cache and evicting from its end."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        is_unused = vocab_indices < 0
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[~is_unused]] = np.flatnonzero(~is_unused)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        encoded = pa.concat_arrays(
            [self._ids, self._encode_each(vocabulary.take(misses))]
        ).take(cache_indices)

        words = pa.concat_arrays([vocabulary, self._words.filter(is_unused)])
        ids = pa.concat_arrays([encoded, self._ids.filter(is_unused)])
        n_cached = (
            len(words)
            * WORD_CACHE_BYTES
            // max(WORD_CACHE_BYTES, words.nbytes + ids.nbytes)
        )
        self._words, self._ids = words[:n_cached], ids[:n_cached]
        return encoded

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.split(texts)
        pieces = Words.split(_split_punctuation(words.vocabulary))
        ids_per_word = _concat_lists(
            self._encode_vocabulary(pieces.vocabulary).take(pieces.codes),
            pieces.offsets,
        )
        return _concat_lists(ids_per_word.take(words.codes), words.offsets)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return each text's untruncated token ids, followed by ``end_id``. Null texts are treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        encoded = (
            self._encode_by_word(texts)
            if self.works_by_word
            else self._encode_each(texts)
        )
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids
        )
