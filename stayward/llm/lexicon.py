"""Build word lists from a corpus: the most common words, and the discriminative words for a document class."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, try_divide, zeroifnull

from stayward.llm.words import Words, iter_text_blocks

COUNT_BLOCK_BYTES = 4 << 20
ALL_DOCUMENTS_KEY = ""


def compute_document_frequencies(
    docs: DataFrame,
    output_cols: list[str],
    weight_fn: Callable[[pa.RecordBatch, Words], list[np.ndarray]],
    tokenizer: Callable[[pa.Array], Words] = Words.plain,
) -> DataFrame:
    """Return the weighted document frequency of each ``word`` in each of ``output_cols``.

    ``weight_fn`` returns one array of document weights per output column for a block. The ``ALL_DOCUMENTS_KEY``
    row holds the totals over all documents. Blocks are pre-aggregated in the Python worker, so even a frequent
    word emits only one row per block.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, COUNT_BLOCK_BYTES):
            words = tokenizer(block["text"])
            text_idx, word_ids, _ = words.occurrences()
            sums = [
                np.append(
                    np.bincount(word_ids, weights[text_idx], len(words.vocabulary)),
                    weights.sum(),
                ).astype(float)
                for weights in weight_fn(block, words)
            ]
            keys = pa.concat_arrays(
                [words.vocabulary, pa.array([ALL_DOCUMENTS_KEY], words.vocabulary.type)]
            )
            yield pa.record_batch([keys, *sums], ["word", *output_cols])

    partial_sums = docs.mapInArrow(
        aggregate_batches,
        ", ".join(["word string", *(f"{name} double" for name in output_cols)]),
    )
    return partial_sums.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in output_cols]
    )


def get_most_common_words(docs: DataFrame, n: int) -> list[str]:
    """Return the top ``n`` ``Words.plain`` tokens by document frequency, breaking ties in code-point order."""
    counts = compute_document_frequencies(
        docs.select("text"), ["n_docs"], lambda block, _: [np.ones(len(block))]
    )
    top_words = (
        counts.filter(col("word") != ALL_DOCUMENTS_KEY)
        .orderBy(desc("n_docs"), "word")
        .limit(n)
    )
    return [row.word for row in top_words.collect()]


def select_discriminative_words(
    counts: DataFrame,
    positives: Column,
    negatives: Column,
    min_llr: float,
    min_purity: float = 0.7,
) -> dict[str, float]:
    """Return the words that indicate the positive class, mapped to their log-likelihood ratios (LLR).

    ``counts`` is the output of ``compute_document_frequencies``. The LLR compares the positive rate of documents
    containing the word with the base rate. ``min_purity`` is the fraction of the gap between the base rate and 1
    that the word's positive rate must cover.
    """
    totals = (
        counts.filter(col("word") == ALL_DOCUMENTS_KEY)
        .select(positives, negatives)
        .first()
    )
    if not totals or min(totals) <= 0:
        return {}
    base_rate = totals[0] / sum(totals)
    word_rate = try_divide(positives, positives + negatives)
    llr = positives * log(word_rate / base_rate) + zeroifnull(
        negatives * log((1 - word_rate) / (1 - base_rate))
    )
    selected_words = (
        counts.filter(word_rate >= base_rate + min_purity * (1 - base_rate))
        .select("word", F.round(llr, 6).alias("evidence"))
        .filter(col("evidence") >= min_llr)
    )
    return dict(selected_words.collect())
