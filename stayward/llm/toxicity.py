"""Toxicity scoring with weak supervision (Ratner and others, 2016).

1. Labelled documents, if any, are mined for additional lexicons for the voters (labelling functions).
2. A generative label model estimates each voter's accuracy from the votes on all training documents.
3. Its posterior labels are used to select the vocabulary of a linear classifier and to train it. Only the
   classifier scores texts, and it also learns words that are in no voter's lexicon.

Every step aggregates over all training documents, and a text and its exact and near duplicates share a total weight
of 1. Only vote patterns and the words that pass the evidence threshold are collected to the driver, with no size cap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    isnan,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stayward.functions.batches import matrix_to_list_array
from stayward.functions.bounded import prepare_lookup
from stayward.functions.expressions import explode_records
from stayward.llm.label_model import LabelModel
from stayward.llm.lexicon import (
    ALL_DOCUMENTS_KEY,
    compute_document_frequencies,
    select_discriminative_words,
)
from stayward.llm.near_duplicates import cluster_near_duplicates
from stayward.llm.toxicity_voters import (
    CLEAN,
    SEED_VOTERS,
    TOXIC,
    Voter,
    get_toxic_words,
    with_mined_words,
)
from stayward.llm.words import Words, iter_text_blocks
from stayward.session import checkpoint, run_in_parallel, compute_num_tasks

N_FOLDS = 4
STEM_LETTERS = 5
SMOOTHING_TERMS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """``least_evidence`` is the minimum log-likelihood ratio for selecting a word. The voters' toxic words are exempt."""

    voters: Sequence[Voter] = SEED_VOTERS
    least_evidence: float = 5.0
    penalty: float = 0.03


def _extract_terms(texts: pa.Array) -> Words:
    return Words.plain(texts).with_stems(STEM_LETTERS)


@dataclass(frozen=True)
class _OutOfFoldVoters:
    """The voters for each fold of the documents, with words mined from the other folds.

    This prevents label leakage: voting on a document with words selected by its own label would inflate accuracy.
    """

    panels: list[list[Voter]]

    def votes(self, block: pa.RecordBatch, words: Words) -> np.ndarray:
        folds = block["fold"].to_numpy()
        fired = np.zeros((len(block), len(self.panels[0])), bool)
        for fold, voters in enumerate(self.panels):
            fold_indices = np.flatnonzero(folds == fold)
            texts, fold_words = block["text"].take(fold_indices), words.take(
                fold_indices
            )
            fired[fold_indices] = np.stack(
                [voter.fires(texts, fold_words) for voter in voters], axis=1
            )
        return fired


def _find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return the cluster id (``family``) and its total and labelled row counts for each ``text_id`` with duplicates."""
    clusters_df = cluster_near_duplicates(
        df.select(col("text_id").alias("doc_id"), "text")
    )
    members_df = checkpoint(
        clusters_df.select(
            col("doc_id").alias("text_id"), col("component_id").alias("family")
        )
    )
    text_counts_df = df.groupBy("text_id").agg(
        count("*").alias("n_rows"), count("known").alias("n_known")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_known")]
    cluster_sizes_df = (
        members_df.join(text_counts_df, "text_id").groupBy("family").agg(*sum_exprs)
    )
    return members_df.join(
        prepare_lookup(cluster_sizes_df.filter(col("n_rows") > 1)), "family"
    )


def _build_examples(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return ``text``, ``known`` (NaN if unlabelled), ``fold``, ``weight`` and ``known_weight`` for every row.

    Each duplicate cluster is assigned to one fold. ``weight`` sums to 1 over its rows, and ``known_weight`` over its
    labelled rows. Duplicates would otherwise count as independent evidence that all their neutral words are toxic.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("double")).filter(
        col("toxic").isin(CLEAN, TOXIC)
    )
    doc_labels_df = prepare_lookup(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("known"))
    )
    joined_df = docs_df.select(
        "doc_id", "text", xxhash64("text").alias("text_id")
    ).join(doc_labels_df, "doc_id", "left")
    return joined_df.join(
        prepare_lookup(_find_duplicate_groups(joined_df)), "text_id", "left"
    ).select(
        "text",
        coalesce("known", lit(np.nan)).alias("known"),
        pmod(coalesce("family", "text_id"), lit(N_FOLDS)).alias("fold"),
        (1 / greatest("n_rows", lit(1))).alias("weight"),
        (1 / greatest("n_known", lit(1))).alias("known_weight"),
    )


def _select_candidate_words(
    counts_df: DataFrame, toxic_count: Column, clean_count: Column
) -> DataFrame:
    """Checkpoint the totals row and the few words whose toxic document count exceeds both their clean count and 1."""
    # Floating-point error can make the weights of one duplicate cluster sum to slightly more than 1.
    is_candidate = F.round(toxic_count, 6) > greatest(clean_count, lit(1))
    return checkpoint(
        counts_df.filter(is_candidate | (col("word") == ALL_DOCUMENTS_KEY))
    )


def _build_fold_voters(
    examples_df: DataFrame, settings: ToxicitySettings
) -> _OutOfFoldVoters:
    count_cols = {
        f"n_{label}_{fold}": (label, fold)
        for label in (CLEAN, TOXIC)
        for fold in range(N_FOLDS)
    }

    def compute_weights(block: pa.RecordBatch, _: Words) -> list[np.ndarray]:
        known_labels, folds, weights = (
            block[name].to_numpy() for name in ("known", "fold", "known_weight")
        )
        return [
            weights * ((known_labels == label) & (folds == fold))
            for label, fold in count_cols.values()
        ]

    def sum_counts(label: int, exclude_fold: int | None = None) -> Column:
        return sum(
            col(name)
            for name, (col_label, fold) in count_cols.items()
            if col_label == label and fold != exclude_fold
        )

    counts_df = compute_document_frequencies(
        examples_df.filter(~isnan("known")),
        list(count_cols),
        compute_weights,
        _extract_terms,
    )
    counts_df = _select_candidate_words(counts_df, sum_counts(TOXIC), sum_counts(CLEAN))

    def build_voters(fold: int) -> list[Voter]:
        toxic_count = sum_counts(TOXIC, exclude_fold=fold)
        clean_count = sum_counts(CLEAN, exclude_fold=fold)
        mined_words = select_discriminative_words(
            counts_df, toxic_count, clean_count, settings.least_evidence
        )
        return with_mined_words(
            settings.voters, mined_words, 2 * settings.least_evidence
        )

    return _OutOfFoldVoters(
        run_in_parallel(examples_df.sparkSession, build_voters, range(N_FOLDS))
    )


def _fit_label_model(
    examples_df: DataFrame, fold_voters: _OutOfFoldVoters
) -> LabelModel:
    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fired = fold_voters.votes(block, _extract_terms(block["text"]))
            yield pa.record_batch(
                {
                    "fired": matrix_to_list_array(fired),
                    "known": block["known"],
                    "weight": block["weight"],
                }
            )

    votes_df = examples_df.mapInArrow(
        compute_votes, "fired array<boolean>, known double, weight double"
    )
    patterns = sorted(
        votes_df.groupBy("fired", "known")
        .agg(F.sum("weight").alias("count"))
        .collect(),
        key=str,
    )
    voter_labels = np.array([voter.says for voter in fold_voters.panels[0]])
    fired = np.array([row.fired for row in patterns], bool).reshape(
        -1, len(voter_labels)
    )
    counts, known_labels = (
        np.array([row[name] for row in patterns], float) for name in ("count", "known")
    )
    return LabelModel.fit(fired, counts, known_labels, voter_labels)


def _extract_features(
    words: Words, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and log term frequencies, smoothed so one word cannot dominate a short text."""
    text_indices, term_indices, counts = words.occurrences(
        pa.array(vocabulary, pa.string())
    )
    return (
        text_indices,
        term_indices,
        np.log1p(100 * counts / (words.lengths[text_indices] + SMOOTHING_TERMS)),
    )


def _sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse MLlib vector via a JSON round trip, because Spark has no built-in function to construct one."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": col(indices_col),
        "values": col(values_col),
    }
    vector_struct = struct(*[field.alias(name) for name, field in fields.items()])
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


@dataclass(frozen=True)
class _PseudoLabeler:
    """Assigns each training document its known label, falling back to the label model's posterior."""

    jury: _OutOfFoldVoters
    label_model: LabelModel

    def soft_labels(self, block: pa.RecordBatch, words: Words) -> list[np.ndarray]:
        """Return each document's sample weight for the toxic and the clean class."""
        known_labels = block["known"].to_numpy()
        weights = block["weight"].to_numpy()
        toxic_proba = np.where(
            np.isnan(known_labels),
            self.label_model.posterior(self.jury.votes(block, words)),
            known_labels,
        )
        return [weights * toxic_proba, weights * (1 - toxic_proba)]

    def design(self, examples_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
        """Build the design matrix: one row per distinct feature vector and label, with its total weight."""

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                words = _extract_terms(block["text"])
                text_indices, term_indices, term_freqs = _extract_features(
                    words, vocabulary
                )
                offsets = text_indices.searchsorted(np.arange(len(block) + 1))
                feature_arrays = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (term_indices, term_freqs)
                ]
                yield pa.record_batch(
                    [*feature_arrays, *self.soft_labels(block, words)],
                    ["words", "rates", "toxic", "clean"],
                )

        label_records = [
            {"label": TOXIC, "weight": col("toxic")},
            {"label": CLEAN, "weight": col("clean")},
        ]
        return (
            examples_df.mapInArrow(
                featurize,
                "words array<bigint>, rates array<double>, toxic double, clean double",
            )
            .groupBy("words", "rates")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .select(
                _sparse_vector(len(vocabulary), "words", "rates").alias("features"),
                explode_records(label_records),
            )
        )


def _fit_linear(design_df: DataFrame, penalty: float) -> tuple[np.ndarray, float]:
    design_df = checkpoint(design_df)
    n_rows, total_weight = design_df.agg(count("*"), F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(
        design_df.coalesce(compute_num_tasks(design_df.sparkSession, n_rows))
    )
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the voter accuracies and correlations estimated by the label model."""

    words: list[str]
    weights: np.ndarray
    intercept: float
    voter_accuracies: dict[str, float]
    voter_correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Fit on all rows of ``docs_df`` (``doc_id, text``). ``labels_df`` (``doc_id, toxic``) may be partial or empty.

        Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve to toxic. Exact and near
        duplicates, as grouped by ``cluster_near_duplicates``, share the weight of one document. Unless the training
        data has both toxic and clean documents, every text gets the same score, below 0.5.
        """
        examples_df = _build_examples(docs_df, labels_df)
        fold_voters = _build_fold_voters(examples_df, settings)
        labeler = _PseudoLabeler(
            fold_voters, _fit_label_model(examples_df, fold_voters)
        )
        toxic_count = col("toxic")
        clean_count = col("clean")
        counts_df = compute_document_frequencies(
            examples_df, ["toxic", "clean"], labeler.soft_labels, _extract_terms
        )
        counts_df = _select_candidate_words(counts_df, toxic_count, clean_count)
        words = sorted(
            {
                *select_discriminative_words(
                    counts_df, toxic_count, clean_count, settings.least_evidence
                ),
                *get_toxic_words(settings.voters),
            }
        )
        class_totals = (
            counts_df.filter(col("word") == ALL_DOCUMENTS_KEY)
            .select(toxic_count, clean_count)
            .first()
        )
        if words and class_totals and min(class_totals) > 0:
            weights, intercept = _fit_linear(
                labeler.design(examples_df, words), settings.penalty
            )
        else:
            weights = np.zeros(len(words))
            intercept = log(labeler.label_model.prior[TOXIC])
        voters = fold_voters.panels[0]
        accuracies = labeler.label_model.accuracies(
            np.array([voter.says for voter in voters])
        )
        accuracy_by_voter = {
            voter.name: float(accuracy)
            for voter, accuracy in zip(voters, accuracies, strict=True)
        }
        return cls(
            words,
            weights,
            intercept,
            accuracy_by_voter,
            labeler.label_model.correlations(),
        )

    def _score_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            text_indices, term_indices, term_freqs = _extract_features(
                _extract_terms(block["text"]), self.words
            )
            margins = self.intercept + np.bincount(
                text_indices, term_freqs * self.weights[term_indices], len(block)
            )
            yield block.select(["doc_id"]).append_column(
                "score", pa.array(np.exp(-np.logaddexp(0, -margins)))
            )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5) for each row.

        The score depends only on the full text. A null or empty text scores like one with no vocabulary words.
        Duplicate rows get the same score, other columns are ignored, and empty input returns an empty DataFrame.
        """
        texts_df = docs_df.select("doc_id", "text")
        scored_df = texts_df.mapInArrow(
            self._score_blocks, f"doc_id {texts_df.dtypes[0][1]}, score double"
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
