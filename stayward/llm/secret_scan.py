"""Secret scanning: regular expressions find candidate credentials, and a random forest filters out false positives.

The forest is trained on reviewed, labelled findings. A scan is a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, least, left, lit, struct, when

from stayward.functions.batches import matrix_to_list_array
from stayward.functions.expressions import DEFAULT_SEED, seeded_hash
from stayward.llm.columns import null_to_empty, uniform
from stayward.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    SecretFeatureExtractor,
)
from stayward.llm.words import iter_text_blocks
from stayward.session import checkpoint, compute_num_tasks

MAX_FINDINGS = 200_000
PREVIEW_CHARS = 4

_FEATURE_INPUT_COLUMNS = ["value", "before", "after", "path"]


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        candidates = []
        for row_index, text in enumerate(block["text"].fill_null("").to_pylist()):
            for match in CANDIDATE_PATTERN.finditer(text):
                start, end = match.span(match.lastindex)
                before = text[max(0, start - CONTEXT_CHARS) : start]
                after = text[end : end + CONTEXT_CHARS]
                candidates.append((row_index, start, text[start:end], before, after))
        if candidates:
            row_indices, *match_columns = map(pa.array, zip(*candidates, strict=True))
            doc_columns = block.select(["doc_id", "path"]).take(row_indices).columns
            yield pa.record_batch(
                [*doc_columns, *match_columns],
                ["doc_id", "path", "start", "value", "before", "after"],
            )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``doc_id, path, start`` (0-based, in code points), ``value``, and the context ``before`` and ``after`` it.

    Review these rows and add an ``is_secret`` column to use them as training data for a ``SecretScanner``.
    """
    texts = docs.select("doc_id", col(path_col).cast("string").alias("path"), "text")
    candidate_schema = (
        "path string, start bigint, value string, before string, after string"
    )
    return texts.mapInArrow(
        _extract_candidates, f"doc_id {texts.dtypes[0][1]}, {candidate_schema}"
    )


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = SecretFeatureExtractor(dictionary)
        for candidates in batches:
            yield matrix_to_list_array(
                np.array(
                    [
                        extractor.features(**candidate)
                        for candidate in candidates.to_pylist()
                    ],
                    float,
                )
            )

    return array_to_vector(
        extract_features(
            struct(
                *[null_to_empty(name).alias(name) for name in _FEATURE_INPUT_COLUMNS]
            )
        )
    )


def _sample_training_rows(
    findings: DataFrame, max_findings: int, seed: int
) -> DataFrame:
    """Deduplicate labelled findings, downsample each label to about ``max_findings / 2``, and partition by content hash."""
    labelled = findings.select(
        *_FEATURE_INPUT_COLUMNS, col("is_secret").cast("int").alias("label")
    )
    labelled = checkpoint(labelled.filter(col("label").isin(0, 1)).distinct())
    label_counts = dict(labelled.groupBy("label").count().collect())
    if len(label_counts) < 2:
        raise ValueError(
            f"Training needs both true and false findings. Findings per label: {label_counts}"
        )
    row_hash = seeded_hash(seed, "findings", *_FEATURE_INPUT_COLUMNS, "label")
    class_size = when(col("label") == 1, label_counts[1]).otherwise(label_counts[0])
    n_tasks = compute_num_tasks(
        findings.sparkSession, min(max_findings, sum(label_counts.values()))
    )
    sampled = labelled.filter(uniform(row_hash) * class_size < max_findings / 2)
    return sampled.repartition(n_tasks, row_hash).sortWithinPartitions(row_hash)


@dataclass(frozen=True)
class SecretScanner:
    forest: RandomForestClassificationModel
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = (),
        max_findings: int = MAX_FINDINGS,
        n_trees: int = 60,
        max_depth: int = 12,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Train on up to about ``max_findings`` rows of ``value, before, after, path, is_secret``.

        ``dictionary`` lists the corpus's common words. Null strings are treated as empty, findings are deduplicated,
        and unlabelled ones are ignored. Raises ``ValueError`` unless both labels are present.
        """
        train_df = _sample_training_rows(findings, max_findings, seed).select(
            _build_feature_vector(dictionary).alias("features"), "label"
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, maxMemoryInMB=64, seed=seed
        )
        return cls(classifier.fit(checkpoint(train_df)), dictionary)

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per candidate: ``doc_id, start, length``, a masked ``preview``, ``score`` and ``is_secret``.

        The raw values are not returned. Texts are scanned in full; a null or empty text has no candidates, and
        a null path is treated as empty. Duplicate rows produce duplicate findings. Other columns are ignored.
        """
        predictions = self.forest.transform(
            find_candidates(docs, path_col).withColumn(
                "features", _build_feature_vector(self.dictionary)
            )
        )
        score = vector_to_array(col("probability"))[1]
        length = F.length("value")
        visible_prefix = left(
            "value", least(lit(PREVIEW_CHARS), (length / PREVIEW_CHARS).cast("int"))
        )
        return predictions.select(
            "doc_id",
            "start",
            length.cast("long").alias("length"),
            concat(visible_prefix, lit("…")).alias("preview"),
            score.alias("score"),
            (score >= threshold).alias("is_secret"),
        )
