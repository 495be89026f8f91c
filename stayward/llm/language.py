"""Nearest-centroid language identification with several TF-IDF centroids per language and distance-based rejection.

Each text is represented as a unit vector of character n-grams. Short texts are inherently far from every centroid,
so the rejection threshold is learned per language and text size band.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    inline,
    least,
    row_number,
    when,
)

from stayward.functions.batches import matrix_to_list_array, list_array_to_matrix
from stayward.functions.bounded import prepare_lookup
from stayward.functions.expressions import DEFAULT_SEED, seeded_hash
from stayward.llm.columns import uniform
from stayward.llm.ngram_vectors import (
    BLOCK_BYTES,
    FEATURE_BITS,
    N_FEATURES,
    SparseVectors,
    spherical_k_means,
)
from stayward.llm.words import iter_block_slices, iter_text_blocks
from stayward.session import broadcast_object

UNDETERMINED = "und"
N_SIZE_BANDS = FEATURE_BITS + 2
MAX_CENTROIDS = 1024

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, size_band int"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for ``LanguageModel``.

    Centroids are fitted on at most ``sample_size`` documents per language. Document frequencies and rejection
    thresholds use all documents. A text is rejected if its cosine similarity is below ``least_share`` times the
    mean for its language and size band, and also more than ``least_deviations`` standard deviations below that mean.
    """

    centroids: int = 4
    sample_size: int = 2000
    least_share: float = 0.6
    least_deviations: float = 4.0
    seed: int = DEFAULT_SEED


def _sum_feature_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(N_FEATURES)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        vectors = SparseVectors.counts(block["text"])
        totals += np.bincount(
            vectors.features,
            np.repeat(block["weight"].to_numpy(), vectors.lengths),
            N_FEATURES,
        )
    yield pa.record_batch(
        {"feature": np.flatnonzero(totals), "weight": totals[totals > 0]}
    )


def _compute_idf(examples: DataFrame, n_docs: int, n_languages: int) -> np.ndarray:
    """Compute inverse document frequencies with all languages weighted equally.

    Without this weighting, a passage in a rare language would outweigh the surrounding text.
    """
    weighted = examples.select(
        "text", (n_docs / n_languages / col("count")).alias("weight")
    )
    partial_sums = weighted.mapInArrow(
        _sum_feature_weights, "feature bigint, weight double"
    )
    features, weights = partial_sums.groupBy("feature").sum("weight").toArrow().columns
    frequencies = np.bincount(features.to_numpy(), weights.to_numpy(), N_FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(examples: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample the documents with the lowest random keys in each language.

    Filtering before the window keeps a large language from overloading a single task.
    """
    random_key = uniform(
        seeded_hash(settings.seed, "language sample", "doc_id", "text")
    )
    return (
        examples.filter(random_key * col("count") < 2 * settings.sample_size + 20)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy(random_key))
        )
        .filter(col("place") <= settings.sample_size)
        .select("lang", "place", "text")
    )


def _fit_centroids(sample: DataFrame, idf: np.ndarray, k: int) -> pa.Table:
    def cluster(group: pa.Table) -> pa.Table:
        blocks = iter_text_blocks(group.sort_by("place").to_batches(), BLOCK_BYTES)
        centroids = spherical_k_means(
            SparseVectors.stack(
                [SparseVectors.counts(block["text"]).tf_idf(idf) for block in blocks]
            ),
            k,
        )
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "number": range(len(centroids)),
                "centroid": matrix_to_list_array(centroids),
            }
        )

    centroids_df = sample.groupBy("lang").applyInArrow(
        cluster, "lang string, number bigint, centroid array<float>"
    )
    return centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` and ``least_cosines`` (rejection thresholds by size band) have one row per entry of ``languages``.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_cosines: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Fit on the ``doc_id, text, lang`` rows that have a language and at least one letter, including duplicates.

        If there are no such rows, the model classifies every text as undetermined.
        """
        examples = (
            docs.select("doc_id", "text", "lang")
            .dropna(subset="lang")
            .filter(col("text").rlike(r"\p{L}"))
        )
        lang_counts = prepare_lookup(examples.groupBy("lang").count())
        n_languages, n_docs = lang_counts.agg(count("*"), F.sum("count")).first()
        if not n_languages:
            uniform_idf = np.ones(N_FEATURES, np.float32)
            return cls(
                [UNDETERMINED],
                0 * uniform_idf[None],
                uniform_idf,
                np.ones((1, N_SIZE_BANDS)),
            )
        if n_languages * settings.centroids > MAX_CENTROIDS:
            raise ValueError(
                f"{n_languages} languages exceed the {MAX_CENTROIDS} centroids that can be broadcast."
            )
        examples_with_counts = examples.join(lang_counts, "lang")
        idf = _compute_idf(examples_with_counts, n_docs, n_languages)
        centroids = _fit_centroids(
            _sample_per_language(examples_with_counts, settings),
            idf,
            settings.centroids,
        )
        model = cls(
            centroids["lang"].to_pylist(),
            list_array_to_matrix(centroids["centroid"]),
            idf,
            np.zeros((len(centroids), N_SIZE_BANDS)),
        )
        return replace(model, least_cosines=model._limits(examples, settings))

    def _limits(self, examples: DataFrame, settings: LanguageSettings) -> np.ndarray:
        """Compute the rejection threshold for each language and size band.

        A band with fewer than two examples inherits the threshold of the next smaller band.
        """
        mean, stddev = avg("score"), F.stddev("score")
        threshold = least(
            settings.least_share * mean, mean - settings.least_deviations * stddev
        )
        # The generator blocks predicate pushdown. Pushed below a projection, the filter would classify every text
        # again in a second Python worker per task, and executors keep those workers through all later stages.
        band_thresholds = (
            examples.select(
                "lang", inline(array(self._prediction(examples.sparkSession)))
            )
            .filter(col("lang") == col("lang_pred"))
            .groupBy("lang", "size_band")
            .agg(when(count("*") > 1, F.round(threshold, 6)).alias("limit"))
            .dropna()
        )
        thresholds = np.zeros_like(self.least_cosines)
        for language, band, min_cosine in sorted(band_thresholds.collect()):
            thresholds[np.array(self.languages) == language, band:] = min_cosine
        return thresholds

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        vectors = SparseVectors.counts(texts).tf_idf(self.idf)
        cosines = vectors.cosines(self.centroids)
        has_no_letters = vectors.lengths == 0
        nearest = cosines.argmax(axis=0)
        scores = cosines.max(axis=0).clip(0, 1)
        bands = np.frexp(vectors.lengths)[1]
        predictions = {
            "lang_pred": pa.array(
                np.where(
                    has_no_letters,
                    UNDETERMINED,
                    np.array(self.languages, object)[nearest],
                )
            ),
            "score": scores.astype(np.float64),
            "rejected": has_no_letters
            | (scores == 0)
            | (scores < self.least_cosines[nearest, bands]),
            "size_band": bands,
        }
        return pa.record_batch(predictions).to_struct_array()

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_model = broadcast_object(spark, self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value._classify(texts[rows])
                    for rows in iter_block_slices(texts, BLOCK_BYTES)
                ]
            )

        return classify("text")

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the nearest language ``lang_pred``, its cosine ``score`` and ``rejected`` for each row.

        Predictions use the full text and ignore all other columns. A null text or one without letters is labeled
        'und', scores 0 and is rejected. Ties go to the first language in code-point order.
        """
        predictions = docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("found")
        )
        return predictions.select(
            "doc_id", "found.lang_pred", "found.score", "found.rejected"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``predict`` does not reject, preserving all columns."""
        return docs.filter(~self._prediction(docs.sparkSession)["rejected"])
