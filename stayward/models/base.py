"""The common model interface, and the training and cross-validation datasets shared by all estimators."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import ceil
from typing import Any, Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from stayward.functions.expressions import DEFAULT_SEED, DEFAULT_THRESHOLD, prediction
from stayward.operators.labels import (
    LABELS,
    count_by_class,
    select_model_input,
    with_class_weight,
)
from stayward.operators.preparation import (
    ALL_ROWS,
    Preprocessor,
    build_training_fold_filters,
)
from stayward.operators.sampling import DEFAULT_FOLDS, with_folds
from stayward.roles import ColumnRoles
from stayward.session import (
    CONCURRENT_JOBS,
    MOST_TASK_ROWS,
    checkpoint,
    run_in_parallel,
    get_num_partitions,
    spread,
    compute_num_tasks,
    union_all,
)

PROBABILITY = "churn_proba"
PREDICTION = "churn_pred"
FEATURES, WEIGHT = "_features", "_weight"

# Every task of a tree fit sends statistics for all active nodes, regardless of its row count. Below this many rows
# per task, that overhead outweighs the gain in parallelism.
FEWEST_FIT_ROWS = 100_000

# Each running fit caches its own copy of the data. Copies that exceed memory spill to disk and are reread on each scan.
CACHED_ROWS_PER_CORE = 2_000_000

# Oversubscribe the cores, so that another fit's task is ready to run while one fit is between scans.
TASKS_PER_CORE = 2


class Model(Protocol):
    """A fitted classifier together with its preprocessor."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``churn_proba``, the probability of label 1, to a DataFrame of raw features."""

    def with_unseen(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        """Add ``output_col``: the value of a categorical feature if it was unseen in training, otherwise null."""

    def to_parts(self) -> tuple[dict[str, Any], dict[str, Any]]:
        """Return the state to persist: plain values, and tables or MLlib pipelines for state that grows with the data."""

    @classmethod
    def from_parts(cls, metadata: Mapping[str, Any], parts: Mapping[str, Any]) -> Self:
        """Restore a model from the output of ``to_parts``."""


@dataclass(frozen=True)
class Scorer[M: Model]:
    """A named model for serving, with the decision threshold at which it flags a customer."""

    name: str
    model: M
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``churn_proba`` and the 0/1 ``churn_pred``, preserving all input rows and columns."""
        return self.with_prediction(self.model.transform(df))

    def with_prediction(self, scored_df: DataFrame) -> DataFrame:
        """Add ``churn_pred`` by thresholding the model's ``churn_proba``."""
        return scored_df.withColumn(
            PREDICTION, prediction(col(PROBABILITY), self.threshold)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, with the preprocessor and class counts computed from exactly those rows.

    ``design`` holds their feature vectors, labels and class weights, checkpointed once for all fits. It is
    partitioned and sorted by key, so that MLlib's random sampling does not depend on the input's physical layout.
    """

    rows: DataFrame
    preparation: Preprocessor
    sizes: dict[int, int]
    design: DataFrame

    @classmethod
    def of(cls, df: DataFrame, roles: ColumnRoles) -> Self:
        df = checkpoint(spread(select_model_input(df, roles)))
        return cls.prepared(df, Preprocessor.fit(df, roles), count_by_class(df, roles))

    @classmethod
    def prepared(
        cls, df: DataFrame, preprocessor: Preprocessor, class_counts: dict[int, int]
    ) -> Self:
        if set(class_counts) != set(LABELS):
            raise ValueError(
                f"Training needs rows of both labels. Rows per label: {class_counts}"
            )
        roles = preprocessor.roles
        n_tasks = compute_num_tasks(
            df.sparkSession, sum(class_counts.values()), FEWEST_FIT_ROWS
        )
        encoded_df = preprocessor.with_vector(
            with_class_weight(df, roles, class_counts, WEIGHT), FEATURES
        )
        partitioned_df = encoded_df.repartition(
            n_tasks, *roles.key
        ).sortWithinPartitions(*roles.key or df.columns)
        return cls(
            df,
            preprocessor,
            class_counts,
            checkpoint(partitioned_df.select(FEATURES, roles.label, WEIGHT)),
        )

    @property
    def roles(self) -> ColumnRoles:
        return self.preparation.roles

    @property
    def n(self) -> int:
        return sum(self.sizes.values())

    @property
    def churn_rate(self) -> float:
        return self.sizes[1] / self.n

    @property
    def fits_at_once(self) -> int:
        """The maximum number of concurrent fits: enough to give every core a task, capped by the cache budget."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        target_concurrency = max(
            CONCURRENT_JOBS, ceil(cores / get_num_partitions(self.design))
        )
        return max(1, min(target_concurrency, cores * CACHED_ROWS_PER_CORE // self.n))

    def shared_by(self, n_fits: int) -> Self:
        """Reduce ``design`` to the fewest partitions that keep the cores busy when ``n_fits`` fits run concurrently.

        Rows are distributed round-robin by position, since ``coalesce`` would group them by data locality.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            ceil(TASKS_PER_CORE * cores / min(n_fits, self.fits_at_once)),
            ceil(self.n / MOST_TASK_ROWS),
        )
        if n_tasks >= get_num_partitions(self.design):
            return self
        indexed_df = self.design.withColumn("_position", monotonically_increasing_id())
        repartitioned_df = indexed_df.repartitionById(
            n_tasks, (col("_position") % n_tasks).cast("int")
        )
        return replace(
            self,
            design=checkpoint(
                repartitioned_df.sortWithinPartitions("_position").drop("_position")
            ),
        )


@dataclass(frozen=True)
class Fold:
    """The held-out rows of fold ``number``, and the training set built from all other folds."""

    number: int
    training: TrainingSet
    held_out: DataFrame


@dataclass(frozen=True)
class CrossValidation:
    """Stratified folds shared by all models. Each fold's preprocessor is fitted without its held-out rows."""

    whole: TrainingSet
    folds: Sequence[Fold]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        n_folds: int = DEFAULT_FOLDS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        df = checkpoint(with_folds(select_model_input(df, roles), roles, n_folds, seed))
        counts = df.groupBy("fold", roles.label).count().collect()
        subset_filters = {ALL_ROWS: lit(True), **build_training_fold_filters(n_folds)}
        preprocessors = Preprocessor.fit_subsets(df, roles, subset_filters)

        def build_training_set(held_out_fold: int) -> TrainingSet:
            class_counts = sum(
                (
                    Counter({label: count})
                    for fold, label, count in counts
                    if fold != held_out_fold
                ),
                Counter(),
            )
            return TrainingSet.prepared(
                df.filter(subset_filters[held_out_fold]),
                preprocessors[held_out_fold],
                dict(class_counts),
            )

        def build_fold(fold_index: int) -> Fold:
            return Fold(
                fold_index,
                fold_training_sets[fold_index],
                checkpoint(df.filter(col("fold") == fold_index)),
            )

        full_training_set, *fold_training_sets = run_in_parallel(
            df.sparkSession, build_training_set, subset_filters
        )
        return cls(
            full_training_set,
            run_in_parallel(df.sparkSession, build_fold, range(n_folds)),
        )


def fit_and_score_each[S](
    fit_fn: Callable[[TrainingSet, S, int], Model],
    folds: Sequence[Fold],
    settings: Sequence[S],
    seed: int,
) -> DataFrame:
    """Fit one model per fold and setting, and return the out-of-fold predictions tagged with ``setting_no``."""
    spark = folds[0].held_out.sparkSession

    def repartition_fold(fold: Fold) -> Fold:
        return replace(
            fold, training=fold.training.shared_by(len(folds) * len(settings))
        )

    def fit_and_score(task: tuple[Fold, int]) -> DataFrame:
        fold, setting_index = task
        scored_df = fit_fn(fold.training, settings[setting_index], seed).transform(
            fold.held_out
        )
        return checkpoint(
            scored_df.withColumn("setting_no", lit(setting_index)).drop(
                *fold.training.roles.features
            )
        )

    tasks = product(
        run_in_parallel(spark, repartition_fold, folds), range(len(settings))
    )
    return union_all(
        run_in_parallel(spark, fit_and_score, tasks, folds[0].training.fits_at_once)
    )
