"""Feature preprocessing: fit statistics on the training rows only, then apply them to any DataFrame.

Numeric features are imputed with the median and standardised. Categorical features are imputed with the
mode and one-hot encoded, with all zeros for a category unseen in training. A feature with no non-null
training values is excluded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any, Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from stayward.functions.bounded import fits_broadcast, apply_join_hint, create_local_df
from stayward.functions.expressions import number, explode_records
from stayward.functions.ordering import with_rank
from stayward.operators.distribution import summarise_numeric_features
from stayward.operators.labels import filter_valid_labels
from stayward.operators.profile import unpivot_categories
from stayward.roles import ColumnRoles, require_columns
from stayward.session import checkpoint, run_in_parallel

ALL_ROWS = -1

# Tree models repeat a sparse vector lookup at every node, so use sparse vectors only when dense ones would be large.
MAX_DENSE_VECTOR_SIZE = 64


@dataclass(frozen=True)
class NumericScaling:
    """Imputation and scaling parameters for a numeric feature, and whether it is non-constant."""

    feature: str
    fill: float
    center: float
    spread: float
    varies: bool

    def filled(self) -> Column:
        return coalesce(number(self.feature), lit(self.fill))

    def standardised(self) -> Column:
        return (self.filled() - self.center) / self.spread


@dataclass(frozen=True)
class CategoricalEncoding:
    """Imputation value and one-hot encoding width for a categorical feature."""

    feature: str
    fill: str
    width: int

    @property
    def slot_column(self) -> str:
        return f"_slot_{self.feature}"

    def filled(self) -> Column:
        return coalesce(col(self.feature).cast("string"), lit(self.fill))

    def encoded_name(self) -> Column:
        return when(
            col(self.slot_column).isNotNull(),
            concat(lit(f"{self.feature}_"), self.filled()),
        )


def _fit_numeric_scaling(
    df: DataFrame, roles: ColumnRoles, subsets: Mapping[int, Column]
) -> DataFrame:
    """Compute the median, and derive the post-imputation mean and standard deviation from the observed moments."""
    summary_df = summarise_numeric_features(df, roles.numeric, subsets).filter(
        col("n") > 0
    )
    missing_fraction = col("n_missing") / (col("n") + col("n_missing"))
    median_offset = col("median_value") - col("mean_value")
    stddev = sqrt(
        (1 - missing_fraction)
        * (col("std_value") ** 2 + missing_fraction * median_offset**2)
    )
    return summary_df.select(
        "subset",
        "feature",
        col("median_value").alias("fill"),
        (col("mean_value") + missing_fraction * median_offset).alias("center"),
        when(stddev > 0, stddev).otherwise(1.0).alias("spread"),
        (col("min_value") < col("max_value")).alias("varies"),
    )


def _count_categories(
    df: DataFrame, roles: ColumnRoles, subsets: Mapping[int, Column]
) -> DataFrame:
    subset_flags = [
        condition.alias(f"in_{i}") for i, condition in enumerate(subsets.values())
    ]
    subset_counts = explode_records(
        {"subset": subset, "n": col(f"n_{i}")} for i, subset in enumerate(subsets)
    )
    return (
        df.select(*subset_flags, unpivot_categories(roles.categorical))
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(*[count_if(f"in_{i}").alias(f"n_{i}") for i in range(len(subsets))])
        .select("feature", "category", subset_counts)
        .filter(col("n") > 0)
    )


def _fit_categorical_encodings(counts_df: DataFrame) -> DataFrame:
    most_frequent = min_by("category", struct(-col("n"), "category"))
    return counts_df.groupBy("subset", "feature").agg(
        most_frequent.alias("fill"), count("*").cast("int").alias("width")
    )


def build_training_fold_filters(n_folds: int) -> dict[int, Column]:
    """Map each held-out fold to the filter condition that selects its training rows."""
    return {fold: col("fold") != fold for fold in range(n_folds)}


def compute_fold_statistics(
    df: DataFrame, roles: ColumnRoles, n_folds: int
) -> DataFrame:
    """Compute the preprocessing statistics of each feature with each ``fold`` held out in turn."""
    subsets = build_training_fold_filters(n_folds)
    train_sizes = df.agg(
        *[count_if(condition) for condition in subsets.values()]
    ).first()
    fold_features_df = create_local_df(
        df.sparkSession,
        [
            (fold, name, train_sizes[fold])
            for fold in subsets
            for name in roles.features
        ],
        "subset int, feature string, n_fit bigint",
    )
    scalings_df = (
        _fit_numeric_scaling(df, roles, subsets)
        .withColumnRenamed("fill", "fill_number")
        .drop("varies")
    )
    encodings_df = _fit_categorical_encodings(_count_categories(df, roles, subsets))
    return (
        fold_features_df.join(scalings_df, ["subset", "feature"], "left")
        .join(encodings_df, ["subset", "feature"], "left")
        .withColumnsRenamed(
            {"subset": "fold", "fill": "fill_category", "width": "n_categories"}
        )
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation, scaling and encoding parameters.

    ``vocabulary`` (``feature, category, slot``) stays a DataFrame because category cardinality is
    unbounded. It is broadcast when its measured size is small enough.
    """

    roles: ColumnRoles
    numbers: Sequence[NumericScaling]
    categories: Sequence[CategoricalEncoding]
    vocabulary: DataFrame
    vocabulary_is_small: bool

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> Self:
        """Fit a preprocessor on the labelled rows."""
        return cls.fit_subsets(df, roles, {ALL_ROWS: lit(True)})[ALL_ROWS]

    @classmethod
    def fit_subsets(
        cls, df: DataFrame, roles: ColumnRoles, subsets: Mapping[int, Column]
    ) -> dict[int, Self]:
        """Fit one preprocessor per subset of the labelled rows, sharing the scans across subsets."""
        spark, df = df.sparkSession, filter_valid_labels(df, roles)

        def fit_numeric() -> dict[tuple[int, str], NumericScaling]:
            scaling_rows = (
                _fit_numeric_scaling(df, roles, subsets).collect()
                if roles.numeric
                else []
            )
            return {
                (row.subset, row.feature): NumericScaling(*row[1:])
                for row in scaling_rows
            }

        def fit_categorical() -> (
            tuple[dict[tuple[int, str], CategoricalEncoding], DataFrame, bool]
        ):
            if not roles.categorical:
                return (
                    {},
                    create_local_df(
                        spark,
                        [],
                        "subset int, feature string, category string, slot int",
                    ),
                    True,
                )
            ranked_df = with_rank(
                _count_categories(df, roles, subsets),
                ["category"],
                by=["subset", "feature"],
            )
            vocab_df = checkpoint(
                ranked_df.withColumn("slot", (col("rank") - 1).cast("int")).drop(
                    "rank", "size"
                )
            )
            encoding_rows = _fit_categorical_encodings(vocab_df).collect()
            return (
                {
                    (row.subset, row.feature): CategoricalEncoding(*row[1:])
                    for row in encoding_rows
                },
                vocab_df,
                fits_broadcast(vocab_df),
            )

        scalings, (encodings, vocab_df, can_broadcast) = run_in_parallel(
            spark, lambda fit_fn: fit_fn(), [fit_numeric, fit_categorical]
        )
        return {
            subset: cls(
                roles,
                [
                    scalings[subset, name]
                    for name in roles.numeric
                    if (subset, name) in scalings
                ],
                [
                    encodings[subset, name]
                    for name in roles.categorical
                    if (subset, name) in encodings
                ],
                vocab_df.filter(col("subset") == subset).select(
                    "feature", "category", "slot"
                ),
                can_broadcast,
            )
            for subset in subsets
        }

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.numbers) + sum(encoding.width for encoding in self.categories)

    @property
    def is_dense(self) -> bool:
        """Whether features are assembled into dense vectors."""
        return 0 < self.width <= MAX_DENSE_VECTOR_SIZE

    @property
    def varies(self) -> bool:
        """Whether any feature is non-constant in the training data."""
        return any(scaling.varies for scaling in self.numbers) or any(
            encoding.width > 1 for encoding in self.categories
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the feature columns. Features excluded during fitting become null."""
        return self._replace(
            df,
            {
                transform.feature: transform.filled()
                for transform in (*self.numbers, *self.categories)
            },
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Impute missing values as ``fill`` does, and convert numeric features to z-scores."""
        scaled_cols = {
            scaling.feature: scaling.standardised() for scaling in self.numbers
        }
        return self._replace(
            df,
            scaled_cols
            | {encoding.feature: encoding.filled() for encoding in self.categories},
        )

    def _replace(self, df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
        null_cols = {name: lit(None).cast("double") for name in self.roles.numeric}
        null_cols |= {name: lit(None).cast("string") for name in self.roles.categorical}
        return require_columns(df, self.roles.features).withColumns(
            null_cols | replacements
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add each encoding's ``slot_column``: the category's one-hot index, or null for an unseen category."""
        df = require_columns(df, self.roles.features)
        for encoding in self.categories:
            slots_df = self.vocabulary.filter(
                col("feature") == encoding.feature
            ).select(
                col("category").alias("_category"),
                col("slot").alias(encoding.slot_column),
            )
            lookup_df = apply_join_hint(slots_df, self.vocabulary_is_small)
            df = df.join(lookup_df, encoding.filled() == col("_category"), "left").drop(
                "_category"
            )
        return df

    def with_unseen(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        """Add ``output_col``: the categorical feature's value if it is out of vocabulary, otherwise null."""
        vocab_df = self.vocabulary.filter(col("feature") == feature).select(
            col("category").alias("_category")
        )
        value = col(feature).cast("string")
        joined_df = df.join(
            apply_join_hint(vocab_df, self.vocabulary_is_small),
            value == col("_category"),
            "left",
        )
        return joined_df.withColumn(
            output_col, when(col("_category").isNull(), value)
        ).drop("_category")

    def indicators(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the one-hot ``width``, active ``slot`` and ``encoded_name`` per row and categorical feature."""
        default_fields = {
            "width": 0,
            "slot": lit(None).cast("int"),
            "encoded_name": lit(None).cast("string"),
        }
        fields_by_feature = {
            encoding.feature: {
                "width": encoding.width,
                "slot": col(encoding.slot_column),
                "encoded_name": encoding.encoded_name(),
            }
            for encoding in self.categories
        }
        indicator_records = explode_records(
            {"feature": name, **fields_by_feature.get(name, default_fields)}
            for name in self.roles.categorical
        )
        return self.with_slots(df).select(*keep, indicator_records)

    def matrix_entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the feature matrix in long format (``slot, encoded_name, feature_value``), omitting one-hot zeros."""
        entries = [
            (slot, scaling.feature, scaling.standardised())
            for slot, scaling in enumerate(self.numbers)
        ]
        offsets = accumulate(
            (encoding.width for encoding in self.categories), initial=len(self.numbers)
        )
        entries += [
            (col(encoding.slot_column) + offset, encoding.encoded_name(), 1.0)
            for encoding, offset in zip(self.categories, offsets, strict=False)
        ]
        entry_records = explode_records(
            (
                {"slot": slot, "encoded_name": name, "feature_value": value}
                for slot, name, value in entries
            ),
            if_none="slot int, encoded_name string, feature_value double",
        )
        return (
            self.with_slots(df)
            .select(*keep, entry_records)
            .filter(col("slot").isNotNull())
        )

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the encoded features as an MLlib vector column."""
        if self.is_dense:
            return self._with_dense_vector(df, output_col)
        return self._with_sparse_vector(df, output_col)

    def _with_dense_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        feature_cols = [scaling.standardised() for scaling in self.numbers]
        for encoding in self.categories:
            feature_cols += [
                col(encoding.slot_column).eqNullSafe(slot).cast("double")
                for slot in range(encoding.width)
            ]
        # Mark the one-hot slots as binary for MLlib's tree models, as OneHotEncoder's metadata does.
        slot_attrs = [{"idx": slot} for slot in range(self.width)]
        attrs_by_type = {
            "numeric": slot_attrs[: len(self.numbers)],
            "binary": slot_attrs[len(self.numbers) :],
        }
        ml_attr = {
            "attrs": {
                attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
            },
            "num_attrs": self.width,
        }
        vector = array_to_vector(array(*feature_cols)).alias(
            output_col, metadata={"ml_attr": ml_attr}
        )
        return self.with_slots(df).select(*df.columns, vector)

    def _with_sparse_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        scaled_cols = {
            f"_scaled_{scaling.feature}": scaling.standardised()
            for scaling in self.numbers
        }
        encoded_df = self.with_slots(df).withColumns(scaled_cols)
        one_hot_cols = [
            f"_indicators_{encoding.feature}" for encoding in self.categories
        ]
        for encoding, one_hot_col in zip(self.categories, one_hot_cols, strict=True):
            # Unseen categories map to an extra slot, which the encoder drops. The metadata avoids a scan in fit().
            slot_col = encoding.slot_column
            metadata = {"ml_attr": {"type": "nominal", "num_vals": encoding.width + 1}}
            encoded_df = encoded_df.withColumn(
                slot_col, coalesce(slot_col, lit(encoding.width))
            ).withMetadata(slot_col, metadata)
            encoded_df = (
                OneHotEncoder(inputCol=slot_col, outputCol=one_hot_col, dropLast=True)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[*scaled_cols, *one_hot_cols], outputCol=output_col
        )
        return assembler.transform(encoded_df).select(*df.columns, output_col)

    def to_record(self) -> dict[str, Any]:
        """Serialise the column roles and fitted parameters to a dict, excluding the vocabulary."""
        return {
            "roles": self.roles.to_record(),
            "numbers": [asdict(scaling) for scaling in self.numbers],
            "categories": [asdict(encoding) for encoding in self.categories],
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any], vocabulary: DataFrame) -> Self:
        return cls(
            ColumnRoles.from_record(record["roles"]),
            [NumericScaling(**scaling) for scaling in record["numbers"]],
            [CategoricalEncoding(**encoding) for encoding in record["categories"]],
            vocabulary,
            fits_broadcast(vocabulary),
        )
