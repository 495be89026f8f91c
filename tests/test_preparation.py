import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from stayward import ColumnRoles
from stayward.functions.bounded import create_local_df
from stayward.operators import profile
from stayward.operators.distribution import summarise_numeric_features
from stayward.operators.labels import (
    filter_class_cohort,
    drop_identifiers,
    filter_valid_labels,
    select_model_input,
    with_class_weight,
)
from stayward.operators.preparation import Preprocessor, build_training_fold_filters

ROLES = ColumnRoles(
    "y",
    ("x", "blank", "flat"),
    ("nothing", "kind"),
    identifiers=("id", "name"),
    key=("id",),
)
SCHEMA = (
    "id int, x double, blank double, flat double, nothing string, kind string, y int"
)
NAN = float("nan")


def create_feature_df(spark, x_values, kinds):
    return create_local_df(
        spark,
        [
            (i, x, NAN, 0.1, None, k, i % 2)
            for i, (x, k) in enumerate(zip(x_values, kinds))
        ],
        SCHEMA,
    )


def test_fit_uses_midpoint_median_and_population_stddev(spark):
    preprocessor = Preprocessor.fit(
        create_feature_df(spark, [1.0, 2.0, 3.0, 10.0], "baba"), ROLES
    )
    x_stats, constant_stats = preprocessor.numbers
    assert (x_stats.fill, x_stats.center, x_stats.spread) == (
        2.5,
        4.0,
        pytest.approx(3.535534),
    )
    assert (constant_stats.feature, constant_stats.center, constant_stats.spread) == (
        "flat",
        0.1,
        1.0,
    )
    assert [
        (encoding.feature, encoding.fill, encoding.width)
        for encoding in preprocessor.categories
    ] == [("kind", "a", 2)]


def test_vector_has_numeric_then_one_hot_features_with_zeros_for_unseen_categories(
    spark, any_size
):
    preprocessor = Preprocessor.fit(
        create_feature_df(spark, [1.0, 1.0, 3.0, 3.0], "cbac"), ROLES
    )
    unlabelled_df = create_feature_df(spark, [5.0, None, NAN], ["a", None, "z"]).drop(
        "y"
    )
    vectors = {
        row.id: row.features.toArray().tolist()
        for row in preprocessor.with_vector(unlabelled_df, "features").collect()
    }
    assert vectors == {0: [3, 0, 1, 0, 0], 1: [0, 0, 0, 0, 1], 2: [0, 0, 0, 0, 0]}


def test_validation_fold_does_not_leak_into_preprocessing(spark):
    def fit_without_first_fold(x, kind):
        df = create_feature_df(
            spark, [x, 2.0, 4.0, None], [kind, "a", "b", "b"]
        ).withColumn("fold", least("id", lit(1)))
        preprocessor = Preprocessor.fit_subsets(
            df, ROLES, build_training_fold_filters(2)
        )[0]
        return (
            preprocessor.numbers,
            preprocessor.categories,
            sorted(preprocessor.vocabulary.collect()),
        )

    assert fit_without_first_fold(3.0, "a") == fit_without_first_fold(-1e9, "A")


def test_bracketed_medians_are_exact(spark, any_size):
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    columns = {
        "distinct": rng.lognormal(size=6000),
        "halves": ids % 2 * 1e9,
        "tied": rng.integers(0, 3, 6000) * 1.0,
    }
    df = create_local_df(
        spark,
        zip(ids, *columns.values()),
        "id bigint, distinct double, halves double, tied double",
    )
    subsets = {n: col("id") < n for n in (1, 2, 999, 1000, 1001, 6000)}
    actual = summarise_numeric_features(df, list(columns), subsets).collect()
    expected = {
        (n, name): np.median(values[:n])
        for n in subsets
        for name, values in columns.items()
    }
    assert {(row.subset, row.feature): row.median_value for row in actual} == expected


def test_missing_columns_error_is_sorted_and_case_sensitive(spark):
    df = (
        create_feature_df(spark, [1.0], "a").drop("x").withColumnRenamed("kind", "Kind")
    )
    with pytest.raises(
        ValueError, match=r"Missing: \['kind', 'x'\]. Found: \['Kind', 'blank'"
    ):
        filter_valid_labels(df, ROLES)


def test_identifiers_are_optional_and_cannot_be_features(spark):
    df = create_feature_df(spark, [1.0], "a")
    extended_df = df.withColumns({"name": lit("someone"), "extra": lit(1)})
    assert (
        select_model_input(extended_df, ROLES).collect()
        == select_model_input(df, ROLES).collect()
    )
    assert drop_identifiers(extended_df, ROLES).columns == [*df.columns, "extra"]
    with pytest.raises(ValueError, match="cannot be features"):
        ColumnRoles("y", numeric=("id",), identifiers=("id",))


def test_fractional_labels_are_dropped_not_rounded(spark):
    df = create_local_df(spark, [(0.9,), (1.0,), (None,), (NAN,)], "y double")
    assert filter_valid_labels(df, ColumnRoles("y")).collect() == [(1,)]


def test_accepts_boolean_labels(spark):
    df = create_local_df(spark, [(True,), (False,), (None,)], "y boolean")
    assert profile.class_balance(df, ColumnRoles("y")).collect() == [
        (0, 1, 0.5),
        (1, 1, 0.5),
    ]


def test_cohort_excludes_missing_values(spark):
    df = create_feature_df(spark, [1.0, 2.0, NAN, 4.0, None], "aaaaa")
    assert [row.id for row in filter_class_cohort(df, ROLES, 0, "x").collect()] == [0]


def test_class_weights_balance_labels(spark):
    df = create_local_df(spark, [(0,)] * 8 + [(1,)] * 2, "y int")
    assert set(with_class_weight(df, ColumnRoles("y")).collect()) == {
        (0, 0.625),
        (1, 2.5),
    }


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0.0, 0.3, 0.6, 0.7, 1.0], [1, 0, 1, 0, 0, 1, 1, 0, 0, 1]),
        ([5.0, 5.0, 5.0], [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]),
        ([1e18, 1e18], [0, 0, 0, 0, 0, 0, 0, 0, 0, 2]),
    ],
)
def test_histogram_compares_values_directly_with_bin_edges(spark, values, counts):
    df = create_local_df(spark, [(value, 0) for value in values], "x double, y int")
    bins = (
        profile.compute_class_histograms(df, ColumnRoles("y", ("x",)))
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in bins] == counts
