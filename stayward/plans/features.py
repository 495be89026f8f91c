"""Feature queries: label validation, splits, and preprocessing fitted on customers and applied to snapshots."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayward.jobs.load import extract_model_input
from stayward.operators import labels, preparation
from stayward.operators.preparation import Preprocessor
from stayward.operators.sampling import (
    DEFAULT_FOLDS,
    with_folds,
    with_round_robin_folds,
    with_split,
)
from stayward.operators.snapshots import deduplicate_snapshots
from stayward.plans.inputs import (
    DISTINCT_SNAPSHOTS_SQL,
    LABELLED_SQL,
    bank_customers,
    unpivot_categorical_sql,
    nan_to_null_sql,
    unpivot_numeric_sql,
    read_snapshots,
)
from stayward.roles import BANK, ColumnRoles
from stayward.session import new_run_path

_NUMBERS = replace(BANK, categorical=())
_CATEGORIES = replace(BANK, numeric=())


def _fit_preparation_and_load_snapshots(
    spark: SparkSession, data_dir: str, roles: ColumnRoles
) -> tuple[Preprocessor, DataFrame]:
    preprocessor = Preprocessor.fit(bank_customers(spark, data_dir), roles)
    return preprocessor, deduplicate_snapshots(
        read_snapshots(spark, data_dir), roles.features
    )


def _select_with_key_and_label(df: DataFrame, column: str) -> DataFrame:
    return df.select("row_num", col(BANK.label).alias("label"), column)


def _scaling_stats_sql(train_table: str) -> str:
    return f"""(
        SELECT feature, fill, avg(coalesce(x, fill)) AS center,
               if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill))) AS spread
        FROM (SELECT *, median(x) OVER (PARTITION BY feature) AS fill FROM ({unpivot_numeric_sql(train_table, "row_num")}))
        WHERE fill IS NOT NULL GROUP BY feature, fill)"""


def _vocabulary_sql(train_table: str) -> str:
    return f"""(
        SELECT feature, category, count(*) AS n,
               (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS slot
        FROM ({unpivot_categorical_sql(train_table, "row_num")}) WHERE category IS NOT NULL GROUP BY feature, category)"""


def _modes_sql(train_table: str) -> str:
    return f"""(
        SELECT feature, first(category ORDER BY n DESC, category) AS commonest, count(*)::INT AS width
        FROM {_vocabulary_sql(train_table)} GROUP BY feature)"""


_PREPARED_NUMERIC_SQL = f"""(
    SELECT snapshot_id, feature, if(fill IS NULL, NULL, coalesce(x, fill)) AS filled, (filled - center) / spread AS z
    FROM ({unpivot_numeric_sql(DISTINCT_SNAPSHOTS_SQL, "snapshot_id")})
    LEFT JOIN {_scaling_stats_sql(LABELLED_SQL)} USING (feature))"""
_PREPARED_CATEGORICAL_SQL = f"""(
    SELECT snapshot_id, feature, coalesce(width, 0) AS width,
           if(commonest IS NULL, NULL, coalesce(s.category, commonest)) AS category
    FROM ({unpivot_categorical_sql(DISTINCT_SNAPSHOTS_SQL, "snapshot_id")}) s
    LEFT JOIN {_modes_sql(LABELLED_SQL)} USING (feature))"""


def _pivot_sql(long_table: str, value_col: str, features: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}" for name in features
    )
    return f"SELECT snapshot_id, {columns} FROM {long_table} GROUP BY snapshot_id"


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and validated label, without identifiers. Rows with an invalid label are quarantined."""
    return extract_model_input(
        bank_customers(spark, data_dir), BANK, new_run_path(spark, "model-input")
    )


FEATURES_AND_LABEL_SQL = f"""
SELECT row_num, credit_score, geography, gender, age, tenure, {nan_to_null_sql("balance")} AS balance,
       num_of_products, has_cr_card, is_active_member, {nan_to_null_sql("estimated_salary")} AS estimated_salary,
       exited AS label
FROM {LABELLED_SQL}"""


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop personal identifier columns from the customer table, keeping ``row_num`` as the key."""
    return labels.drop_identifiers(bank_customers(spark, data_dir), BANK)


DROP_IDENTIFIERS_SQL = "SELECT * EXCLUDE (customer_id, surname) FROM bank_customers"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in the snapshots with the exact training median."""
    preprocessor, snapshots_df = _fit_preparation_and_load_snapshots(
        spark, data_dir, _NUMBERS
    )
    return preprocessor.fill(snapshots_df)


IMPUTE_MEDIAN_SQL = _pivot_sql(_PREPARED_NUMERIC_SQL, "filled", BANK.numeric)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric snapshot features to z-scores using the training mean and population standard deviation."""
    preprocessor, snapshots_df = _fit_preparation_and_load_snapshots(
        spark, data_dir, _NUMBERS
    )
    return preprocessor.standardise(snapshots_df)


STANDARDIZE_SQL = _pivot_sql(_PREPARED_NUMERIC_SQL, "z", BANK.numeric)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical features in the snapshots with the training mode."""
    preprocessor, snapshots_df = _fit_preparation_and_load_snapshots(
        spark, data_dir, _CATEGORIES
    )
    return preprocessor.fill(snapshots_df)


IMPUTE_MODE_SQL = _pivot_sql(_PREPARED_CATEGORICAL_SQL, "category", BANK.categorical)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index for each snapshot and categorical feature, using the training vocabulary."""
    preprocessor, snapshots_df = _fit_preparation_and_load_snapshots(
        spark, data_dir, _CATEGORIES
    )
    return preprocessor.indicators(snapshots_df, keep=["snapshot_id"])


ONE_HOT_SQL = f"""
SELECT snapshot_id, feature, width, slot, if(slot IS NULL, NULL, feature || '_' || category) AS encoded_name
FROM {_PREPARED_CATEGORICAL_SQL} LEFT JOIN {_vocabulary_sql(LABELLED_SQL)} USING (feature, category)"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot feature matrix in long format: scaled numeric features, then one-hot indicators."""
    preprocessor, snapshots_df = _fit_preparation_and_load_snapshots(
        spark, data_dir, BANK
    )
    return preprocessor.matrix_entries(snapshots_df, keep=["snapshot_id"])


PREPARE_FEATURES_SQL = f"""
WITH slots AS (
    SELECT encoded_name,
           (row_number() OVER (ORDER BY list_position({list(BANK.features)}, feature), encoded_name) - 1)::INT AS slot
    FROM (SELECT feature, feature AS encoded_name FROM {_scaling_stats_sql(LABELLED_SQL)}
          UNION ALL SELECT feature, feature || '_' || category FROM {_vocabulary_sql(LABELLED_SQL)}))
SELECT snapshot_id, slot, encoded_name, feature_value
FROM (SELECT snapshot_id, feature AS encoded_name, z AS feature_value FROM {_PREPARED_NUMERIC_SQL}
      UNION ALL SELECT snapshot_id, feature || '_' || category, 1 FROM {_PREPARED_CATEGORICAL_SQL})
JOIN slots USING (encoded_name)"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign balanced class weights so churned and retained customers contribute equally to training."""
    return _select_with_key_and_label(
        labels.with_class_weight(bank_customers(spark, data_dir), BANK), "weight"
    )


CLASS_WEIGHTS_SQL = f"""
SELECT row_num, exited AS label,
       count(*) OVER () / (count(DISTINCT exited) OVER () * count(*) OVER (PARTITION BY exited)) AS weight
FROM {LABELLED_SQL}"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to a random 70/15/15 split with exact sizes, stratified by label."""
    return _select_with_key_and_label(
        with_split(bank_customers(spark, data_dir), BANK), "split_name"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five random folds of equal size, stratified by label."""
    return _select_with_key_and_label(
        with_folds(bank_customers(spark, data_dir), BANK), "fold"
    )


def fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's preprocessing statistics from the other folds to avoid data leakage during tuning."""
    folds_df = with_round_robin_folds(
        labels.select_model_input(bank_customers(spark, data_dir), BANK), BANK
    )
    return preparation.compute_fold_statistics(folds_df, BANK, DEFAULT_FOLDS)


FOLD_STATISTICS_SQL = f"""
WITH dealt AS (SELECT *, (row_number() OVER (ORDER BY exited, row_num) - 1) % 5 AS dealt_to FROM {LABELLED_SQL})
""" + " UNION ALL ".join(
    f"""
    SELECT {fold} AS fold, feature, (SELECT count(*) FROM dealt WHERE dealt_to <> {fold}) AS n_fit,
           fill AS fill_number, center, spread, commonest AS fill_category, width AS n_categories
    FROM (SELECT unnest({list(BANK.features)}) AS feature)
    LEFT JOIN {_scaling_stats_sql(f"(FROM dealt WHERE dealt_to <> {fold})")} USING (feature)
    LEFT JOIN {_modes_sql(f"(FROM dealt WHERE dealt_to <> {fold})")} USING (feature)"""
    for fold in range(5)
)
