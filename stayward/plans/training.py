"""Model training, hyperparameter tuning and explainability on the labelled customers."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayward.functions.bounded import create_local_df
from stayward.functions.expressions import DEFAULT_SEED
from stayward.jobs.monitor import monitor_bundle
from stayward.jobs.retrain import retrain
from stayward.jobs.score import score_table
from stayward.jobs.train import train, train_from_files
from stayward.models import boosting, forest, logistic, mllib
from stayward.models.base import CrossValidation, Model, TrainingSet
from stayward.models.bundle import THRESHOLD_FILE, current_version
from stayward.models.search import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    Family,
    mllib_family,
    random_search,
)
from stayward.operators import explain
from stayward.operators.metrics import SUMMARY_METRICS
from stayward.operators.sampling import with_holdout, with_split
from stayward.plans.inputs import bank_customers, load_live_model, read_snapshots
from stayward.roles import BANK
from stayward.session import new_run_path, spread
from stayward.sources.files import read_json
from stayward.sources.tables import read_table, table_path

RETRAINING_CUTOFF = datetime(2025, 10, 1)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline logistic regression and return its coefficients and objective value."""
    training_set = TrainingSet.of(bank_customers(spark, data_dir), BANK)
    model = logistic.fit(training_set)
    terms_df = create_local_df(
        spark,
        [*model.coefficients(), ("intercept", model.intercept)],
        "term string, coef double",
    )
    return terms_df.withColumn(
        "objective", lit(logistic.objective(training_set, model))
    )


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn odds ratios of the logistic model's 15 strongest terms."""
    return explain.odds_ratios(
        spark, logistic.fit(TrainingSet.of(bank_customers(spark, data_dir), BANK))
    )


def fit_and_apply_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model and its preprocessing on the customers, then score the raw snapshots."""
    model = logistic.fit(TrainingSet.of(bank_customers(spark, data_dir), BANK))
    return (
        model.transform(read_snapshots(spark, data_dir))
        .select("snapshot_id", "churn_proba")
        .distinct()
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, fit_fn: Callable[[TrainingSet], Model]
) -> DataFrame:
    customers_df = with_holdout(bank_customers(spark, data_dir), BANK, fraction=0.3)
    model = fit_fn(TrainingSet.of(customers_df.filter(~col("held_out")), BANK))
    scored_df = model.transform(spread(customers_df))
    return scored_df.select(
        "row_num", col(BANK.label).alias("label"), "held_out", "churn_proba"
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an untuned random forest on 70% of the labelled customers and score all of them."""
    return _fit_and_score(spark, data_dir, forest.fit)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit untuned boosted trees on 70% of the labelled customers and score all of them."""
    return _fit_and_score(spark, data_dir, boosting.fit)


def fit_mllib_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``fit_boosted``, with the same preprocessing but a custom MLlib classifier (here a 20-tree GBT)."""
    return _fit_and_score(
        spark, data_dir, lambda training_set: mllib.fit(training_set, GBTClassifier())
    )


def _run_random_search(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    return random_search(
        CrossValidation.of(bank_customers(spark, data_dir), BANK), family
    ).to_table(spark)


def search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validated ROC-AUC for 12 regularisation settings of the logistic model."""
    return _run_random_search(spark, data_dir, LOGISTIC)


def search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validated ROC-AUC for 12 sampled hyperparameter sets of the random forest."""
    return _run_random_search(spark, data_dir, FOREST)


def search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-fold cross-validated ROC-AUC for 12 sampled hyperparameter sets of the boosted trees."""
    return _run_random_search(spark, data_dir, BOOSTED)


def search_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search with a custom classifier and search space, here a single interpretable decision tree."""
    search_space = {
        "maxDepth": (4, 5, 6, 8),
        "minInstancesPerNode": (20, 50),
        "impurity": ("gini", "entropy"),
    }
    return _run_random_search(
        spark,
        data_dir,
        mllib_family(
            "decision_tree", DecisionTreeClassifier(), search_space, balanced=True
        ),
    )


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve of boosting with early stopping on a 10% validation split."""
    curve = boosting.fit_until_no_gain(bank_customers(spark, data_dir), BANK)
    losses_by_round = enumerate(
        zip(curve.train_losses, curve.valid_losses, strict=True)
    )
    return create_local_df(
        spark,
        [
            (n_trees, curve.n_fit, curve.n_valid, *losses)
            for n_trees, losses in losses_by_round
        ],
        "round_no int, n_fit bigint, n_valid bigint, train_loss double, valid_loss double",
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold boosted-tree score for every labelled customer."""
    cv = CrossValidation.of(bank_customers(spark, data_dir), BANK)
    scored_df = BOOSTED.score_folds(cv.folds, [BOOSTED.defaults], DEFAULT_SEED)
    return scored_df.select(
        "row_num", col(BANK.label).alias("label"), "fold", "churn_proba"
    )


def fitted_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and compute their permutation feature importance on the validation split."""
    customers_df = with_split(bank_customers(spark, data_dir), BANK)
    model = boosting.fit(
        TrainingSet.of(customers_df.filter(col("split_name") == "train"), BANK)
    )
    validation_df = customers_df.filter(col("split_name") == "valid")
    importance_df = explain.permutation_importance(validation_df, BANK, model)
    return importance_df.select(
        "feature",
        lit(validation_df.count()).cast("long").alias("n_valid"),
        *importance_df.columns[1:],
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the training files. Return one row per candidate, with test metrics for the best."""
    report = train_from_files(
        spark, table_path(data_dir, "training_csv"), new_run_path(spark, "train")
    ).report
    test_metrics = report["test_metrics"]
    metric_names = ("threshold", *SUMMARY_METRICS)
    rows = []
    for name, candidate in report["model_comparison"].items():
        is_best = name == report["best_model_name"]
        split_sizes = candidate["n_train"], candidate["n_valid"], test_metrics["n_test"]
        tuning_results = (
            json.dumps(candidate["best_params"]),
            candidate["cv_best_roc_auc"],
            candidate["valid_roc_auc"],
        )
        rows.append(
            (
                name,
                *split_sizes,
                *tuning_results,
                is_best,
                *[test_metrics[metric] if is_best else None for metric in metric_names],
            )
        )
    schema = (
        "model_name string, n_train bigint, n_valid bigint, n_test bigint, best_params string, cv_auc double, "
        f"valid_auc double, selected boolean, {', '.join(f'{metric} double' for metric in metric_names)}"
    )
    return create_local_df(spark, rows, schema)


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without tuning and save the best model, then score the snapshots using only the saved bundle."""
    output_dir = new_run_path(spark, "train-then-score")
    bundle_dir = train(
        bank_customers(spark, data_dir), BANK, output_dir, tune=False
    ).bundle_dir
    scored_df = score_table(
        spread(read_snapshots(spark, data_dir)), bundle_dir, output_dir
    )
    threshold_record = read_json(
        spark, f"{current_version(spark, bundle_dir)}/{THRESHOLD_FILE}"
    )
    model_cols = [
        lit(threshold_record["model"]).alias("model_name"),
        lit(threshold_record["threshold"]).alias("threshold"),
    ]
    return scored_df.select(
        "snapshot_id", "customer_id", *model_cols, "churn_proba", "churn_pred"
    ).distinct()


def winner_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best model, then report imputed or ignored inputs and changed predictions per customer."""
    output_dir = new_run_path(spark, "monitor")
    bundle_dir = train(
        bank_customers(spark, data_dir), BANK, output_dir, tune=False
    ).bundle_dir
    return monitor_bundle(
        read_snapshots(spark, data_dir),
        bundle_dir,
        load_live_model(spark, data_dir),
        output_dir,
    )


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on snapshots before October 2025 and compare them with the live model on later ones."""
    exits_df = read_table(spark, data_dir, "customer_exits")
    live_scorer = load_live_model(spark, data_dir)
    return retrain(
        read_snapshots(spark, data_dir),
        exits_df,
        live_scorer,
        RETRAINING_CUTOFF,
        new_run_path(spark, "retrain"),
    )
