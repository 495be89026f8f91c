"""Model retraining on snapshots and subsequent customer exits, to handle concept drift."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stayward.functions.expressions import DEFAULT_SEED, days_interval
from stayward.models.base import PROBABILITY, Scorer, TrainingSet
from stayward.models.bundle import save_bundle
from stayward.models.search import BOOSTED, Family
from stayward.operators.metrics import to_scored_table, roc_auc
from stayward.operators.monitoring import outcome_cases
from stayward.operators.snapshots import HORIZON_DAYS
from stayward.roles import BANK, ColumnRoles
from stayward.session import checkpoint, run_in_parallel, spread
from stayward.sources.files import write_json

DECISION_FILE = "decision.json"


def retrain(
    snapshots: DataFrame,
    exits: DataFrame,
    live_scorer: Scorer,
    cutoff: datetime,
    output_dir: str,
    roles: ColumnRoles = BANK,
    family: Family = BOOSTED,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a new model and promote it if it beats the live model's ROC-AUC on examples at or after ``cutoff``.

    Training uses only examples whose label was known before the cutoff; those between train and test form the 'gap'
    split. The decision is written to ``decision.json``, and a promoted model is saved to the ``models`` bundle with
    the default threshold. Returns every example with its split, label, both probabilities and the decision.
    """
    spark = snapshots.sparkSession
    snapshot_at = col("snapshot_at")
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    split = (
        when(snapshot_at + days_interval(HORIZON_DAYS) < cutoff_ts, "train")
        .when(snapshot_at >= cutoff_ts, "test")
        .otherwise("gap")
    )
    labelled_df = checkpoint(
        outcome_cases(snapshots, exits, roles.features).withColumn("split_name", split)
    )
    train_df = labelled_df.filter(col("split_name") == "train").withColumnRenamed(
        "label", roles.label
    )
    model = family.fit(
        TrainingSet.of(train_df, replace(roles, key=("snapshot_id",))),
        family.defaults,
        seed,
    )

    predictions_df = model.transform(
        live_scorer.model.transform(spread(labelled_df)).withColumnRenamed(
            PROBABILITY, "live_proba"
        )
    )
    new_proba = col(PROBABILITY).alias("new_proba")
    scored_df = checkpoint(
        predictions_df.select(
            "snapshot_id", "customer_id", "split_name", "label", "live_proba", new_proba
        )
    )
    test_df = scored_df.filter(col("split_name") == "test")
    live_auc, new_auc = run_in_parallel(
        spark,
        lambda score_col: roc_auc(to_scored_table(test_df, "label", score_col))
        .first()
        .roc_auc,
        ["live_proba", "new_proba"],
    )
    promoted = new_auc is not None and new_auc > live_auc
    if promoted:
        save_bundle(spark, Scorer(family.name, model), roles, f"{output_dir}/models")
    auc_metrics = {"live_auc": live_auc, "new_auc": new_auc}
    decision = {
        "cutoff": cutoff.isoformat(),
        "live_model": live_scorer.name,
        **auc_metrics,
        "promoted": promoted,
    }
    write_json(spark, f"{output_dir}/{DECISION_FILE}", decision)
    return scored_df.select(
        "*",
        *[lit(auc).cast("double").alias(name) for name, auc in auc_metrics.items()],
        lit(promoted).alias("promoted"),
    )
