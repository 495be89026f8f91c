"""Command-line interface: ``python -m stayward <job> --help``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayward.functions.expressions import DEFAULT_SEED
from stayward.jobs.campaign import run_campaign
from stayward.jobs.monitor import monitor_bundle
from stayward.jobs.profile import write_profile
from stayward.jobs.rescore import rescore_crm
from stayward.jobs.retrain import retrain
from stayward.jobs.score import score_files
from stayward.jobs.train import train_from_files
from stayward.models.bundle import load_scorer
from stayward.operators.economics import BASELINE
from stayward.roles import BANK
from stayward.session import build_session
from stayward.sources.files import require_path
from stayward.sources.tables import write_table


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, path))


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    run = train_from_files(
        spark, args.input, args.output, args.seed, tune=not args.untuned
    )
    print(
        f"Chose {run.scorer.name} with threshold {run.scorer.threshold:.3f}, saved in {run.bundle_dir}"
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_files(spark, args.model, args.input, args.output)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    write_profile(_read_table(spark, args.input), BANK, args.output)


def _run_campaign(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshots = _read_table(spark, args.input)
    model = load_scorer(spark, args.model).model
    run_campaign(
        snapshots,
        model,
        args.output,
        args.fraction,
        args.save_rate,
        args.customer_value,
        args.contact_cost,
    )


def _run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    rescore_crm(
        _read_table(spark, args.crm),
        _read_table(spark, args.input),
        load_scorer(spark, args.model).model,
        args.output,
    )


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    customers = monitor_bundle(
        _read_table(spark, args.input),
        args.candidate,
        load_scorer(spark, args.model),
        args.output,
    )
    write_table(customers, f"{args.output}/customers")


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    live_scorer = load_scorer(spark, args.model)
    retrain(
        _read_table(spark, args.input),
        _read_table(spark, args.exits),
        live_scorer,
        args.cutoff,
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayward", description="Customer-retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        handler: Callable,
        description: str,
        input_help: str,
        needs_model: bool = False,
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument("--input", required=True, help=input_help)
        job_parser.add_argument(
            "--output", required=True, help="folder for the results"
        )
        job_parser.add_argument(
            "--master",
            help="such as local[8], to tune for one machine; omit under spark-submit",
        )
        if needs_model:
            job_parser.add_argument(
                "--model",
                required=True,
                help="model bundle, or .parquet table of saved models",
            )
        return job_parser

    train_parser = add_job(
        "train",
        _run_train,
        "tune, select, test, explain and save a model",
        "labelled CSV file or folder",
    )
    train_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train_parser.add_argument(
        "--untuned",
        action="store_true",
        help="fit each candidate once, with its default settings",
    )
    add_job(
        "score",
        _run_score,
        "add churn scores to customer files",
        "CSV file or folder",
        needs_model=True,
    )
    add_job(
        "profile",
        _run_profile,
        "describe who leaves",
        "Parquet table of labelled customers",
    )
    campaign_parser = add_job(
        "campaign",
        _run_campaign,
        "list and value whom to contact",
        "Parquet snapshots",
        needs_model=True,
    )
    campaign_parser.add_argument(
        "--fraction", type=float, default=0.1, help="share of customers to contact"
    )
    for name in ("save_rate", "customer_value", "contact_cost"):
        campaign_parser.add_argument(
            f"--{name.replace('_', '-')}", type=float, default=getattr(BASELINE, name)
        )
    rescore_parser = add_job(
        "rescore",
        _run_rescore,
        "merge fresh scores into the CRM table",
        "Parquet snapshots",
        needs_model=True,
    )
    rescore_parser.add_argument(
        "--crm", required=True, help="Parquet table from which the first run starts"
    )
    monitor_parser = add_job(
        "monitor",
        _run_monitor,
        "compare a new model with the live one",
        "Parquet snapshots",
        needs_model=True,
    )
    monitor_parser.add_argument(
        "--candidate", required=True, help="bundle of the new model"
    )
    retrain_parser = add_job(
        "retrain",
        _run_retrain,
        "learn anew, and keep the model if better",
        "Parquet snapshots",
        needs_model=True,
    )
    retrain_parser.add_argument(
        "--exits", required=True, help="Parquet table of the customers who left"
    )
    retrain_parser.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="start of the test period",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    print(f"Results are in {args.output}")


if __name__ == "__main__":
    main()
