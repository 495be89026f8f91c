from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stayward import __main__ as command_line
from stayward.functions.running import with_running_values
from stayward.operators.metrics import to_scored_table, roc_auc
from stayward.operators.sampling import with_split
from stayward.session import get_shared_dir
from tests.support import TOY_ROLES, assert_same_rows, generate_toy_customers


def create_mock_session(master, conf):
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    spark = create_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session(master, {}))


def test_local_session_falls_back_to_temp_dir():
    assert "stayward-" in get_shared_dir(create_mock_session("local[4]", {}))


@pytest.mark.parametrize(
    ("options", "master"), [([], None), (["--master", "local[2]"], "local[2]")]
)
def test_cli_sets_master_only_when_specified(monkeypatch, options, master):
    monkeypatch.setattr(
        command_line, "SparkSession", Mock(getActiveSession=lambda: None)
    )
    monkeypatch.setattr(command_line, "build_session", Mock())
    monkeypatch.setattr(command_line, "score_files", Mock())
    command_line.main(
        [
            "score",
            "--model",
            "bundle",
            "--input",
            "exports",
            "--output",
            "scores",
            *options,
        ]
    )
    command_line.build_session.assert_called_once_with(master)


def fail_first_attempts(df):
    """Return the same rows, but make every third partition's first task attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 3 == 0
        ):
            raise RuntimeError("simulated loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_split(df, TOY_ROLES).select("id", "split_name"),
        lambda df: with_running_values(
            df.select("id", "y", "left"), ["y", "id"], sums=["left"], previous=["id"]
        ),
        lambda df: roc_auc(
            to_scored_table(df.withColumn("risk", F.abs("y") / 3), "left", "risk"),
            ["plan"],
        ),
    ],
    ids=["split", "running", "auc"],
)
def test_task_retries_do_not_change_results(spark, as_if_large, operator):
    df = generate_toy_customers(spark, 500)
    assert_same_rows(operator(fail_first_attempts(df)), operator(df).toArrow())
