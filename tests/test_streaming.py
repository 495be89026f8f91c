"""Test that streaming results converge to the batch results, regardless of arrival order or restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stayward import BANK
from stayward.functions.bounded import create_local_df
from stayward.operators.metrics import to_scored_table
from stayward.plans import inputs, streams
from stayward.sources.event_log import MAX_SEGMENTS, EventLog
from stayward.streaming import outcomes, risk, runtime
from stayward.streaming.runtime import Sink, read_parquet_stream
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import assert_same_rows, run_sql

SCHEMAS = {
    "customer_snapshots": runtime.SNAPSHOT_SCHEMA,
    "customer_exits": runtime.EXIT_SCHEMA,
    "bank_customers": runtime.CUSTOMER_SCHEMA,
    "holdout_scores": runtime.HOLDOUT_SCHEMA,
}

STREAMS = {
    "scores": (
        lambda read_source, scorer, sink: risk.start_scoring_stream(
            read_source("customer_snapshots"), scorer, sink
        ),
        streams.SCORED_SNAPSHOTS_SQL,
    ),
    "latest": (
        lambda read_source, scorer, sink: risk.start_latest_risk_stream(
            read_source("customer_snapshots"), scorer, sink
        ),
        streams.LATEST_RISK_SQL,
    ),
    "monthly": (
        lambda read_source, scorer, sink: risk.start_monthly_risk_stream(
            read_source("customer_snapshots"), scorer, sink
        ),
        streams.MONTHLY_RISK_SQL,
    ),
    "warnings": (
        lambda read_source, scorer, sink: risk.start_exit_warnings_stream(
            read_source("customer_exits"),
            read_source("customer_snapshots"),
            scorer,
            sink,
        ),
        streams.EXIT_WARNINGS_SQL,
    ),
    "segments": (
        lambda read_source, _, sink: outcomes.start_segment_rates_stream(
            read_source("bank_customers"), BANK, sink
        ),
        streams.RUNNING_SEGMENT_RATES_SQL,
    ),
    "threshold": (
        lambda read_source, _, sink: outcomes.start_best_threshold_stream(
            to_scored_table(
                read_source("holdout_scores").filter("split_name = 'valid'"),
                "y_true",
                "y_prob",
            ),
            sink,
        ),
        streams.RUNNING_BEST_THRESHOLD_SQL,
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, data_dir):
    return write_tables(
        build_edge_case_tables(), tmp_path_factory.mktemp("awkward"), like=data_dir
    )


def write_input_batch(
    tables_dir: str, input_dir: Path, batch_index: int, n_batches: int
) -> None:
    """Write one of ``n_batches`` disjoint random subsets of each table to its streaming input directory."""
    for name in SCHEMAS:
        table = pq.read_table(f"{tables_dir}/{name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(pa.array(shuffled_indices[batch_index::n_batches])),
            input_dir / "upload",
        )
        (input_dir / "upload").rename(input_dir / name / f"{batch_index}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, tables, tmp_path, name
):
    (start_stream, sql), scorer, output_dir = (
        STREAMS[name],
        inputs.load_live_model(spark, tables),
        tmp_path / "output",
    )

    def read_source(table):
        return read_parquet_stream(
            spark, str(tmp_path / table), SCHEMAS[table], files_per_batch=1
        )

    write_input_batch(tables, tmp_path, 0, 3)
    assert (
        not start_stream(read_source, scorer, Sink(str(output_dir))).result().isEmpty()
    )
    write_input_batch(tables, tmp_path, 1, 3)
    start_stream(read_source, scorer, Sink(str(output_dir))).result()
    delete_last_commit(output_dir)
    write_input_batch(tables, tmp_path, 2, 3)
    actual_df = start_stream(read_source, scorer, Sink(str(output_dir))).result()
    expected = run_sql(sql, tables)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_monthly_risk_plan_has_no_python_udfs(spark, tables, tmp_path, capsys):
    snapshots = read_parquet_stream(
        spark, f"{tables}/customer_snapshots.parquet", runtime.SNAPSHOT_SCHEMA
    )
    stream = risk.start_monthly_risk_stream(
        snapshots, inputs.load_live_model(spark, tables), Sink(str(tmp_path))
    )
    stream.result()
    stream.query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_event_log_compacts_segments_and_prunes_partitions(spark, tmp_path):
    for batch_id in range(20):
        events = [("busy", batch_id), ("busy", -1), (f"quiet{batch_id}", 0)]
        batch_df = create_local_df(spark, events, "topic string, value int")
        log = EventLog.before(batch_id, spark, str(tmp_path), batch_df.schema).append(
            batch_df, col("topic"), batch_id
        )
    hot_df = log.read(["busy"])
    cold_df = log.read(["quiet3", "absent"])
    assert {row.value for row in hot_df.collect()} == set(range(-1, 20)) and len(
        hot_df.inputFiles()
    ) <= MAX_SEGMENTS
    assert cold_df.collect() == [("quiet3", 0)] and len(cold_df.inputFiles()) == 1
    assert len(log.superseded_paths()) == 20 - len(hot_df.inputFiles())


def test_late_exit_reads_only_affected_months_and_bucket(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_stream():
        exits = read_parquet_stream(
            spark, f"{tmp_path}/customer_exits", runtime.EXIT_SCHEMA
        )
        snapshots = read_parquet_stream(
            spark, f"{tmp_path}/customer_snapshots", runtime.SNAPSHOT_SCHEMA
        )
        scorer = inputs.load_live_model(spark, data_dir)
        return risk.start_exit_warnings_stream(
            exits, snapshots, scorer, Sink(str(tmp_path))
        ).result()

    write_input_batch(data_dir, tmp_path, 0, 1)
    n_before = run_stream().count()
    snapshot = (
        inputs.read_snapshots(spark, data_dir)
        .dropna(subset="customer_id")
        .filter("month(snapshot_at) = 5")
        .first()
    )
    late_exit = {
        "customer_id": [snapshot.customer_id],
        "exited_at": [snapshot.snapshot_at + timedelta(seconds=1)],
    }
    pq.write_table(
        pa.table({**late_exit, "sent_at": [datetime(2026, 1, 1)]}),
        tmp_path / "customer_exits/late.parquet",
    )
    partitions_read = set()
    original_read = EventLog.read
    monkeypatch.setattr(
        EventLog,
        "read",
        lambda log, cells: partitions_read.update(cells) or original_read(log, cells),
    )
    warnings = run_stream().collect()
    [new_warning] = [
        row for row in warnings if [row.exited_at] == late_exit["exited_at"]
    ]
    assert len(warnings) == n_before + 1 and new_warning.n_snapshots > 0
    months, buckets = map(
        set,
        zip(*(partition.rsplit("_", 1) for partition in partitions_read), strict=True),
    )
    assert len(buckets) == 1 and months <= {
        "exit_2025-05",
        *(f"snapshot_2025-0{month}" for month in range(1, 6)),
    }
    assert len(list((tmp_path / "events/0").glob("cell=*"))) > 100


def test_running_stream_picks_up_new_files(spark, tables, tmp_path):
    write_input_batch(tables, tmp_path, 0, 2)
    snapshots = read_parquet_stream(
        spark, f"{tmp_path}/customer_snapshots", runtime.SNAPSHOT_SCHEMA
    )
    stream = risk.start_latest_risk_stream(
        snapshots,
        inputs.load_live_model(spark, tables),
        Sink(f"{tmp_path}/out", "1 second"),
    )
    try:
        stream.query.processAllAvailable()
        write_input_batch(tables, tmp_path, 1, 2)
        stream.query.processAllAvailable()
        assert_same_rows(stream.read(), run_sql(streams.LATEST_RISK_SQL, tables))
    finally:
        stream.query.stop()
