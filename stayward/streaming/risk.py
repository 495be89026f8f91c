"""Streaming jobs that incrementally update churn scores from snapshots.

None of these streams sets a watermark: late data is always processed, so state is never evicted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    trunc,
    when,
    xxhash64,
)

from stayward.functions.bounded import prepare_lookup
from stayward.functions.expressions import days_interval, format_month
from stayward.models.base import PREDICTION, PROBABILITY, Scorer
from stayward.operators.monitoring import with_month
from stayward.operators.snapshots import (
    HORIZON_DAYS,
    compute_exit_warnings,
    get_latest_snapshots,
)
from stayward.session import checkpoint
from stayward.sources.event_log import EventLog, collect_partition_keys
from stayward.streaming.runtime import RunningStream, Sink

CUSTOMER_BUCKETS = 8


def start_scoring_stream(
    snapshots: DataFrame, scorer: Scorer, sink: Sink
) -> RunningStream:
    """Score each incoming row and append it to the sink with all its input columns."""
    return sink.append(scorer.score(snapshots))


def start_latest_risk_stream(
    snapshots: DataFrame, scorer: Scorer, sink: Sink
) -> RunningStream:
    """Maintain the scores of each customer's latest snapshot. Older and duplicate snapshots have no effect."""
    latest_df = get_latest_snapshots(scorer.score(snapshots), [PROBABILITY, PREDICTION])
    schema = "customer_id bigint, snapshot_id bigint, snapshot_at timestamp_ntz, churn_proba double, churn_pred int"
    return sink.upsert(latest_df, schema, ["customer_id"])


def start_monthly_risk_stream(
    snapshots: DataFrame, scorer: Scorer, sink: Sink
) -> RunningStream:
    """Maintain aggregates per month and branch ('' if null), deduplicating on ``snapshot_id``."""
    keys = ["snapshot_month", "branch_code"]
    scored_df = with_month(scorer.score(snapshots)).select(
        "snapshot_id", *keys, PROBABILITY, PREDICTION
    )
    totals_df = (
        scored_df.fillna("", ["branch_code"])
        .dropDuplicates(["snapshot_id"])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.sum(PREDICTION).alias("n_flagged"),
            avg(PROBABILITY).alias("mean_proba"),
        )
    )
    schema = "snapshot_month string, branch_code string, n bigint, n_flagged bigint, mean_proba double"
    return sink.upsert(totals_df, schema, keys)


def _build_partition_key(event_type: Column, time_col: str, n_buckets: int) -> Column:
    """Build the event log's partition key from the event type, month and customer hash bucket."""
    return concat_ws(
        "_",
        event_type,
        format_month(time_col),
        pmod(xxhash64("customer_id"), lit(n_buckets)),
    )


def _read_events_in_range(
    log: EventLog, event_type: str, ranges_df: DataFrame, n_buckets: int
) -> DataFrame:
    """Read each customer's ``event_type`` events for the months from ``since`` to ``until``, with partition pruning."""
    months = sequence(
        trunc("since", "month"), trunc("until", "month"), expr("INTERVAL 1 MONTH")
    )
    lookup_df = prepare_lookup(
        ranges_df.select("customer_id", explode(months).alias("month")).distinct()
    )
    events = log.read(
        collect_partition_keys(
            lookup_df, _build_partition_key(lit(event_type), "month", n_buckets)
        )
    )
    return events.withColumn("month", trunc("at", "month")).join(
        lookup_df, ["customer_id", "month"], "semi"
    )


def start_exit_warnings_stream(
    exits: DataFrame,
    snapshots: DataFrame,
    scorer: Scorer,
    sink: Sink,
    n_buckets: int = CUSTOMER_BUCKETS,
) -> RunningStream:
    """Maintain ``operators.snapshots.compute_exit_warnings`` incrementally, whichever stream's rows arrive first.

    A stream-stream join would hold a high-volume customer's rows under one state key and emit every matching pair.
    Instead, each micro-batch is logged under ``events``, and only the exits it can affect are recomputed, reading
    just the relevant months and customer buckets. ``n_buckets`` must not change when the stream resumes.
    """
    scored = scorer.score(snapshots).select(
        "customer_id", col("snapshot_at").alias("at"), "snapshot_id", PREDICTION
    )
    exit_events = exits.select(
        "customer_id", col("exited_at").alias("at"), lit("exit").alias("kind")
    )
    combined = scored.withColumn("kind", lit("snapshot")).unionByName(
        exit_events, allowMissingColumns=True
    )
    events = combined.dropna(subset=["customer_id", "at"])
    event_ts = col("at")
    horizon = days_interval(HORIZON_DAYS)

    def recompute_warnings(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_events = checkpoint(batch_df)
        log = EventLog.before(
            batch_id, exits.sparkSession, f"{sink.output_dir}/events", events.schema
        )
        log = log.append(
            new_events, _build_partition_key(col("kind"), "at", n_buckets), batch_id
        )
        range_end = when(col("kind") == "exit", event_ts).otherwise(event_ts + horizon)
        lookahead = new_events.select(
            "customer_id", event_ts.alias("since"), range_end.alias("until")
        )
        affected_exits = checkpoint(
            _read_events_in_range(log, "exit", lookahead, n_buckets)
        )
        lookback = affected_exits.select(
            "customer_id", (event_ts - horizon).alias("since"), event_ts.alias("until")
        )
        history = _read_events_in_range(
            log, "snapshot", lookback, n_buckets
        ).withColumnRenamed("at", "snapshot_at")
        return compute_exit_warnings(
            affected_exits.withColumnRenamed("at", "exited_at"), history
        )

    schema = (
        "customer_id bigint, exited_at timestamp_ntz, n_snapshots bigint, n_flagged bigint, "
        "first_flagged_at timestamp_ntz"
    )
    return sink.upsert(
        events, schema, ["customer_id", "exited_at"], recompute_warnings, mode="append"
    )
