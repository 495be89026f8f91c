"""File sources and exactly-once sinks for the streaming jobs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayward.sources.files import is_file, require_path
from stayward.sources.keyed_table import KeyedTable

_FEATURE_SCHEMA = (
    "credit_score int, geography string, gender string, age int, tenure int, balance double, "
    "num_of_products int, has_cr_card int, is_active_member int, estimated_salary double"
)
CUSTOMER_SCHEMA = (
    f"row_num bigint, customer_id bigint, surname string, {_FEATURE_SCHEMA}, exited int"
)
SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, customer_id bigint, snapshot_at timestamp_ntz, sent_at timestamp_ntz, "
    f"branch_code string, surname string, {_FEATURE_SCHEMA}, crm_note string"
)
EXIT_SCHEMA = "customer_id bigint, exited_at timestamp_ntz, sent_at timestamp_ntz"
HOLDOUT_SCHEMA = (
    "score_id bigint, model_name string, split_name string, customer_id bigint, geography string, "
    "gender string, y_true int, y_prob double"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a streaming DataFrame."""
    if is_file(spark, require_path(spark, path)):
        # The file source accepts directories and globs but not a plain file path, so convert the path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """A stream's output (``table``) and checkpoint (``progress``) locations. Reusing the directory resumes the stream.

    Without a trigger ``interval``, such as '1 minute', the stream processes the available files and stops.
    """

    output_dir: str
    interval: str | None = None

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.output_dir}/progress"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def append(self, stream_df: DataFrame) -> RunningStream:
        """Append each row to the output table exactly once."""
        path = f"{self.output_dir}/table"
        query = self._writer(stream_df).format("parquet").start(path)
        return RunningStream(
            query,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        )

    def upsert(
        self,
        stream_df: DataFrame,
        schema: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
        mode: str = "update",
    ) -> RunningStream:
        """Upsert the result of ``transform(batch_df, batch_id)`` for each micro-batch. Replays are idempotent."""
        table = KeyedTable(
            stream_df.sparkSession, f"{self.output_dir}/table", schema, keys
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == table.last_version():
                # This batch is already committed, but it must still be evaluated for the streaming state to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df, batch_id), batch_id)

        return RunningStream(
            self._writer(stream_df).outputMode(mode).foreachBatch(write_batch).start(),
            table.read,
        )
