"""Spark session setup and helpers for checkpointing, partitioning and concurrent jobs."""

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8
FEWEST_TASK_ROWS = 4_000
MOST_TASK_ROWS = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse memory from temporary NumPy arrays to avoid repeated page faults.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
    # Use RocksDB because per-customer and per-record streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These reduce the latency of short stages in local mode. On a cluster, container paths can be too long for Unix
# sockets, and large broadcasts transfer more efficiently in large blocks.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.broadcast.blockSize": "256k",
    "spark.broadcast.compress": "false",
    "spark.broadcast.checksum": "false",
    # Tuning discards hundreds of broadcasts per second. Each removal scans all stored blocks, so clean up promptly.
    "spark.cleaner.referenceTracking.blocking": "false",
    "spark.cleaner.periodicGC.interval": "20s",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    defaults = (
        SESSION_DEFAULTS | LOCAL_DEFAULTS
        if master and _is_local(master)
        else SESSION_DEFAULTS
    )
    builder = SparkSession.builder.appName("stayward").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local(spark.sparkContext.master)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="stayward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class _PickleByValue:
    """Serialise with cloudpickle. Spark pickles broadcasts by reference, which requires this package on executors."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions of a scan or a checkpoint."""
    return df.rdd.getNumPartitions()


def spread(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions, e.g. for a single compressed file.

    With ``order_by``, the repartitioning is by range and each resulting partition is sorted.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * get_num_partitions(df) > n_cores:
        return df
    if order_by:
        return df.repartitionByRange(n_cores, *order_by).sortWithinPartitions(*order_by)
    return df.repartition(n_cores)


def compute_num_tasks(
    spark: SparkSession, n_rows: int, min_rows_per_task: int = FEWEST_TASK_ROWS
) -> int:
    """Return a task count for expensive per-row work, where sizing partitions by bytes would leave cores idle."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(n_rows / MOST_TASK_ROWS))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, as a balanced tree to keep the query plan shallow."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def run_in_parallel[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
