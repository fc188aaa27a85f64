"""SparkSession configuration and helpers for checkpointing, repartitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tremorline.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Applied only by build_session: these are static configs, or would affect other code's output in a shared session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default encoding, this one has min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults applied to any session the jobs run in, unless already set.
SQL_SETTINGS = {
    # JSON objects with duplicate keys are still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods, so wide stages run much faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Both the JVM and each Python worker hold several off-heap copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "tremorline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, leaving master and resources to ``spark-submit``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return apply_sql_settings(
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def apply_sql_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``SQL_SETTINGS`` that are not already set and return the same session."""
    settings = dict(SQL_SETTINGS)
    if is_local(spark):
        # Streams keep one state store per shuffle partition, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Listing local directories sequentially is faster than launching a job with one task per directory.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
        # On a local disk, the default manager spawns several processes for every file rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tremorline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits, and return its path."""
    scratch_dir = Folder(
        spark, f"{get_shared_dir(spark)}/tremorline-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, *keys)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
