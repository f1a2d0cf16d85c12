"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A backtest generates more classes than the default codegen cache holds, and streaming jobs rerun it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A Python worker holds several copies of each Arrow batch outside the JVM heap.
    ARROW_BATCH_LIMIT: str(ARROW_BATCH_BYTES),
}

# Checkpoint and scratch paths created so far in the innermost ``passing_results`` block.
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "passing", default=None
)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Master and sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("marketframe")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    A local session without the setting gets a temporary directory that is removed on exit. A cluster
    has no safe default, so the setting is required there.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketframe-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def write_scratch(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, giving the planner an accurate size.

    Use this instead of ``materialize`` in loops: a checkpoint inherits its plan's size estimate,
    which compounds across iterations.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files written by ``materialize`` and ``write_scratch`` within the block.

    Their DataFrames cannot be read afterwards. Cleanup covers actions submitted via ``run_concurrently``,
    but not other threads. Without it, Spark removes checkpoints only after garbage collection and never
    removes scratch tables, so a long-running job would fill the shared directory.
    """
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
