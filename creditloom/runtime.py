"""Spark session setup, shared scratch storage and common execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# These settings do not affect job results, so the library also works with any other session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE prefer a shuffled hash join over a sort-merge join when every partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving resource sizing to ``spark-submit`` or ``settings``."""
    conf = SESSION_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("creditloom").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from ``spark.checkpoint.dir``.

    If none is configured, fall back to a temporary directory in local mode. On a cluster, raise an
    error instead, because nodes do not share their temporary directories.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="creditloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block; lost partitions are recomputed.

    The cache is materialized up front so that concurrent jobs do not each compute it.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def choose_partition_count(
    spark: SparkSession, total_size: int, smallest: int, largest: int
) -> int:
    """Return a partition count for ``total_size``: one per core, within partition size limits."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / largest),
        min(math.ceil(total_size / smallest), num_cores),
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    Large inputs have more splits than the cluster has cores and are never shuffled here. Splits of
    a smaller Parquet file may contain no row group, so only its non-empty partitions are counted.
    ``key`` must be unique or nearly unique.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= num_cores:
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df if num_partitions > num_cores / 2 else df.repartition(num_cores, key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple[Any, ...]], schema: StructType
) -> DataFrame:
    """Create a DataFrame of fitted values or labels, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
