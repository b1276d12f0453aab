"""Helpers for Spark session setup, the shared scratch directory and lineage truncation."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions.expressions import alias_columns
from gleanery.ownership import register_checkpoint, register_scratch_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARROW_BATCH_BYTES = 2 << 20

# Rows are about ten times larger in memory than in Parquet.
_INPUT_BYTES_PER_PARTITION = 32 << 20
# The maximum number of partitions that Spark's serialized shuffle can address.
_MAX_PARTITIONS = 1 << 24

# Defaults tuned for unattended runs; they do not affect job results.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On a local disk, Hadoop spawns a chmod process for every file and directory it creates.
_LOCAL_DEFAULTS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    is_local = sys.platform == "linux" and (master or "").startswith("local")
    defaults = _DEFAULTS | (_LOCAL_DEFAULTS if is_local else {})
    builder = SparkSession.builder.appName("gleanery").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count so each partition fits in memory, unless it is already configured.

    Adaptive query execution (AQE) coalesces any small partitions.
    """
    if spark.conf.get(PARTITIONS_SETTING, None) is None:
        num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        spark.conf.set(
            PARTITIONS_SETTING,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors (``spark.checkpoint.dir``) and ensure checkpoints use it.

    If none is configured, fall back to a directory in Spark's warehouse, unless that is node-local on a cluster.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/gleanery-scratch"
        )
        if urlsplit(shared_dir).scheme in ("", "file") and not sc.master.startswith(
            "local"
        ):
            raise JobError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    if urlsplit(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return register_checkpoint(rows.checkpoint())


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(**aggregates))),
        observation.get,
    )


def materialize_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but write to a temporary Parquet table, for use in loops.

    A checkpoint inherits its plan's size estimate, which would compound across iterations.
    """
    path = f"{get_shared_dir(rows.sparkSession)}/scratch-{uuid.uuid4().hex}"
    register_scratch_dir(path)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_to_parquet_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize_to_parquet`, but also return the row count computed in the same pass."""
    observation = Observation()
    return (
        materialize_to_parquet(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured. Both the JVM and Python buffer a full batch."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits so that expensive parsing uses all cores.

    An input with enough splits is returned unchanged to avoid shuffling large page bodies.
    """
    limit_python_batches(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent writes concurrently so each can use cores that the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer treats as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
