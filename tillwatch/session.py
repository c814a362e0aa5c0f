"""Spark session setup, checkpointing to shared storage, and concurrent execution of independent steps."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.files import FileSystemClient

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    # AQE chooses broadcast joins from runtime sizes and handles skewed keys that are not salted.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join, which avoids a sort, when the build side is at most this size per partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A daily run repeats about forty similar queries, so cache generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# This many distinct rows need a hash table of about 50 MB per task.
GROUPS_PER_TASK = 250_000
_MAX_TASKS = 100_000

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(max_rows: int) -> int:
    """Estimate the number of partitions needed to aggregate ``max_rows`` rows with bounded memory per task."""
    return min(max(math.ceil(max_rows / GROUPS_PER_TASK), 1), _MAX_TASKS)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique checkpoint path that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the optimiser the actual size of the
    result, so it is broadcast only when small. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "step")
    rows.write.parquet(path)
    FileSystemClient(spark).discard_at_exit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result immediately. Intended for long-running processes."""
    FileSystemClient(materialized_df.sparkSession).discard(
        _MATERIALIZED_PATHS.pop(materialized_df)
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return (
        run_in_parallel(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
        if dfs
        else []
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of load metadata without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return spark.range(0).selectExpr(*null_exprs).where("false")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is true, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that slow steps do not block fast ones.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
