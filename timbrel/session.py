"""SparkSession setup and helpers for materializing intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small plans repeatedly; these two settings cut planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the library defaults."""
    builder = SparkSession.builder.appName("timbrel")
    return builder.config(map=SESSION_DEFAULTS | (overrides or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required on a cluster. In local mode, the fallback is a temporary directory
    that is deleted on interpreter exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="timbrel-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def collect_within_limit(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if the row count exceeds ``limit``.

    The input must not contain timestamps.
    """
    # take() scans only the first few partitions of a large table; toArrow() would start on all.
    head = rows.take(limit + 1)
    if len(head) > limit:
        return None
    return pa.Table.from_struct_array(
        pa.array(head, pa.struct(arrow_schema(rows.schema)))
    )


def materialize(rows: DataFrame, limit: int = 10_000) -> DataFrame:
    """Materialize a typically small result to avoid recomputation and inflated size estimates.

    Results of up to ``limit`` rows become a local relation, whose exact size lets Spark
    broadcast it. Larger results are checkpointed.
    """
    collected = collect_within_limit(rows, limit)
    if collected is None:
        return checkpoint(rows)
    return rows.sparkSession.createDataFrame(collected, rows.schema)


def compute_fingerprint(rows: DataFrame, *columns: str | Column) -> tuple[int, int]:
    """Return the row count and sum of row hashes. Both are order-independent and additive."""
    row_hash = xxhash64(*columns).cast("decimal(28, 0)")
    count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return count, int(hash_sum or 0)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(schema)), schema
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if ``rows`` has fewer partitions than that."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
