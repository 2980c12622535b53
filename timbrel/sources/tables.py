"""Batch and streaming readers that load input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.sources.schemas import SCHEMAS

BYTES_PER_BATCH = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream table ``name`` from files at ``path``, passing ``options`` to Spark's file source."""
    return spark.readStream.load(
        path, file_format, SCHEMAS[name], **with_batch_limit(options)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the same table as :func:`read_table`, as a streaming DataFrame."""
    # The file source rejects a single-file path but accepts a glob that matches one file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)


def with_batch_limit(options: dict[str, str]) -> dict[str, str]:
    """Add a default micro-batch size limit unless ``options`` already sets one.

    Splitting a backlog into batches limits the work lost when a query is interrupted.
    """
    if "maxFilesPerTrigger" in options:
        return options
    return {"maxBytesPerTrigger": str(BYTES_PER_BATCH)} | options
