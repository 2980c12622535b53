"""Incrementally refresh the cache of per-file MFCC matrices, decoding only where needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from timbrel.functions.signals import Decoder
from timbrel.operators.audio import extract_mfcc_matrices
from timbrel.operators.frames import is_valid_matrix
from timbrel.operators.joins import filter_by_keys
from timbrel.session import checkpoint
from timbrel.sources.corpus import FILE_KEY_COLUMNS
from timbrel.sources.versioned import VersionedTable

DECODE_ACTIONS = ["new", "changed", "retry"]


def plan_extraction(files: DataFrame, cache: DataFrame) -> DataFrame:
    """Assign each file an action (drop, new, changed, retry or reuse) without reading audio."""
    file_stats = struct("size_bytes", "modified_at")
    listed = files.select("file_name", file_stats.alias("listed"))
    cached = cache.select(
        "file_name", file_stats.alias("cached"), is_valid_matrix().alias("whole")
    )
    action = (
        when(col("listed").isNull(), "drop")
        .when(col("cached").isNull(), "new")
        .when(col("listed") != col("cached"), "changed")
        .when(~col("whole"), "retry")
        .otherwise("reuse")
    )
    bytes_to_read = when(
        action.isin(DECODE_ACTIONS), col("listed.size_bytes")
    ).otherwise(0)
    joined = listed.join(cached, "file_name", "full")
    return joined.select(
        "file_name", action.alias("action"), bytes_to_read.alias("bytes_to_read")
    )


def refresh_cache(
    files: DataFrame, cache: DataFrame, target: str, decoder: Decoder | None = None
) -> DataFrame:
    """Overwrite the ``mfcc_cache`` and ``failed_files`` tables, and return the new cache.

    Failures are not cached, so they are retried on the next run.
    """
    spark = files.sparkSession
    changes = checkpoint(plan_extraction(files, cache).filter(col("action") != "reuse"))
    files_to_decode = changes.filter(col("action").isin(DECODE_ACTIONS)).select(
        "file_name"
    )
    decoded = checkpoint(
        extract_mfcc_matrices(filter_by_keys(files, files_to_decode), decoder)
    )

    failed = decoded.filter(col("reason").isNotNull()).drop("mfcc")
    VersionedTable(spark, target, "failed_files").replace(failed)

    def to_cache_entries(df: DataFrame, from_cache: bool) -> DataFrame:
        return df.select(*FILE_KEY_COLUMNS, "mfcc", lit(from_cache).alias("from_cache"))

    reused = to_cache_entries(
        filter_by_keys(cache, changes.select("file_name"), keep=False), True
    )
    extracted = to_cache_entries(decoded.filter(col("reason").isNull()), False)
    return VersionedTable(spark, target, "mfcc_cache").replace(
        reused.unionByName(extracted)
    )
