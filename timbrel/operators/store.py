"""Feature store maintenance: deduplication, upserts, tag updates and data quality checks."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    get,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from timbrel.functions.vectors import is_vector
from timbrel.operators.documents import get_latest_tags
from timbrel.operators.model_input import with_vectors
from timbrel.operators.ordering import top_n_per_key, number_rows
from timbrel.sources.exports import extract_oid_timestamp
from timbrel.sources.schemas import FEATURE_COLUMNS, TAG_FIELDS, VECTOR_DIM

_MICROS_PER_DAY = 86_400_000_000
_ID_BLOCK_BITS = 52


def get_latest_per_file(documents: DataFrame) -> DataFrame:
    """Return each file's most recently inserted document, with its document count in ``copies``."""
    other_columns = [
        column for column in documents.columns if column not in ("file_name", "copies")
    ]
    latest = max_by(struct(*other_columns), struct("inserted_at", "track_id"))
    return (
        documents.groupBy("file_name")
        .agg(latest.alias("latest"), count("*").alias("copies"))
        .select("file_name", "latest.*", "copies")
    )


def find_outdated_tracks(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``id`` of each track whose document is missing or not the latest for its file."""
    latest = get_latest_per_file(
        documents.select("file_name", "inserted_at", "track_id")
    )
    return tracks.select("id").join(
        latest.select(col("track_id").alias("id")), "id", "anti"
    )


def upsert_documents(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert each file's latest export into ``stored``, returning one document per file.

    Existing files keep their ``track_id``; new files get an id not used in ``stored``.
    ``action`` and ``stored_id`` record the outcome. Exported documents are timestamped from their
    object id rather than the current time, so the upsert is idempotent.
    """
    content_columns = ["file_name", *FEATURE_COLUMNS, "metadata"]
    inserted_at = coalesce(
        extract_oid_timestamp("oid"), timestamp_seconds(lit(0))
    ).alias("inserted_at")
    latest_exports = top_n_per_key(
        exported, ["file_name"], [desc("oid"), desc("line_id")]
    )

    exported_files, stored_files = (
        df.select("file_name").distinct() for df in (exported, stored)
    )
    new_files = number_rows(
        exported_files.join(stored_files, "file_name", "anti"), "place", ["file_name"]
    )
    first_id = _find_free_id_range(stored, new_files.count())
    new_ids = new_files.select("file_name", (col("place") + first_id).alias("new_id"))

    null_oid = lit(None).cast("string")
    stored_oid = col("oid") if "oid" in stored.columns else null_oid.alias("oid")
    before = get_latest_per_file(stored).select(
        "file_name",
        col("track_id").alias("stored_id"),
        struct(*content_columns, "inserted_at", stored_oid).alias("before"),
    )
    after = latest_exports.select(
        "file_name", struct(*content_columns, inserted_at, "oid").alias("after")
    )
    action = (
        when(col("after").isNull(), "kept")
        .when(col("before").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        before.join(after.join(new_ids, "file_name", "left"), "file_name", "full")
        .withColumn("document", coalesce("after", "before"))
        .select(
            coalesce("stored_id", "new_id").alias("track_id"),
            "document.*",
            action.alias("action"),
            "stored_id",
        )
    )


def retag_documents(documents: DataFrame, tag_reads: DataFrame) -> DataFrame:
    """Update each document with its track's latest tags; ``action`` records any change."""
    latest_tags = get_latest_tags(tag_reads).withColumnRenamed("metadata", "fresh")
    field_matches = (
        col(f"fresh.{f}").eqNullSafe(col(f"metadata.{f}")) for f in TAG_FIELDS
    )
    action = (
        when(col("fresh").isNull(), "not_read")
        .when(reduce(Column.__and__, field_matches), "unchanged")
        .otherwise("updated")
    )
    metadata = when(col("action") == "updated", col("fresh")).otherwise(col("metadata"))
    joined = documents.join(latest_tags, "track_id", "left")
    return (
        joined.withColumn("action", action)
        .withColumn("metadata", metadata)
        .drop("fresh")
    )


def build_width_report(documents: DataFrame) -> DataFrame:
    """Count total, usable, untagged and rerun documents by UTC insertion date and score width."""
    micros = unix_micros("inserted_at")
    day = ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    width = coalesce(array_size(get("mfcc", 0)), lit(0))
    group_keys = (
        "file_name",
        date_from_unix_date(day).alias("insert_date"),
        width.alias("k"),
    )
    groups = with_vectors(documents).groupBy(*group_keys)
    per_file = groups.agg(
        count("*").alias("n_docs"),
        count_if("usable").alias("n_usable"),
        count_if(col("metadata").isNull()).alias("n_untagged"),
        F.min(struct("inserted_at", "track_id")).alias("earliest"),
    )
    # After aggregation, each file has one row per day and width, regardless of duplicates.
    is_first_group = (
        row_number().over(Window.partitionBy("file_name").orderBy("earliest")) == 1
    )
    count_columns = ("n_docs", "n_usable", "n_untagged", "n_reruns")
    return (
        per_file.withColumn("n_reruns", col("n_docs") - is_first_group.cast("int"))
        .groupBy("insert_date", "k")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )


def reconcile_embeddings(documents: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the ``status`` of each track id: orphan, bad_document, missing, broken or ok."""
    stored = with_vectors(documents).select("track_id", "file_name", "usable")
    embedded = embeddings.select(
        "track_id", is_vector("embedding", VECTOR_DIM).alias("intact")
    )
    status = (
        when(col("usable").isNull(), "orphan")
        .when(~col("usable"), "bad_document")
        .when(col("intact").isNull(), "missing")
        .when(~col("intact"), "broken")
        .otherwise("ok")
    )
    joined = stored.join(embedded, "track_id", "full")
    return joined.select("track_id", status.alias("status"), "file_name")


def _find_free_id_range(documents: DataFrame, size: int) -> int:
    """Return the first of ``size`` consecutive unused ids, above the max unless that overflows."""
    # The collect is bounded: at most 4,096 blocks cover all 64-bit ids.
    blocks = documents.groupBy(shiftright("track_id", _ID_BLOCK_BITS))
    used_ranges = blocks.agg(
        F.min("track_id").alias("low"), F.max("track_id").alias("high")
    ).collect()
    upper_bound = 2**63
    for block in sorted(used_ranges, reverse=True):
        if upper_bound - block.high > max(size, 1):
            return block.high + 1
        upper_bound = block.low
    return upper_bound - size if used_ranges else 0
