"""Jobs that load, merge, repair and publish the feature store.

Each commits a new version of its tables, so an interrupted job leaves the previous one readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from timbrel.operators.catalog import (
    MEDIA_PREFIX,
    paginate_by_artist,
    list_catalog,
    build_player_entries,
)
from timbrel.operators.model_input import with_validation_errors
from timbrel.operators.store import (
    get_latest_per_file,
    upsert_documents,
    retag_documents,
)
from timbrel.session import checkpoint, ensure_min_partitions
from timbrel.sources.exports import parse_export
from timbrel.sources.schemas import SCHEMAS
from timbrel.sources.versioned import VersionedTable


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """Read the current documents from the store at ``target``, using the declared schema."""
    return VersionedTable(spark, target, "documents").read(SCHEMAS["feature_docs"])


def load_documents(
    spark: SparkSession, source_format: str, **options: str
) -> DataFrame:
    """Load documents from any Spark source, such as a database connector, with the declared schema."""
    return spark.read.load(
        format=source_format, schema=SCHEMAS["feature_docs"], **options
    )


def export_documents(documents: DataFrame, sink_format: str, **options: str) -> None:
    """Append documents to any Spark sink, such as a database connector."""
    documents.to(StructType.fromDDL(SCHEMAS["feature_docs"])).write.save(
        format=sink_format, mode="append", **options
    )


def snapshot_store(
    documents: DataFrame, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``documents`` deduplicated to the latest record per file, and read them back."""
    table = VersionedTable(documents.sparkSession, target, "documents", file_format)
    table.replace(get_latest_per_file(documents))
    return table.read(f"{SCHEMAS['feature_docs']}, copies bigint")


def import_export(lines: DataFrame, target: str) -> DataFrame:
    """Write an export's valid lines to ``imported`` and the rest to ``quarantined_lines``."""
    spark = lines.sparkSession
    is_invalid = col("reason").isNotNull()
    text_if_invalid = when(is_invalid, col("doc_json"))
    parsed = checkpoint(
        parse_export(ensure_min_partitions(lines)).withColumn(
            "doc_json", text_if_invalid
        )
    )
    quarantined = parsed.filter(is_invalid).select("line_id", "doc_json", "reason")
    VersionedTable(spark, target, "quarantined_lines").replace(quarantined)
    imported = parsed.filter(~is_invalid).drop("doc_json", "reason")
    return VersionedTable(spark, target, "imported").replace(imported)


def merge_export(documents: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Upsert an export into ``documents`` and write the result. The input may come from ``target``."""
    merged = upsert_documents(documents, import_export(lines, target))
    return VersionedTable(documents.sparkSession, target, "documents").replace(merged)


def retag_store(documents: DataFrame, tag_reads: DataFrame, target: str) -> DataFrame:
    """Write ``documents`` updated from their latest tag reads; ids and features are unchanged."""
    table = VersionedTable(documents.sparkSession, target, "documents")
    return table.replace(retag_documents(documents, tag_reads))


def quarantine_documents(documents: DataFrame, target: str) -> DataFrame:
    """Write the full records that fail model input validation to ``quarantined_documents``."""
    invalid_documents = with_validation_errors(documents).filter(
        col("fault").isNotNull()
    )
    table = VersionedTable(documents.sparkSession, target, "quarantined_documents")
    return table.replace(invalid_documents.select(*documents.columns, "fault.*"))


def publish_listing(documents: DataFrame, target: str) -> DataFrame:
    """Write the flat ``listing`` as JSON, one object per track; see :func:`publish_catalog`."""
    table = VersionedTable(documents.sparkSession, target, "listing", "json")
    return table.publish(list_catalog(documents))


def publish_catalog(
    documents: DataFrame, target: str, media_prefix: str = MEDIA_PREFIX
) -> DataFrame:
    """Write the player's ``catalog`` as JSON, one object per page of an artist's tracks.

    The player looks up the latest run's files in ``catalog/current.json``.
    """
    table = VersionedTable(documents.sparkSession, target, "catalog", "json")
    pages = paginate_by_artist(build_player_entries(documents, media_prefix))
    return table.publish(pages.sortWithinPartitions("artist", "page"))
