"""Queries that maintain the feature store and turn its documents into model input."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.tags import has_tags, tag_columns
from timbrel.operators import model_input
from timbrel.operators import store as upkeep
from timbrel.plans import store, training
from timbrel.session import new_temp_path
from timbrel.sources.schemas import FEATURE_COLUMNS
from timbrel.sources.tables import read_table


def import_feature_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of a JSON export into typed documents."""
    lines = read_table(spark, data_dir, "feature_dump")
    return store.import_export(lines, new_temp_path(spark, "import")).select(
        "line_id", "oid", "file_name", *FEATURE_COLUMNS, has_tags(), *tag_columns()
    )


def upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the store and return the result with each file's merge action."""
    lines = read_table(spark, data_dir, "feature_dump")
    output_path = new_temp_path(spark, "store")
    tags = tag_columns("title", "artist")
    return store.merge_export(
        _read_feature_docs(spark, data_dir), lines, output_path
    ).select("file_name", "action", "stored_id", "track_id", "oid", "mfcc", *tags)


def snapshot_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the store, deduplicating documents from reruns."""
    snapshot = store.snapshot_store(
        _read_feature_docs(spark, data_dir), new_temp_path(spark, "store")
    )
    return snapshot.select(
        "file_name", "track_id", "copies", *FEATURE_COLUMNS, has_tags(), *tag_columns()
    )


def retag_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update tags from the latest tag reads and return every document's resulting tags."""
    tag_reads = read_table(spark, data_dir, "track_tags")
    output_path = new_temp_path(spark, "store")
    retagged_df = store.retag_store(
        _read_feature_docs(spark, data_dir), tag_reads, output_path
    )
    return retagged_df.select("track_id", "action", *tag_columns())


def validate_feature_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that fail model input validation, with the failure reason."""
    invalid_df = store.quarantine_documents(
        _read_feature_docs(spark, data_dir), new_temp_path(spark, "checks")
    )
    return invalid_df.select("track_id", "file_name", "bad_column", "reason")


def feature_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, untagged and rerun documents by ingestion date and PCA dimension."""
    return upkeep.build_width_report(_read_feature_docs(spark, data_dir))


def reconcile_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify tracks that need re-embedding and embeddings that should be removed."""
    embeddings = read_table(spark, data_dir, "track_embeddings")
    return upkeep.reconcile_embeddings(_read_feature_docs(spark, data_dir), embeddings)


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's PCA scores and full time series into one-dimensional arrays."""
    flattened_df = model_input.flatten_features(_read_feature_docs(spark, data_dir))
    return flattened_df.select("track_id", *FEATURE_COLUMNS)


def widen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each document's model input into 22 columns, keeping missing and invalid values."""
    return model_input.widen_features(_read_feature_docs(spark, data_dir))


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a 22-dimensional feature vector for each valid document."""
    return model_input.assemble_vectors(_read_feature_docs(spark, data_dir))


def scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each dimension of the feature vectors to unit variance, without centring."""
    return training.scale_vectors(
        assemble_vectors(spark, data_dir), new_temp_path(spark, "model")
    )


def _read_feature_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_docs")
