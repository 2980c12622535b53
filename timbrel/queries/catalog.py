"""Catalog queries that serve the player's pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from timbrel.functions.tags import DISPLAY_FIELDS, tag_columns
from timbrel.operators import catalog
from timbrel.plans import store
from timbrel.session import new_temp_path
from timbrel.sources.tables import read_table


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat track listing as JSON and read it back."""
    return store.publish_listing(
        _read_documents(spark, data_dir), new_temp_path(spark, "player")
    )


def publish_player_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as JSON pages, and read back each track with its artist, label and URL."""
    pages = store.publish_catalog(
        _read_documents(spark, data_dir), new_temp_path(spark, "player")
    )
    tracks = pages.select("artist", inline("tracks"))
    return tracks.select("track_id", "artist", "artist_pos", "label", "url")


def group_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist with the ordered list of all their tracks."""
    return catalog.group_by_artist(_read_documents(spark, data_dir))


def track_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track a zero-based catalog position, for lookups by position."""
    positions = catalog.assign_track_positions(_read_documents(spark, data_dir))
    return positions.select("track_id", "list_pos", "file_name")


def resolve_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track at each requested catalog position."""
    requests = read_table(spark, data_dir, "similar_requests")
    resolved = catalog.resolve_positions(requests, _read_documents(spark, data_dir))
    return resolved.select("request_id", "list_pos", "track_id", "file_name")


def lookup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of the requested tracks as top-level columns."""
    requests = read_table(spark, data_dir, "similar_requests")
    matched_tracks = catalog.lookup_tracks(_read_documents(spark, data_dir), requests)
    return matched_tracks.select("track_id", "file_name", *tag_columns(*DISPLAY_FIELDS))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_docs")
