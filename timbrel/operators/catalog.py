"""Feature store views for the player: catalog listings, track positions and artist pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from timbrel.functions.tags import (
    display_artist,
    duration_seconds,
    tag_columns,
    track_label,
)
from timbrel.operators.ordering import number_rows

MEDIA_PREFIX = "static/mp3/"
TRACKS_PER_PAGE = 1000
_CATALOG_ORDER = ("file_name", "track_id")


def list_catalog(documents: DataFrame) -> DataFrame:
    """Return a flat listing of each track's file, title, artist, album and duration in seconds."""
    return documents.select(
        "track_id",
        col("file_name").alias("file"),
        *tag_columns("title", "artist", "album"),
        duration_seconds().alias("duration"),
    )


def lookup_tracks(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents whose ``track_id`` is in ``requests``, ignoring duplicate requests."""
    return documents.join(requests.select("track_id").distinct(), "track_id", "semi")


def assign_track_positions(documents: DataFrame) -> DataFrame:
    """Assign each track a global zero-based ``list_pos``, ordered by file name and then id."""
    return number_rows(documents.select(*_CATALOG_ORDER), "list_pos", _CATALOG_ORDER)


def resolve_positions(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the track at each request's ``list_pos``, dropping out-of-range positions."""
    return requests.select("request_id", "list_pos").join(
        assign_track_positions(documents), "list_pos"
    )


def build_player_entries(
    documents: DataFrame, media_prefix: str = MEDIA_PREFIX
) -> DataFrame:
    """Return each track's artist, position among that artist's tracks, label and URL."""
    entries = documents.select(
        *_CATALOG_ORDER, display_artist().alias("artist"), track_label().alias("label")
    )
    url = concat(lit(media_prefix), "file_name")
    return number_rows(entries, "artist_pos", _CATALOG_ORDER, within=["artist"]).select(
        "track_id", "artist", "artist_pos", "label", url.alias("url")
    )


def paginate_by_artist(
    entries: DataFrame, page_size: int = TRACKS_PER_PAGE
) -> DataFrame:
    """Group player entries into sorted pages per artist. Pagination bounds the row size."""
    page = expr(f"artist_pos div {int(page_size)}").alias("page")
    track = struct("artist_pos", "track_id", "label", "url")
    return entries.groupBy("artist", page).agg(
        sort_array(collect_list(track)).alias("tracks")
    )


def group_by_artist(documents: DataFrame) -> DataFrame:
    """Return one row per artist, with all their track ids in catalog order.

    Range partitioning sorts a large artist's tracks in parallel, and only the sorted runs of ids
    are concatenated. Row size still grows with the track count; :func:`paginate_by_artist` bounds it.
    """
    tracks = documents.select(display_artist().alias("artist"), *_CATALOG_ORDER)
    sorted_tracks = sort_array(collect_list(struct(*_CATALOG_ORDER)))
    sorted_runs = (
        tracks.repartitionByRange("artist", *_CATALOG_ORDER)
        .withColumn("run", spark_partition_id())
        .groupBy("artist", "run")
        .agg(
            F.min("file_name").alias("first_file"),
            sorted_tracks["track_id"].alias("ids"),
        )
    )
    merged_ids = flatten(sort_array(collect_list(struct("run", "ids")))["ids"])
    return sorted_runs.groupBy("artist").agg(
        F.sum(size("ids")).alias("n_tracks"),
        F.min("first_file").alias("first_file"),
        merged_ids.alias("track_ids"),
    )
