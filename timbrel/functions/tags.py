"""Column expressions over a document's ``metadata`` struct."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, nullif, when

from timbrel.sources.schemas import TAG_FIELDS

UNKNOWN_ARTIST = "Unknown Artist"
DISPLAY_FIELDS = ("title", "artist", "album", "genre")


def tag_columns(*fields: str) -> list[Column]:
    """Return the given tags as top-level columns, defaulting to all ``TAG_FIELDS``."""
    return [col(f"metadata.{field}").alias(field) for field in fields or TAG_FIELDS]


def has_tags() -> Column:
    """Return whether ``metadata`` is present, even if all its fields are null."""
    return col("metadata").isNotNull().alias("has_tags")


def display_artist() -> Column:
    """Return the artist shown in the player, or ``UNKNOWN_ARTIST`` if the tag is null or empty."""
    return coalesce(nullif("metadata.artist", lit("")), lit(UNKNOWN_ARTIST))


def duration_seconds() -> Column:
    """Convert the length tag from milliseconds to whole seconds; null unless a plain integer."""
    is_integer = col("metadata.length").rlike(r"\A[0-9]{1,15}\z")
    return when(is_integer, expr("try_cast(metadata.length AS bigint) div 1000"))


def track_label() -> Column:
    """Format a track as ``title - album - duration``, omitting null parts."""
    return concat_ws(
        " - ", "metadata.title", "metadata.album", duration_seconds().cast("string")
    )
