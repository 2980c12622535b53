"""Build one feature document per track from frame segments and tag reads."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    desc,
    first,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from timbrel.functions.arrow import (
    flatten_values,
    split_matrices,
    to_lists,
    to_ragged_lists,
)
from timbrel.functions.moments import Moments
from timbrel.operators.frames import mark_whole_tracks, pack_segments, segment_moments
from timbrel.operators.model_input import assemble_vectors
from timbrel.operators.ordering import top_n_per_key
from timbrel.sources.schemas import MFCC_DIM, TAG_FIELDS

# Maps each per-frame series to its document column.
_SERIES_COLUMNS = {"centroid": "spectral_centroid", "zcr": "zero_crossing_rate"}
_MAX_ID_COLLISIONS = 1000


def summarise_segments(
    frames: DataFrame,
    with_series: bool = True,
    segment_listing: DataFrame | None = None,
) -> DataFrame:
    """Pack ``frames`` into segments and replace the MFCCs with their ``moments``.

    If ``segment_listing`` is given, segments that span an entire track are flagged as ``whole``.
    """
    extra_columns = list(_SERIES_COLUMNS) if with_series else []
    segments = pack_segments(frames, ["mfcc", *extra_columns])
    if segment_listing is not None:
        segments = mark_whole_tracks(segments, segment_listing)
        extra_columns = [*extra_columns, "whole"]
    return segments.select(
        "track_id", "segment", segment_moments("mfcc").alias("moments"), *extra_columns
    )


def count_frames(segments: DataFrame, *key_columns: str) -> DataFrame:
    """Compute ``n_frames`` per track from the ``moments`` of its segments."""
    return segments.groupBy(*key_columns).agg(_n_frames())


def build_documents(
    segments: DataFrame, key_columns: Sequence[str], k: int
) -> DataFrame:
    """Build a document from segment ``moments`` for each track with at least ``k`` frames.

    ``mfcc`` holds the per-track principal component scores, ``k`` per coefficient.
    Series and ``metadata`` are included if the segments have them; each series is min-max scaled
    and wrapped in an outer list to match the stored document format. Segments flagged
    as ``whole`` tracks become documents without a shuffle.
    """
    if not 1 <= k <= MFCC_DIM:
        raise ValueError(f"k must lie between 1 and {MFCC_DIM}, not {k}.")

    @arrow_udf("array<array<double>>")
    def compute_pca_scores(tracks: pa.Array) -> pa.Array:
        track_moments = map(Moments.merge, split_matrices(tracks))
        return to_lists(
            np.array([moments.coefficient_scores(k) for moments in track_moments])
        )

    series = [name for name in _SERIES_COLUMNS if name in segments.columns]
    metadata_columns = ["metadata"] if "metadata" in segments.columns else []
    tracks = _group_segments_by_track(
        segments, key_columns, struct("segment", "moments", *series), metadata_columns
    )
    scale_udf = arrow_udf(_minmax_scale_lists, "array<double>")
    return tracks.filter(col("n_frames") >= k).select(
        *key_columns,
        lit(k).alias("k"),
        "n_frames",
        compute_pca_scores("parts.moments").alias("mfcc"),
        *(
            array(scale_udf(flatten(f"parts.{name}"))).alias(_SERIES_COLUMNS[name])
            for name in series
        ),
        *metadata_columns,
    )


def build_vectors(segments: DataFrame, key_columns: Sequence[str], k: int) -> DataFrame:
    """Build each track's model input vector without collecting its full series.

    The vector uses only a series' first scaled value, and scaling needs only the min and max.
    Reducing each segment to these three values is therefore exact for any track length.
    """
    series_summaries = {
        name: array(get(name, 0), array_min(name), array_max(name))
        for name in _SERIES_COLUMNS
    }
    return assemble_vectors(
        build_documents(segments.withColumns(series_summaries), key_columns, k),
        *key_columns,
    )


def track_ids(files: DataFrame, name_hash: Callable[..., Column] = xxhash64) -> Column:
    """Return an id for each ``file_name`` in ``files`` that is stable across runs.

    The id is a hash of the name. A few 64-bit collisions are expected among billions of names,
    so they are detected and the greater name of each pair is rehashed with a salt.
    """
    name = col("file_name")
    base_hash = name_hash(name)
    names_by_hash = files.groupBy(base_hash).agg(
        F.min(name).alias("low"), F.max(name).alias("high")
    )
    colliding_names = [
        row.high
        for row in names_by_hash.filter("low < high").take(_MAX_ID_COLLISIONS + 1)
    ]
    if len(colliding_names) > _MAX_ID_COLLISIONS:
        raise ValueError("Too many file names share a hash for that to be chance.")
    return when(name.isin(colliding_names), xxhash64(lit(1), name)).otherwise(base_hash)


def get_latest_tags(tag_reads: DataFrame) -> DataFrame:
    """Return each track's ``metadata``, using the first value of each tag in its latest read."""
    metadata = struct(*(get(f"{field}s", 0).alias(field) for field in TAG_FIELDS))
    projected = tag_reads.select("track_id", "read_at", metadata.alias("metadata"))
    return top_n_per_key(projected, ["track_id"], [desc("read_at")]).drop("read_at")


def attach_metadata(tracks: DataFrame, tag_reads: DataFrame) -> DataFrame:
    """Join each track to its latest tags; ``metadata`` is null for tracks with no tag reads."""
    return tracks.join(get_latest_tags(tag_reads), "track_id", "left")


def _group_segments_by_track(
    segments: DataFrame,
    key_columns: Sequence[str],
    segment_struct: Column,
    metadata_columns: Sequence[str],
) -> DataFrame:
    """Return one row per track: ``n_frames``, sorted segments as ``parts``, and any metadata."""
    aggregations = [
        _n_frames(),
        sort_array(collect_list(segment_struct)).alias("parts"),
        *(first(name, ignorenulls=True).alias(name) for name in metadata_columns),
    ]
    if "whole" not in segments.columns:
        return segments.groupBy(*key_columns).agg(*aggregations)
    aggregated = segments.filter(~col("whole")).groupBy(*key_columns).agg(*aggregations)
    n_frames = get("moments", 0).cast("int")
    return aggregated.union(
        segments.filter("whole").select(
            *key_columns, n_frames, array(segment_struct), *metadata_columns
        )
    )


def _n_frames() -> Column:
    return F.sum(get("moments", 0)).cast("int").alias("n_frames")


def _minmax_scale_lists(series: pa.Array) -> pa.Array:
    """Min-max scale each list independently to [0, 1]; a constant list becomes zeros."""
    values = flatten_values(series)
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    shifted = values - np.repeat(np.minimum.reduceat(values, offsets), lengths)
    ranges = np.repeat(np.maximum.reduceat(shifted, offsets), lengths)
    return to_ragged_lists(shifted / np.where(ranges, ranges, 1), lengths)
