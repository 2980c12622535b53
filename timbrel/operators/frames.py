"""Per-frame features and per-track feature scaling.

A track may be arbitrarily long, so no operator collects all of a track's frames. They are
packed into *segments* instead: one row per track and range of ``SEGMENT_FRAMES`` frame indices,
with one array per feature. Statistics are computed locally per segment, only those statistics
are aggregated per track, and the result is joined back on ``(track, segment)``, a key that
cannot be skewed. Frame indices are 32-bit, so the number of segments per track is also bounded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    forall,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)

from timbrel.functions.arrow import split_matrices, to_lists, to_ragged_lists
from timbrel.functions.moments import Moments
from timbrel.functions.signals import FRAME_FEATURES
from timbrel.functions.vectors import is_finite, is_vector
from timbrel.sources.schemas import MFCC_DIM

_SEGMENT_BITS = 13
SEGMENT_FRAMES = 1 << _SEGMENT_BITS
FRAME_KEY = ("track_id", "frame_idx")


def is_usable_frame() -> Column:
    """Return whether a frame has a non-null key and a full set of finite features."""
    has_key = col("track_id").isNotNull() & col("frame_idx").isNotNull()
    return (
        has_key & is_vector("mfcc", MFCC_DIM) & is_finite("centroid") & is_finite("zcr")
    )


def get_usable_coefficients(frames: DataFrame) -> DataFrame:
    """Return the ``mfcc`` of each usable frame, with duplicate frames removed."""
    return unpack_segments(pack_segments(frames, ["mfcc"]), ["track_id"], ["mfcc"])


def pack_segments(
    frames: DataFrame, features: Sequence[str] = FRAME_FEATURES
) -> DataFrame:
    """Pack usable frames into segments in frame order, deduplicating before the shuffle."""
    sorted_frames = sort_array(collect_set(struct("frame_idx", *features)))
    return (
        frames.filter(is_usable_frame())
        .groupBy("track_id", _segment_number().alias("segment"))
        .agg(sorted_frames.alias("frames"))
        .select(
            "track_id",
            "segment",
            *(f"frames.{name}" for name in ("frame_idx", *features)),
        )
    )


def list_segments(frames: DataFrame) -> DataFrame:
    """Collect each track's segment numbers as ``segments``, including those of unusable frames."""
    return frames.groupBy("track_id").agg(
        collect_set(_segment_number()).alias("segments")
    )


def mark_whole_tracks(segments: DataFrame, track_segments: DataFrame) -> DataFrame:
    """Add ``whole``, true if a segment is its track's only one in :func:`list_segments`.

    The join key matches the grouping key of :func:`pack_segments`, so calling this directly
    after it avoids shuffling or sorting the segments.
    """
    partial_segments = track_segments.filter(size("segments") > 1).select(
        "track_id", explode("segments").alias("segment"), lit(False).alias("whole")
    )
    flagged = segments.join(
        partial_segments.hint("shuffle_hash"), ["track_id", "segment"], "left"
    )
    return flagged.fillna({"whole": True})


def unpack_segments(
    segments: DataFrame, keep: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Explode segments to one row per frame with ``keep``, ``frame_idx`` and ``features``."""
    return segments.select(*keep, inline(arrays_zip("frame_idx", *features)))


def segment_moments(mfcc: Column | str) -> Column:
    """Compute the moments of a segment's coefficients, packed into one array."""

    @arrow_udf("array<double>")
    def compute_moments(segments: pa.Array) -> pa.Array:
        return to_lists(
            np.array([Moments.of(matrix).pack() for matrix in split_matrices(segments)])
        )

    return compute_moments(mfcc)


def standardize_per_track(frames: DataFrame) -> DataFrame:
    """Convert each usable frame's coefficients to per-track z-scores in column ``z``."""

    @arrow_udf("array<array<double>>")
    def fit_scaler(track_moments: pa.Array) -> pa.Array:
        merged = map(Moments.merge, split_matrices(track_moments))
        return to_lists(
            np.array([(stats.mean, stats.inverse_deviation()) for stats in merged])
        )

    @arrow_udf("array<array<double>>")
    def standardize(segments: pa.Array, params: pa.Array) -> pa.Array:
        pairs = zip(split_matrices(segments), split_matrices(params))
        scores = np.concatenate(
            [(mfcc - mean) * inv_std + 0.0 for mfcc, (mean, inv_std) in pairs]
        )
        return to_ragged_lists(to_lists(scores), segments.value_lengths())

    segments = pack_segments(frames, ["mfcc"])
    segment_stats = segments.withColumn("moments", segment_moments("mfcc"))
    scaler_params = fit_scaler(collect_list("moments")).alias("fit")
    joined = _with_track_aggregates(segments, segment_stats, scaler_params)
    return unpack_segments(
        joined.withColumn("z", standardize("mfcc", "fit")), ["track_id"], ["z"]
    )


def minmax_per_track(
    frames: DataFrame, features: Sequence[str] = ("centroid", "zcr")
) -> DataFrame:
    """Min-max scale each usable frame's features to [0, 1] per track, as ``<feature>_scaled``."""
    segments = pack_segments(frames, features)
    mins = [F.min(array_min(name)).alias(f"{name}_low") for name in features]
    maxs = [F.max(array_max(name)).alias(f"{name}_high") for name in features]
    joined = _with_track_aggregates(
        segments, segments, struct(*mins, *maxs).alias("limits")
    )

    def scale_feature(name: str) -> Column:
        low = col(f"limits.{name}_low")
        high = col(f"limits.{name}_high")
        scaled = try_divide(col(name) - low, high - low)
        return coalesce(scaled, lit(0.0)).alias(f"{name}_scaled")

    unpacked = unpack_segments(joined, ["track_id", "limits"], features)
    return unpacked.select(*FRAME_KEY, *map(scale_feature, features))


def is_valid_matrix(mfcc: Column | str = "mfcc") -> Column:
    """Return whether a cached matrix has a full row of finite values for every coefficient."""
    n_frames = array_size(get(mfcc, 0))
    is_valid = (array_size(mfcc) == MFCC_DIM) & forall(
        mfcc, lambda r: is_vector(r, n_frames)
    )
    return coalesce(is_valid, lit(False))


def explode_frames(
    matrices: DataFrame, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Explode each valid coefficients-by-frames matrix in ``mfcc`` to one row per frame."""
    rows_sql = ", ".join(f"mfcc[{i}]" for i in range(MFCC_DIM))
    values_sql = ", ".join(f"frame.`{i}`" for i in range(MFCC_DIM))
    return (
        matrices.filter(is_valid_matrix())
        .select(
            *keep,
            posexplode(expr(f"arrays_zip({rows_sql})")).alias("frame_idx", "frame"),
        )
        .select(*keep, "frame_idx", expr(f"array({values_sql})").alias("mfcc"))
    )


def _segment_number() -> Column:
    return coalesce(shiftright("frame_idx", _SEGMENT_BITS), lit(0))


def _with_track_aggregates(
    segments: DataFrame, stats: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate ``stats`` per track with ``agg_expr`` and join the result to each segment."""
    per_track = stats.groupBy("track_id").agg(
        agg_expr, collect_list("segment").alias("segment")
    )
    per_segment = per_track.withColumn("segment", explode("segment"))
    return segments.join(per_segment, ["track_id", "segment"])
