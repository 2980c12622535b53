"""Re-encode the corpus at a lower bitrate and measure the resulting feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    length,
    size,
    struct,
    try_divide,
    when,
)

from timbrel.functions.reencoding import BITRATE_KBPS, Encoder, Reencoder
from timbrel.functions.signals import Decoder
from timbrel.functions.tags import tag_columns
from timbrel.functions.vectors import angular_distance, dot, norm
from timbrel.operators.audio import (
    analyse_before_and_after,
    carried_tags,
    select_file_columns,
    reencode_files,
)
from timbrel.operators.documents import build_vectors
from timbrel.operators.model_input import Scaling
from timbrel.operators.search import nearest_exact
from timbrel.plans.ingest import choose_width
from timbrel.session import checkpoint
from timbrel.sources.corpus import (
    FILE_KEY_COLUMNS,
    audio_files,
    open_corpus,
    write_folder,
)
from timbrel.sources.schemas import MFCC_DIM, VECTOR_DIM
from timbrel.sources.versioned import VersionedTable


def compress_corpus(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    kbps: int = BITRATE_KBPS,
    encoder: Encoder | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Re-encode a table of files or a directory tree, and return the written ``manifest``.

    Source files are not modified. Outputs are written to the ``audio`` table under their original
    names (see :func:`read_compressed_files`), and also to the new directory ``tree`` if given.
    The manifest lists each file's ``lost_tags``, if any. Every file that can be decoded is
    re-encoded, unless the result would exceed Spark's 2 GiB limit for a single value.
    """
    files = audio_files(open_corpus(spark, source)).withColumnRenamed(
        "size_bytes", "bytes_in"
    )
    size_bytes = length("file_bytes").cast("bigint")
    encoded = reencode_files(files, Reencoder(kbps, encoder)).withColumn(
        "size_bytes", size_bytes
    )
    audio = VersionedTable(spark, target, "audio").replace(encoded, kbps=kbps)
    if tree is not None:
        write_folder(read_compressed_files(spark, target), tree)
    manifest = audio.select(
        "file_name",
        col("reason").isNull().alias("ok"),
        "bytes_in",
        col("size_bytes").alias("bytes_out"),
        "samples_out",
        *tag_columns(),
        col("reason").alias("error"),
        "lost_tags",
    )
    return VersionedTable(spark, target, "manifest").replace(manifest)


def carry_over_tags(files: DataFrame, target: str) -> DataFrame:
    """Write the ``tags`` each MP3 would have after compression, and the ``lost_tags`` report."""
    spark = files.sparkSession
    tags = VersionedTable(spark, target, "tags").replace(
        carried_tags(audio_files(files, ["mp3"]))
    )
    lost_tags = tags.withColumn("lost", explode("lost")).drop(
        "block", "trailer", "frames"
    )
    VersionedTable(spark, target, "lost_tags").replace(lost_tags)
    return tags


def read_compressed_files(spark: SparkSession, target: str) -> DataFrame:
    """Read the files written by :func:`compress_corpus` as a corpus for downstream jobs."""
    audio = VersionedTable(spark, target, "audio").read()
    return audio.filter(col("reason").isNull()).select(*FILE_KEY_COLUMNS, "file_bytes")


def compute_feature_drift(
    files: DataFrame,
    kbps: int = BITRATE_KBPS,
    encoder: Encoder | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Measure feature drift from compression for each file with a document; no audio is stored.

    ``mfcc_shift`` is the distance between the mean coefficients before and after, and
    ``centroid_shift`` is the change in mean centroid in Hz. Both versions are reduced and scaled
    using the originals' ``k`` and standard deviations. ``drift`` is the angular distance between
    the two model inputs, and ``n_common`` counts the exact neighbours shared by both versions.
    These are null if the compressed file has too few frames for a document.
    """
    columns = ["moments", "centroid", "zcr"]
    reencoder = Reencoder(kbps, encoder)
    analysed = analyse_before_and_after(
        select_file_columns(files), columns, reencoder, decoder
    )
    segments = checkpoint(analysed.filter(col("reason").isNull()).drop("frame_idx"))
    is_original = col("version") == "before"
    key_columns = ["file_name", "version"]
    vectors = build_vectors(
        segments, key_columns, choose_width(segments.filter(is_original))
    )
    features = checkpoint(
        _compute_frame_means(segments, key_columns).join(vectors, key_columns, "left")
    )

    scaling = Scaling.fit(features.filter(is_original))
    scaled = features.withColumn(
        "vector", when(col("vector").isNotNull(), scaling.apply())
    )
    before = _with_neighbours(scaled, "before").filter(col("before.vector").isNotNull())
    return before.join(_with_neighbours(scaled, "after"), "file_name", "left").select(
        "file_name", *_drift_columns()
    )


def _compute_frame_means(segments: DataFrame, key_columns: list[str]) -> DataFrame:
    means = (
        f"sum(moments[0] * moments[{i + 1}]) / sum(moments[0])" for i in range(MFCC_DIM)
    )
    return segments.groupBy(*key_columns).agg(
        F.sum(size("centroid")).alias("n_frames"),
        expr(f"array({', '.join(means)})").alias("mfcc"),
        expr("sum(reduce(centroid, 0D, (a, b) -> a + b)) / sum(moments[0])").alias(
            "centroid"
        ),
    )


def _with_neighbours(features: DataFrame, version: str) -> DataFrame:
    """Return each file's features and neighbours for ``version`` in a struct of that name."""
    files = features.filter(col("version") == version)
    points = files.select(col("file_name").alias("id"), "vector").dropna()
    neighbour_lists = nearest_exact(points).select("query_id", "neighbours.id")
    neighbour_lists = neighbour_lists.toDF("file_name", "neighbours")
    neighbours_or_empty = when(
        col("vector").isNotNull(), coalesce("neighbours", array())
    )
    joined = files.join(neighbour_lists, "file_name", "left").withColumn(
        "neighbours", neighbours_or_empty
    )
    return joined.select("file_name", struct("*").alias(version))


def _drift_columns() -> list[Column]:
    squared_diffs = "zip_with(before.mfcc, after.mfcc, (a, b) -> (a - b) * (a - b))"
    norm_product = norm("before.vector", VECTOR_DIM) * norm("after.vector", VECTOR_DIM)
    cosine = try_divide(dot("before.vector", "after.vector", VECTOR_DIM), norm_product)
    keeps_document = col("after.vector").isNotNull()
    return [
        col("before.n_frames").alias("frames_before"),
        col("after.n_frames").alias("frames_after"),
        expr(f"sqrt(reduce({squared_diffs}, 0D, (a, b) -> a + b))").alias("mfcc_shift"),
        (col("after.centroid") - col("before.centroid")).alias("centroid_shift"),
        keeps_document.alias("keeps_document"),
        when(keeps_document, angular_distance(cosine)).alias("drift"),
        col("before.neighbours").alias("neighbours_before"),
        col("after.neighbours").alias("neighbours_after"),
        array_size(array_intersect("before.neighbours", "after.neighbours")).alias(
            "n_common"
        ),
    ]
