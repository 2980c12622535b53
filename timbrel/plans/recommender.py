"""End-to-end jobs that produce recommendations for every track."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.signals import Decoder
from timbrel.operators.documents import build_vectors, summarise_segments
from timbrel.operators.embedding import Model
from timbrel.operators.model_input import assemble_vectors
from timbrel.operators.recommend import as_points, attach_tags
from timbrel.operators.search import (
    NEIGHBOURS,
    SEED,
    with_self_excluded,
    nearest_approx,
    explode_neighbours,
)
from timbrel.plans.indexing import TrackIndex
from timbrel.plans.ingest import ingest_audio
from timbrel.plans.store import quarantine_documents, read_documents
from timbrel.plans.training import train, write_embeddings
from timbrel.session import checkpoint
from timbrel.sources.versioned import VersionedTable


def train_and_recommend(
    documents: DataFrame,
    target: str,
    seed: int = SEED,
    k: int = NEIGHBOURS,
    key: str = "track_id",
    keep: int | None = None,
) -> DataFrame:
    """Tune a network on ``documents``, embed and index them, and write ``suggestions`` for each.

    The tables ``quarantined_documents``, ``losses``, ``models``, ``embeddings``, ``index`` and
    ``neighbours`` are persisted under ``target`` for downstream jobs. ``key`` is the column that
    identifies a track, and ``keep`` selects a grid config to use instead of the best one.
    """
    spark = documents.sparkSession
    quarantine_documents(documents, target)
    vectors = checkpoint(assemble_vectors(documents, key))
    model = train(vectors, target, keep=keep, seed=seed, key=key).model

    index = TrackIndex(spark, target)
    index.load_or_build(
        as_points(write_embeddings(vectors, model, target), key), seed=seed
    )
    suggestions = attach_tags(
        explode_neighbours(index.write_neighbours(k), key), documents, key=key
    )
    return VersionedTable(spark, target, "suggestions").replace(suggestions)


def audio_to_recommendations(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    seed: int = SEED,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Ingest a corpus, then train and recommend from the feature store, keyed by file name."""
    ingest_audio(spark, source, target, decoder=decoder)
    return train_and_recommend(
        read_documents(spark, target), target, seed, key="file_name"
    )


def recommend_for_new_tracks(
    frames: DataFrame,
    documents: DataFrame,
    model: Model,
    n_components: int,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend similar stored tracks for new tracks that only have frames, without retraining.

    ``n_components`` must match that of the stored documents, or the vectors are not comparable.
    """
    new_vectors = build_vectors(summarise_segments(frames), ["track_id"], n_components)
    queries = checkpoint(with_self_excluded(as_points(model.embed(new_vectors))))
    stored_points = checkpoint(as_points(model.embed(assemble_vectors(documents))))
    return attach_tags(
        explode_neighbours(nearest_approx(stored_points, queries, k)), documents
    )
