"""Queries that train the embedding model or run inference with saved models."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.network import TrainingConfig
from timbrel.operators import embedding, evaluation
from timbrel.operators import training as batching
from timbrel.operators.model_input import assemble_vectors
from timbrel.operators.recommend import as_points, recommend, requested
from timbrel.plans import recommender, training
from timbrel.session import checkpoint, new_temp_path
from timbrel.sources.tables import read_table


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every track to a shard and mini-batch for each of the ten epochs."""
    return batching.assign_training_batches(_read_vectors(spark, data_dir))


def train_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder on all tracks and return its weights."""
    vectors = checkpoint(_read_vectors(spark, data_dir))
    output_path = new_temp_path(spark, "model")
    return training.train(vectors, output_path, [TrainingConfig()]).model.parameters(
        spark
    )


def tune_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search learning rate and batch size, reporting all nine models' losses and the best."""
    vectors = checkpoint(_read_vectors(spark, data_dir))
    output_path = new_temp_path(spark, "model")
    return training.train(vectors, output_path).report


def resume_training(
    spark: SparkSession, data_dir: str, stop_after: int = 5
) -> DataFrame:
    """Continue training the latest model, stopping and resuming once; return per-epoch loss."""
    training_args = (
        _read_vectors(spark, data_dir),
        _read_saved_models(spark, data_dir),
        new_temp_path(spark, "model"),
    )
    training.continue_training(*training_args, stop_after=stop_after)
    return training.continue_training(*training_args)


def reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's reconstruction loss on the current documents."""
    return embedding.compute_reconstruction_losses(
        _read_vectors(spark, data_dir), _read_saved_models(spark, data_dir)
    )


def embed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every track with the latest saved model and return the written embeddings."""
    model = _load_latest_model(spark, data_dir)
    output_path = new_temp_path(spark, "embeddings")
    return training.write_embeddings(
        _read_vectors(spark, data_dir), model, output_path
    ).drop("embedded_at")


def recommend_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed tracks with the latest model and return exact recommendations for those requested."""
    tracks = as_points(
        _load_latest_model(spark, data_dir).embed(_read_vectors(spark, data_dir))
    )
    queries = requested(tracks, read_table(spark, data_dir, "similar_requests"))
    return recommend(tracks, queries, _read_documents(spark, data_dir))


def compare_model_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's recommendations with those of each older model."""
    requests = read_table(spark, data_dir, "similar_requests")
    return evaluation.compare_models(
        _read_vectors(spark, data_dir), _read_saved_models(spark, data_dir), requests
    )


def recommend_for_new_tracks(
    spark: SparkSession, data_dir: str, score_width: int = 12
) -> DataFrame:
    """Recommend five stored tracks for each track that has frames but no feature document."""
    frames = read_table(spark, data_dir, "track_frames")
    model = _load_latest_model(spark, data_dir)
    documents = _read_documents(spark, data_dir)
    recommendations = recommender.recommend_for_new_tracks(
        frames, documents, model, score_width
    )
    return recommendations.drop("album", "genre")


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on stored documents, build an index and return five recommendations per track."""
    output_path = new_temp_path(spark, "recommender")
    return recommender.train_and_recommend(
        _read_documents(spark, data_dir), output_path
    )


def audio_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw audio and return five recommendations per file."""
    files = read_table(spark, data_dir, "audio_files")
    output_path = new_temp_path(spark, "recommender")
    recommendations = recommender.audio_to_recommendations(spark, files, output_path)
    return recommendations.withColumnRenamed("query_id", "query_file")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_docs")


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_vectors(_read_documents(spark, data_dir))


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _load_latest_model(spark: SparkSession, data_dir: str) -> embedding.Model:
    return embedding.load_latest_model(_read_saved_models(spark, data_dir))
