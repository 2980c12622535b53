"""Test that every query with a SQL equivalent returns the same rows as DuckDB on the sample tables."""

import pytest

from tests.compare import assert_same_rows
from timbrel.queries import (
    audio,
    audio_sql,
    catalog,
    catalog_sql,
    frames,
    frames_sql,
    listening,
    listening_sql,
    models,
    models_sql,
    similarity,
    similarity_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)

TABLES = "sf0.01"
CASES = [
    (audio.scan_audio, audio_sql.AUDIO_LISTING, "file_name"),
    (audio.select_shards, audio_sql.FILES_IN_NUMBERED_FOLDERS, "file_name"),
    (audio.plan_extraction, audio_sql.EXTRACTION_PLAN, "file_name"),
    (audio.stack_frames, audio_sql.CACHED_FRAMES, "file_name frame_idx"),
    (frames.standardize_corpus, frames_sql.CORPUS_Z_SCORES, "track_id frame_idx"),
    (frames.standardize_per_track, frames_sql.TRACK_Z_SCORES, "track_id frame_idx"),
    (frames.minmax_per_track, frames_sql.TRACK_SCALED_SERIES, "track_id frame_idx"),
    (frames.attach_metadata, frames_sql.TAGGED_TRACKS, "track_id"),
    (store.import_feature_dump, store_sql.IMPORTED_DOCUMENTS_SQL, "line_id"),
    (store.snapshot_feature_store, store_sql.LATEST_DOCUMENTS_SQL, "file_name"),
    (store.retag_feature_store, store_sql.REPAIRED_TAGS_SQL, "track_id"),
    (store.validate_feature_docs, store_sql.INVALID_DOCUMENTS_SQL, "track_id"),
    (store.feature_width_report, store_sql.DIMENSIONS_PER_DAY_SQL, "insert_date k"),
    (store.reconcile_embeddings, store_sql.EMBEDDING_STATUS_SQL, "track_id"),
    (store.flatten_features, store_sql.FLAT_FEATURES_SQL, "track_id"),
    (store.widen_features, store_sql.WIDE_FEATURES_SQL, "track_id"),
    (store.assemble_vectors, store_sql.MODEL_VECTORS_SQL, "track_id"),
    (store.scale_vectors, store_sql.SCALED_VECTORS_SQL, "track_id"),
    (catalog.list_catalog, catalog_sql.TRACK_LISTING, "track_id"),
    (catalog.publish_player_catalog, catalog_sql.PLAYER_ENTRIES, "track_id"),
    (catalog.group_by_artist, catalog_sql.TRACKS_PER_ARTIST, "artist"),
    (catalog.track_positions, catalog_sql.CATALOG_POSITIONS, "track_id"),
    (catalog.resolve_positions, catalog_sql.REQUESTED_POSITIONS, "request_id"),
    (catalog.lookup_tracks, catalog_sql.REQUESTED_TAGS, "track_id"),
    (models.reconstruction_loss, models_sql.LOSS_PER_MODEL, "model_id"),
    (models.embed_tracks, models_sql.LATEST_EMBEDDINGS, "track_id"),
    (
        models.recommend_with_saved_model,
        models_sql.LATEST_MODEL_SUGGESTIONS,
        "query_id rank",
    ),
    (models.compare_model_lists, models_sql.LISTS_PER_MODEL, "model_id query_id"),
    (similarity.recommend_first_track, similarity_sql.FIRST_TRACK_SUGGESTIONS, "rank"),
    (
        similarity.similar_tracks,
        similarity_sql.REQUESTED_NEIGHBOURS_SQL,
        "query_id rank",
    ),
    (
        similarity.recommend_tracks,
        similarity_sql.ANSWERED_REQUESTS_SQL,
        "request_id rank",
    ),
    (similarity.autoplay_queue, similarity_sql.AUTOPLAY_STEPS_SQL, "start_id step"),
    (
        similarity.exact_neighbour_table,
        similarity_sql.SAME_DIMENSION_NEIGHBOURS_SQL,
        "query_id rank",
    ),
    (similarity.load_or_build_index, similarity_sql.INDEX_CALLS_SQL, "call_no"),
    (listening.listener_taste_vectors, listening_sql.LISTENER_TASTES, "user_id"),
    (
        listening.play_transition_distances,
        listening_sql.TRANSITION_DISTANCES,
        "from_id to_id",
    ),
    (streams.read_plays, streams_sql.CLEAN_PLAYS_SQL, "event_id"),
    (streams.accumulate_play_history, streams_sql.PLAY_COUNTS_SQL, "user_id track_id"),
    (streams.play_delivery_report, streams_sql.DELIVERY_PER_HOUR_SQL, "hour_start"),
    (streams.recent_play_history, streams_sql.LATEST_PLAYS_SQL, "user_id recency"),
    (streams.stream_embed_docs, streams_sql.EMBEDDING_PER_FILE_SQL, "file_name"),
]


@pytest.mark.parametrize(
    "query, statement, key", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, sql, query, statement, key):
    expected = sql(statement)
    assert expected
    assert_same_rows(query(spark, data_dir), expected, *key.split())
