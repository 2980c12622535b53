"""Schemas and required array dimensions for all input tables."""

MFCC_DIM = 20
VECTOR_DIM = 22

TAG_FIELDS = ("title", "artist", "album", "genre", "length")
FEATURE_COLUMNS = ("mfcc", "spectral_centroid", "zero_crossing_rate")

METADATA_SCHEMA = (
    "struct<" + ", ".join(f"{field}: string" for field in TAG_FIELDS) + ">"
)
FEATURES_SCHEMA = ", ".join(
    f"{column} array<array<double>>" for column in FEATURE_COLUMNS
)
FILE_LISTING_SCHEMA = "file_name string, modified_at timestamp, size_bytes bigint"

SCHEMAS = {
    "audio_files": f"{FILE_LISTING_SCHEMA}, file_bytes binary",
    "mp3_files": f"file_id bigint, {FILE_LISTING_SCHEMA}, file_bytes binary",
    "mp3_signals": "file_id bigint, sample_rate int, samples array<float>",
    "mfcc_cache": f"{FILE_LISTING_SCHEMA}, mfcc array<array<float>>",
    "track_frames": (
        "track_id bigint, frame_idx int, mfcc array<double>, centroid double, zcr double"
    ),
    "track_tags": (
        "track_id bigint, read_at timestamp, "
        + ", ".join(f"{field}s array<string>" for field in TAG_FIELDS)
    ),
    "feature_docs": (
        f"track_id bigint, file_name string, inserted_at timestamp, {FEATURES_SCHEMA}, metadata {METADATA_SCHEMA}"
    ),
    "feature_dump": "line_id bigint, doc_json string",
    "saved_models": (
        "model_id bigint, input_scale array<double>, w1 array<array<float>>, b1 array<float>, "
        "w2 array<array<float>>, b2 array<float>"
    ),
    "track_embeddings": "track_id bigint, embedded_at timestamp, embedding array<float>",
    "similar_requests": (
        "request_id bigint, requested_at timestamp, track_id bigint, list_pos bigint"
    ),
    "plays": (
        "event_id bigint, ts timestamp, user_id bigint, track_id bigint, received_at timestamp"
    ),
    "play_messages": "message_id bigint, received_at timestamp, payload string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
