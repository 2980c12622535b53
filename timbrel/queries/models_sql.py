"""DuckDB SQL for the inference-only queries in :mod:`timbrel.queries.models`."""

from timbrel.queries.shared_sql import (
    DISPLAY_TAGS,
    NETWORK_OUTPUTS_CTE,
    REQUESTED_TRACKS_CTE,
    STORED_VECTORS_CTE,
    angular_distance_sql,
    five_nearest_sql,
)

_OUTPUTS_CTE = f"{STORED_VECTORS_CTE}, {NETWORK_OUTPUTS_CTE}"

LOSS_PER_MODEL = f"""
WITH {_OUTPUTS_CTE}
SELECT model_id, count(track_id) AS n_tracks, avg(list_distance(v, x) ** 2) / 22 AS mse
FROM saved_models LEFT JOIN outputs USING (model_id) GROUP BY model_id"""

LATEST_EMBEDDINGS = f"""
WITH {_OUTPUTS_CTE}
SELECT track_id, model_id, v AS embedding FROM outputs WHERE is_newest"""

LATEST_MODEL_SUGGESTIONS = f"""
WITH {_OUTPUTS_CTE}, tracks AS (SELECT track_id, v FROM outputs WHERE is_newest), {REQUESTED_TRACKS_CTE}
SELECT query_id, rank, track_id, distance, {DISPLAY_TAGS}
FROM ({five_nearest_sql("requested")}) JOIN feature_docs USING (track_id)"""

LISTS_PER_MODEL = f"""
WITH {_OUTPUTS_CTE}, tracks AS (SELECT model_id, is_newest, track_id, v FROM outputs), {REQUESTED_TRACKS_CTE},
lists AS (
    SELECT q.model_id, q.is_newest, q.track_id AS query_id,
           coalesce(list(t.track_id ORDER BY {angular_distance_sql("q.v", "t.v")}, t.track_id)
                    FILTER (t.track_id IS NOT NULL), [])[1:5] AS ids
    FROM requested q LEFT JOIN tracks t ON q.model_id = t.model_id AND q.track_id <> t.track_id
    GROUP BY ALL)
SELECT older.model_id, query_id, older.ids AS old_ids, newest.ids AS new_ids,
       CAST(len(list_intersect(older.ids, newest.ids)) AS INT) AS n_common
FROM lists older JOIN lists newest USING (query_id)
WHERE newest.is_newest AND NOT older.is_newest"""
