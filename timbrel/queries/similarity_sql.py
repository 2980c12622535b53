"""DuckDB SQL for the queries in :mod:`timbrel.queries.similarity` that have exact results."""

from timbrel.queries.shared_sql import (
    DISPLAY_TAGS,
    POSITIONS_CTE,
    REQUESTED_TRACKS_CTE,
    TRACKS_CTE,
    angular_distance_sql,
    is_finite_list_sql,
    five_nearest_sql,
)

FIRST_TRACK_SUGGESTIONS = f"""
WITH {TRACKS_CTE}, lowest AS (FROM tracks ORDER BY track_id LIMIT 1)
SELECT query_id, rank, track_id, distance, {DISPLAY_TAGS}
FROM ({five_nearest_sql("lowest")}) LEFT JOIN feature_docs USING (track_id)"""

REQUESTED_NEIGHBOURS_SQL = (
    f"WITH {TRACKS_CTE}, {REQUESTED_TRACKS_CTE} {five_nearest_sql('requested')}"
)

ANSWERED_REQUESTS_SQL = f"""
WITH {TRACKS_CTE}, {POSITIONS_CTE},
asked AS (
    SELECT request_id, coalesce(r.track_id, p.track_id) AS query_id
    FROM similar_requests r LEFT JOIN positions p USING (list_pos)),
queries AS (FROM tracks WHERE track_id IN (SELECT query_id FROM asked))
SELECT request_id, rank, query_id, track_id, distance, {DISPLAY_TAGS}
FROM asked JOIN ({five_nearest_sql("queries")}) USING (query_id)
LEFT JOIN feature_docs USING (track_id)"""

AUTOPLAY_STEPS_SQL = f"""
WITH RECURSIVE {TRACKS_CTE}, {REQUESTED_TRACKS_CTE},
queue AS (
    SELECT track_id AS start_id, 0 AS step, track_id, 0::DOUBLE AS distance, v, [track_id] AS seen
    FROM requested
    UNION ALL
    SELECT start_id, step + 1, t.track_id, {angular_distance_sql("q.v", "t.v")} AS gap, t.v,
           list_append(seen, t.track_id)
    FROM queue q JOIN tracks t ON step < 10 AND NOT list_contains(seen, t.track_id)
    QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY gap, t.track_id) = 1)
SELECT start_id, step, track_id, distance FROM queue WHERE step > 0"""

SAME_DIMENSION_NEIGHBOURS_SQL = f"""
WITH tracks AS (
    SELECT vec_id AS track_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND {is_finite_list_sql("embedding", "len(embedding)")})
{five_nearest_sql("tracks", condition="len(q.v) = len(t.v)")}"""

INDEX_CALLS_SQL = f"""
WITH {TRACKS_CTE},
sizes AS (
    SELECT count(*) FILTER (embedded_at < TIMESTAMPTZ '2025-02-15 00:00:00+00') AS n_older,
           count(*) AS n_all
    FROM tracks),
calls AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS call_no, unnest([20, 20, 20, 10, 10]) AS n_trees,
           unnest([n_older, n_older, n_all, n_all, n_all]) AS n_tracks
    FROM sizes)
SELECT call_no,
       CASE WHEN lag([n_tracks, n_trees]) OVER (ORDER BY call_no) = [n_tracks, n_trees]
            THEN 'loaded' ELSE 'built' END AS action,
       n_tracks, n_trees, n_tracks * n_trees AS n_entries
FROM calls"""
