"""DuckDB SQL for the queries in :mod:`timbrel.queries.listening` that have exact results."""

from timbrel.queries.shared_sql import TRACKS_CTE, angular_distance_sql

COMPLETE_PLAYS_CTE = """complete_plays AS (
    SELECT DISTINCT user_id, event_id, ts, track_id FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)"""

RECENT_PLAYS_CTE = f"""{COMPLETE_PLAYS_CTE},
recent_plays AS (
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS INT)
               AS recency,
           event_id, ts, track_id
    FROM complete_plays QUALIFY recency <= 20)"""

LISTENER_TASTES = f"""
WITH {TRACKS_CTE}, {RECENT_PLAYS_CTE},
cells AS (
    SELECT user_id, unnest(range(22)) AS i,
           unnest(v) / nullif(sqrt(list_dot_product(v, v)), 0) AS x
    FROM recent_plays JOIN tracks USING (track_id))
SELECT user_id, CAST(n AS INT) AS n_plays, list(mean ORDER BY i) AS taste
FROM (SELECT user_id, i, count(*) AS n, avg(coalesce(x, 0)) AS mean FROM cells GROUP BY user_id, i)
GROUP BY user_id, n"""

TRANSITION_DISTANCES = f"""
WITH {TRACKS_CTE}, {COMPLETE_PLAYS_CTE},
pairs AS (
    SELECT from_id, to_id, count(*) AS n_transitions
    FROM (SELECT track_id AS from_id,
                 lead(track_id) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS to_id
          FROM complete_plays)
    WHERE to_id IS NOT NULL GROUP BY from_id, to_id)
SELECT pairs.*,
       CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN {angular_distance_sql("a.v", "b.v")} END AS distance
FROM pairs LEFT JOIN tracks a ON a.track_id = from_id LEFT JOIN tracks b ON b.track_id = to_id"""
