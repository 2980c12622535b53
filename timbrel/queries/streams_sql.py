"""DuckDB SQL for the final state of the streaming queries in :mod:`timbrel.queries.streams`."""

from timbrel.queries.listening_sql import RECENT_PLAYS_CTE
from timbrel.queries.shared_sql import EXPORTED_CTE, NETWORK_OUTPUTS_CTE, VECTORS_CTE

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def _json_integer_sql(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '$.{field}' AS BIGINT) END AS {field}"""


CLEAN_PLAYS_SQL = f"""
SELECT * FROM (
    SELECT {_json_integer_sql("event_id")},
           CASE WHEN regexp_full_match(doc ->> '$.ts', '{_TIMESTAMP_PATTERN}')
                THEN TRY_CAST(doc ->> '$.ts' AS TIMESTAMPTZ) END AS ts,
           {_json_integer_sql("user_id")}, {_json_integer_sql("track_id")}, message_id
    FROM (SELECT message_id, TRY_CAST(payload AS JSON) AS doc FROM play_messages))
WHERE event_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1"""

PLAY_COUNTS_SQL = """
SELECT user_id, track_id, count(DISTINCT event_id) AS n_plays,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id, track_id"""

DELIVERY_PER_HOUR_SQL = """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_rows,
       count(DISTINCT event_id) AS n_plays,
       count(DISTINCT event_id) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT event_id) FILTER (ts > received_at) AS n_ahead,
       count(DISTINCT event_id) FILTER (ts IS NULL OR track_id IS NULL) AS n_incomplete,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS n_anonymous
FROM plays GROUP BY hour_start"""

LATEST_PLAYS_SQL = f"WITH {RECENT_PLAYS_CTE} SELECT * FROM recent_plays"

EMBEDDING_PER_FILE_SQL = f"""
WITH {EXPORTED_CTE}, source_docs AS (FROM exported), {VECTORS_CTE}, {NETWORK_OUTPUTS_CTE}
SELECT file_name, oid, v AS embedding FROM outputs WHERE is_newest
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY oid DESC, line_id DESC) = 1"""
