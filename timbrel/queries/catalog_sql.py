"""DuckDB SQL for the queries in :mod:`timbrel.queries.catalog`."""

from timbrel.queries.shared_sql import DISPLAY_TAGS, POSITIONS_CTE, tag_columns_sql

_ARTIST = "coalesce(nullif(metadata.artist, ''), 'Unknown Artist')"
_DURATION = """CASE WHEN regexp_full_match(metadata."length", '[0-9]{1,15}')
                    THEN TRY_CAST(metadata."length" AS BIGINT) // 1000 END"""

TRACK_LISTING = f"""
SELECT track_id, file_name AS file, {tag_columns_sql("title", "artist", "album")}, {_DURATION} AS duration
FROM feature_docs"""

PLAYER_ENTRIES = f"""
SELECT track_id, {_ARTIST} AS artist,
       row_number() OVER (PARTITION BY {_ARTIST} ORDER BY file_name, track_id) - 1 AS artist_pos,
       concat_ws(' - ', metadata.title, metadata.album, {_DURATION}) AS label,
       'static/mp3/' || file_name AS url
FROM feature_docs"""

TRACKS_PER_ARTIST = f"""
SELECT {_ARTIST} AS artist, count(*) AS n_tracks, min(file_name) AS first_file,
       list(track_id ORDER BY file_name, track_id) AS track_ids
FROM feature_docs GROUP BY 1"""

CATALOG_POSITIONS = f"WITH {POSITIONS_CTE} SELECT * FROM positions"

REQUESTED_POSITIONS = f"""
WITH {POSITIONS_CTE}
SELECT request_id, list_pos, positions.track_id, file_name
FROM similar_requests JOIN positions USING (list_pos)"""

REQUESTED_TAGS = f"""
SELECT track_id, file_name, {DISPLAY_TAGS}
FROM feature_docs WHERE track_id IN (SELECT track_id FROM similar_requests)"""
