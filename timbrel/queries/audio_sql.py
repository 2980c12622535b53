"""DuckDB SQL for the queries in :mod:`timbrel.queries.audio` that do not read audio content."""

from timbrel.queries.shared_sql import is_finite_list_sql

_AUDIO_CTE = (
    "audio AS (FROM audio_files WHERE file_name LIKE '%.mp3' OR file_name LIKE '%.wav')"
)
_IS_VALID_MATRIX = f"""coalesce(len(mfcc) = 20 AND len(mfcc[1]) > 0 AND list_bool_and(
    list_transform(mfcc, lambda r: {is_finite_list_sql("r", "len(mfcc[1])")})), false)"""

AUDIO_LISTING = f"""
WITH {_AUDIO_CTE}
SELECT file_name,
       CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) END AS folder,
       right(file_name, 3) AS suffix, size_bytes, modified_at
FROM audio"""

FILES_IN_NUMBERED_FOLDERS = f"""
WITH {_AUDIO_CTE}
SELECT file_name, TRY_CAST(regexp_extract(file_name, '^([0-9]{{3}})/', 1) AS INT) AS shard,
       size_bytes
FROM audio WHERE shard < 155"""

EXTRACTION_PLAN = f"""
WITH {_AUDIO_CTE}
SELECT coalesce(a.file_name, c.file_name) AS file_name,
       CASE WHEN a.file_name IS NULL THEN 'drop'
            WHEN c.file_name IS NULL THEN 'new'
            WHEN a.size_bytes IS DISTINCT FROM c.size_bytes
              OR a.modified_at IS DISTINCT FROM c.modified_at THEN 'changed'
            WHEN NOT {_IS_VALID_MATRIX} THEN 'retry'
            ELSE 'reuse' END AS action,
       CASE WHEN action IN ('drop', 'reuse') THEN 0 ELSE a.size_bytes END AS bytes_to_read
FROM audio a FULL JOIN mfcc_cache c ON a.file_name = c.file_name"""

CACHED_FRAMES = f"""
SELECT file_name, CAST(t AS INT) AS frame_idx, list_transform(matrix, lambda r: r[t + 1]) AS mfcc
FROM (SELECT file_name, mfcc AS matrix, unnest(range(len(mfcc[1]))) AS t
      FROM mfcc_cache WHERE {_IS_VALID_MATRIX})"""
