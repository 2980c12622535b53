"""DuckDB SQL for the queries in :mod:`timbrel.queries.frames` that do not require PCA."""

from timbrel.queries.shared_sql import (
    LATEST_READS_CTE,
    is_finite_list_sql,
    tag_columns_sql,
)

_USABLE_FRAMES_CTE = f"""usable AS (
    SELECT DISTINCT * FROM track_frames
    WHERE {is_finite_list_sql("mfcc", 20)} AND isfinite(centroid) AND isfinite(zcr))"""


def _z_scores_sql(partition_by: str) -> str:
    return f"""
    WITH {_USABLE_FRAMES_CTE},
    cells AS (SELECT track_id, frame_idx, unnest(range(20)) AS i, unnest(mfcc) AS x FROM usable)
    SELECT track_id, frame_idx, list(z ORDER BY i) AS z
    FROM (SELECT *, CASE WHEN stddev_pop(x) OVER fit < 1e-9 THEN 0
                         ELSE (x - avg(x) OVER fit) / stddev_pop(x) OVER fit END AS z
          FROM cells WINDOW fit AS (PARTITION BY {partition_by}))
    GROUP BY track_id, frame_idx"""


def _minmax_scale_sql(column: str) -> str:
    value_range = f"nullif(max({column}) OVER track - min({column}) OVER track, 0)"
    return f"coalesce(({column} - min({column}) OVER track) / {value_range}, 0) AS {column}_scaled"


CORPUS_Z_SCORES = _z_scores_sql("i")

TRACK_Z_SCORES = _z_scores_sql("track_id, i")

TRACK_SCALED_SERIES = f"""
WITH {_USABLE_FRAMES_CTE}
SELECT track_id, frame_idx, {_minmax_scale_sql("centroid")}, {_minmax_scale_sql("zcr")}
FROM usable WINDOW track AS (PARTITION BY track_id)"""

TAGGED_TRACKS = f"""
WITH {LATEST_READS_CTE}
SELECT track_id, n_frames, metadata IS NOT NULL AS has_tags, {tag_columns_sql()}
FROM (SELECT track_id, count(DISTINCT frame_idx) AS n_frames FROM track_frames GROUP BY track_id)
LEFT JOIN latest_reads USING (track_id)"""
