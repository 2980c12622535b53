"""DuckDB SQL for the queries in :mod:`timbrel.queries.store`."""

from timbrel.queries.shared_sql import (
    EXPORTED_CTE,
    LATEST_READS_CTE,
    STORED_VECTORS_CTE,
    is_finite_list_sql,
    tag_columns_sql,
)

_LATEST_CTE = """latest AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS copies FROM feature_docs
    QUALIFY row_number()
        OVER (PARTITION BY file_name ORDER BY inserted_at DESC, track_id DESC) = 1)"""
_FEATURES = "mfcc, spectral_centroid, zero_crossing_rate"


def _flatten_sql(column: str) -> str:
    return f"CASE WHEN list_count({column}) = len({column}) THEN flatten({column}) END"


def _validation_error_sql(column: str, min_length: int) -> str:
    return f"""
    CASE WHEN {column} IS NULL THEN ['{column}', 'null_list']
         WHEN len({column}) < {min_length} THEN ['{column}', 'too_few']
         WHEN NOT {is_finite_list_sql(f"{column}[1:{min_length}]", min_length)}
             THEN ['{column}', 'not_finite'] END"""


_FLAT_CTE = f"""flat AS (
    SELECT track_id, file_name, {_flatten_sql("mfcc")} AS mfcc,
           {_flatten_sql("spectral_centroid")} AS spectral_centroid,
           {_flatten_sql("zero_crossing_rate")} AS zero_crossing_rate
    FROM feature_docs)"""

IMPORTED_DOCUMENTS_SQL = f"""
WITH {EXPORTED_CTE}
SELECT line_id, oid, file_name, {_FEATURES}, metadata IS NOT NULL AS has_tags, {tag_columns_sql()}
FROM exported"""

LATEST_DOCUMENTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT file_name, track_id, copies, {_FEATURES}, metadata IS NOT NULL AS has_tags, {tag_columns_sql()}
FROM latest"""

REPAIRED_TAGS_SQL = f"""
WITH {LATEST_READS_CTE},
stored AS (SELECT track_id, {tag_columns_sql()} FROM feature_docs),
fresh AS (SELECT track_id, {tag_columns_sql()} FROM latest_reads SEMI JOIN stored USING (track_id))
SELECT track_id, action, * EXCLUDE (track_id, action) FROM (
    SELECT *, 'not_read' AS action FROM stored ANTI JOIN fresh USING (track_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM stored))"""

INVALID_DOCUMENTS_SQL = f"""
WITH {_FLAT_CTE}
SELECT track_id, file_name, fault[1] AS bad_column, fault[2] AS reason
FROM (SELECT *, coalesce({_validation_error_sql("mfcc", 20)}, {_validation_error_sql("spectral_centroid", 1)},
                         {_validation_error_sql("zero_crossing_rate", 1)}) AS fault
      FROM flat)
WHERE fault IS NOT NULL"""

DIMENSIONS_PER_DAY_SQL = f"""
WITH {STORED_VECTORS_CTE}
SELECT CAST(make_timestamp(epoch_us(inserted_at)) AS DATE) AS insert_date,
       CAST(coalesce(len(mfcc[1]), 0) AS INT) AS k,
       count(*) AS n_docs,
       count(*) FILTER (track_id IN (SELECT track_id FROM vectors)) AS n_usable,
       count(*) FILTER (metadata IS NULL) AS n_untagged,
       count(*) FILTER (nth > 1) AS n_reruns
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY inserted_at, track_id) AS nth
      FROM feature_docs)
GROUP BY insert_date, k"""

EMBEDDING_STATUS_SQL = f"""
WITH {STORED_VECTORS_CTE}
SELECT track_id,
       CASE WHEN file_name IS NULL THEN 'orphan'
            WHEN track_id NOT IN (SELECT track_id FROM vectors) THEN 'bad_document'
            WHEN embedded_at IS NULL THEN 'missing'
            WHEN NOT {is_finite_list_sql("embedding", 22)} THEN 'broken'
            ELSE 'ok' END AS status,
       file_name
FROM feature_docs FULL JOIN track_embeddings USING (track_id)"""

FLAT_FEATURES_SQL = f"WITH {_FLAT_CTE} SELECT track_id, {_FEATURES} FROM flat"

WIDE_FEATURES_SQL = f"""
WITH {_FLAT_CTE}
SELECT track_id, {", ".join(f"mfcc[{i + 1}] AS mfcc_{i}" for i in range(20))},
       spectral_centroid[1] AS centroid, zero_crossing_rate[1] AS zcr
FROM flat"""

MODEL_VECTORS_SQL = f"WITH {STORED_VECTORS_CTE} SELECT track_id, vector FROM vectors"

SCALED_VECTORS_SQL = f"""
WITH {STORED_VECTORS_CTE},
cells AS (SELECT track_id, unnest(range(22)) AS i, unnest(vector) AS x FROM vectors)
SELECT track_id, list(scaled ORDER BY i) AS scaled
FROM (SELECT *, CASE WHEN min(x) OVER fit = max(x) OVER fit THEN 0
                     ELSE x / stddev_samp(x) OVER fit END AS scaled
      FROM cells WINDOW fit AS (PARTITION BY i))
GROUP BY track_id"""
