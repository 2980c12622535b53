"""Shared DuckDB SQL fragments, mostly common table expressions."""

from timbrel.sources.schemas import TAG_FIELDS


def is_finite_list_sql(list_expr: str, length: int | str) -> str:
    """Build a predicate checking that a list contains exactly ``length`` values, all finite."""
    finite_count = f"len(list_filter({list_expr}, lambda x: isfinite(x)))"
    return f"coalesce(len({list_expr}) = {length} AND {finite_count} = {length}, false)"


def angular_distance_sql(left: str, right: str) -> str:
    """Build an expression for the rounded angular distance between two lists of doubles."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    cosine = (
        f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"
    )
    return f"round(sqrt(greatest(0, 2 - 2 * {cosine})), 6)"


def five_nearest_sql(
    queries: str, tracks: str = "tracks", condition: str = "true"
) -> str:
    """Build a brute-force search for each query's five nearest tracks, excluding itself."""
    return f"""
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, track_id)::INT AS rank,
           track_id, distance
    FROM (SELECT q.track_id AS query_id, t.track_id, {angular_distance_sql("q.v", "t.v")} AS distance
          FROM {queries} q JOIN {tracks} t ON q.track_id <> t.track_id AND {condition})
    QUALIFY rank <= 5"""


def tag_columns_sql(*fields: str) -> str:
    """Build a select list of ``metadata`` fields as top-level columns, all five by default."""
    return ", ".join(
        f'metadata."{field}" AS "{field}"' for field in fields or TAG_FIELDS
    )


DISPLAY_TAGS = tag_columns_sql("title", "artist", "album", "genre")

VECTORS_CTE = f"""vectors AS (
    SELECT * FROM (
        SELECT *, flatten(mfcc)[1:20] || flatten(spectral_centroid)[1:1]
                  || flatten(zero_crossing_rate)[1:1] AS vector
        FROM source_docs
        WHERE len(list_filter(mfcc || spectral_centroid || zero_crossing_rate,
                              lambda inner_list: inner_list IS NULL)) = 0)
    WHERE {is_finite_list_sql("vector", 22)})"""

STORED_VECTORS_CTE = f"source_docs AS (SELECT * FROM feature_docs), {VECTORS_CTE}"

NETWORK_OUTPUTS_CTE = """
inputs AS (
    SELECT *, list_transform(vector, lambda x, i: coalesce(x / nullif(input_scale[i], 0), 0)) AS x
    FROM vectors, saved_models),
hidden AS (
    SELECT *, list_transform(w1, lambda w, o:
                  greatest(0, list_dot_product(w::DOUBLE[], x) + b1[o])) AS h
    FROM inputs),
outputs AS (
    SELECT *, list_transform(w2, lambda w, o: list_dot_product(w::DOUBLE[], h) + b2[o]) AS v,
           model_id = (SELECT max(model_id) FROM saved_models) AS is_newest
    FROM hidden)"""

TRACKS_CTE = f"""tracks AS (
    SELECT track_id, embedded_at, embedding::DOUBLE[] AS v
    FROM track_embeddings WHERE {is_finite_list_sql("embedding", 22)})"""

REQUESTED_TRACKS_CTE = """requested AS (
    SELECT * FROM tracks WHERE track_id IN (SELECT track_id FROM similar_requests))"""

POSITIONS_CTE = """positions AS (
    SELECT track_id, row_number() OVER (ORDER BY file_name, track_id) - 1 AS list_pos, file_name
    FROM feature_docs)"""

LATEST_READS_CTE = """latest_reads AS (
    SELECT track_id,
           {'title': titles[1], 'artist': artists[1], 'album': albums[1],
            'genre': genres[1], 'length': lengths[1]} AS metadata
    FROM track_tags
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY read_at DESC) = 1)"""


def _text(json_path: str) -> str:
    return f"CASE WHEN json_type(doc, '{json_path}') = 'VARCHAR' THEN doc ->> '{json_path}' END"


def _json_matrix_sql(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') = 'ARRAY'
             AND list_has_all(['ARRAY'], json_type(doc, '$.{field}[*]'))
             AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                              json_type(doc, '$.{field}[*][*]'))
            THEN TRY_CAST(doc -> '$.{field}' AS DOUBLE[][]) END AS {field}"""


_EXPORTED_TAGS = ", ".join(
    f"'{field}': {_text(f'$.metadata.{field}')}" for field in TAG_FIELDS
)
_OID = _text('$._id."$oid"')

EXPORTED_CTE = f"""exported AS (
    SELECT * FROM (
        SELECT line_id, {_OID} AS oid, {_text("$.file_name")} AS file_name,
               {_json_matrix_sql("mfcc")}, {_json_matrix_sql("spectral_centroid")}, {_json_matrix_sql("zero_crossing_rate")},
               CASE WHEN json_type(doc, '$.metadata') = 'OBJECT'
                    THEN {{{_EXPORTED_TAGS}}} END AS metadata
        FROM (SELECT line_id, TRY_CAST(doc_json AS JSON) AS doc FROM feature_dump))
    WHERE oid <> '' AND file_name <> '' AND mfcc IS NOT NULL
      AND spectral_centroid IS NOT NULL AND zero_crossing_rate IS NOT NULL)"""
