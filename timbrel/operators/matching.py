"""Join strategies for nearest-neighbour search: broadcast scans and a bucket join.

No strategy materializes all query-item pairs. Queries and items are compared in blocks of bounded
size, with one matrix product per block, and a task emits only the block's top ``k`` rows per query.

Both sides have a unique ``id`` and a finite ``vector`` of the same width. Queries may have
``excluded``, a list of item ids. The result has one row per query with at least one match:
``query_id`` and ``neighbours``, a sorted array of ``(distance, id)``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from timbrel.functions.arrow import flatten_values, to_matrix
from timbrel.functions.neighbours import merge_top_k, closest
from timbrel.operators.ordering import top_n_per_key
from timbrel.session import arrow_schema, create_local_dataframe

TILE_ROWS = 16_384
# A zero vector is equidistant from all items, so its bucket holds the items with the lowest ids.
ZERO_VECTOR_BUCKET = -1
SAMPLE_SIZE = 8192
_MIN_SAMPLE = 1024
_MAX_SAMPLE_VALUES = 1 << 23
_MIN_SAMPLE_HITS = 3
_MAX_PUSHDOWN_RANGES = 64
_QUERY_COLUMNS = ("id", "vector", "excluded", "buckets")


@dataclass(frozen=True)
class Points:
    """One side of a search, with its row count and a bounded, order-independent sample."""

    rows: DataFrame
    count: int
    sample: pa.Table

    @classmethod
    def of(
        cls,
        df: DataFrame,
        seed: int,
        count: int | None = None,
        sample_size: int = SAMPLE_SIZE,
    ) -> "Points":
        """Sample ``df`` by id hash, and count its rows unless ``count`` is given.

        The sample grows if the table is so large that ``sample_size`` rows would miss skewed
        buckets, but is capped at about eight million values regardless of vector width.
        """
        count = df.count() if count is None else count
        target_rows = max(
            min(max(count // 4, _MIN_SAMPLE), sample_size), 4 * count // TILE_ROWS
        )
        max_rows = _MAX_SAMPLE_VALUES / (size("vector") + 10)
        fraction = least(lit(target_rows), max_rows) / max(count, 1)
        uniform_hash = shiftrightunsigned(xxhash64("id", lit(seed)), 11) / 2.0**53
        sample = (
            df.withColumn("_draw", uniform_hash)
            .filter(col("_draw") < fraction)
            .toArrow()
        )
        return cls(df, count, sample.sort_by("_draw").drop_columns("_draw"))

    def all_buckets(self) -> np.ndarray | None:
        """Return the distinct assigned buckets, or None if the sample is partial or empty."""
        is_fully_sampled = self.sample.num_rows == self.count > 0
        return (
            np.unique(flatten_values(self.sample["buckets"]))
            if is_fully_sampled
            else None
        )

    def placed(self, place: Callable[..., pa.Array], *columns: str) -> "Points":
        """Return a copy with a ``buckets`` list, computed by applying ``place`` to ``columns``."""
        bucketed = self.rows.withColumn(
            "buckets", arrow_udf(place, "array<bigint>")(*columns)
        )
        sample = {
            name: self.sample[name].combine_chunks()
            for name in self.sample.column_names
        }
        if self.count:
            sample["buckets"] = place(*(sample[column] for column in columns))
        return Points(bucketed, self.count, pa.table(sample))

    def distinct_sample(self) -> pa.Table:
        """Return the sample deduplicated by vector."""
        first_indices = np.unique(
            to_matrix(self.sample["vector"]), axis=0, return_index=True
        )[1]
        return self.sample.take(np.sort(first_indices))

    def crowded_buckets(self, sample: pa.Table) -> dict[int, int]:
        """Estimate the number of tiles needed for each bucket that exceeds one tile."""
        buckets, counts = np.unique(
            flatten_values(sample["buckets"]), return_counts=True
        )
        n_tiles = np.ceil(
            counts * (self.count / self.sample.num_rows / TILE_ROWS)
        ).astype(int)
        is_skewed = (n_tiles > 1) & (counts >= _MIN_SAMPLE_HITS)
        return dict(zip(buckets[is_skewed].tolist(), n_tiles[is_skewed].tolist()))


def scan_items(
    queries: pa.Table,
    id_type: DataType,
    items: DataFrame,
    k: int,
    with_vectors: bool = False,
) -> DataFrame:
    """Find exact neighbours by broadcasting a bounded query table and scanning the items once."""
    schema = _hit_schema(id_type, items.schema, with_vectors)

    def search_blocks(
        blocks: Iterator[pa.Table], query_table: pa.Table
    ) -> Iterator[pa.Table]:
        indexed = query_table.drop_columns("id").append_column(
            "id", [np.arange(len(query_table))]
        )
        top_k = []
        for block in blocks:
            top_k = [
                merge_top_k(pa.concat_tables([*top_k, closest(indexed, block, k)]), k)
            ]
        for hits in top_k:
            yield hits.set_column(
                0, "query_id", query_table["id"].take(hits["query_id"])
            )

    return merge_top_k_hits(
        _broadcast_scan(items.select("id", "vector"), queries, search_blocks, schema), k
    )


def scan_queries(
    queries: DataFrame,
    items: pa.Table,
    item_schema: StructType,
    k: int,
    with_vectors: bool = False,
) -> DataFrame:
    """Find exact neighbours by broadcasting a bounded item table and scanning the queries once."""
    schema = _hit_schema(queries.schema["id"].dataType, item_schema, with_vectors)

    def search_blocks(
        blocks: Iterator[pa.Table], item_table: pa.Table
    ) -> Iterator[pa.Table]:
        return (closest(block, item_table, k) for block in blocks)

    return merge_top_k_hits(_broadcast_scan(queries, items, search_blocks, schema), k)


def scan_buckets(queries: Points, postings: DataFrame, k: int) -> DataFrame:
    """Like :func:`match_buckets` for fully sampled queries, but without shuffling any vectors.

    ``postings`` has one row per item and ``bucket``. If it is stored sorted by bucket, predicate
    pushdown lets the scan skip the buckets that no query probes.
    """

    def search_blocks(
        blocks: Iterator[pa.Table], query_table: pa.Table
    ) -> Iterator[pa.Table]:
        query_indices = pc.list_parent_indices(query_table["buckets"])
        probes = flatten_values(query_table["buckets"])
        for block in blocks:
            buckets = block["bucket"].to_numpy()
            for bucket in np.unique(buckets):
                bucket_queries = query_table.take(
                    query_indices.filter(probes == bucket)
                )
                yield closest(bucket_queries, block.filter(buckets == bucket), k)

    # Parquet skips pages for each range predicate, but only uses the min and max of an IN list.
    probed_buckets = queries.all_buckets()
    ranges = np.array_split(
        probed_buckets, min(len(probed_buckets), _MAX_PUSHDOWN_RANGES)
    )
    candidates = postings.filter(
        " OR ".join(f"bucket BETWEEN {r[0]} AND {r[-1]}" for r in ranges)
    )
    candidates = candidates.filter(f"bucket IN ({', '.join(map(str, probed_buckets))})")
    schema = _hit_schema(
        queries.rows.schema["id"].dataType, postings.schema, with_vectors=False
    )
    return merge_top_k_hits(
        _broadcast_scan(candidates, queries.sample, search_blocks, schema), k
    )


def match_buckets(
    queries: Points,
    items: Points,
    k: int,
    max_excluded: int,
    with_vectors: bool = False,
) -> DataFrame:
    """Find each query's nearest neighbours among the items that share one of its ``buckets``.

    A bucket that is skewed on either side is split into tiles, and each query-item pair in
    the bucket is compared in exactly one tile.
    """
    probes = queries.rows.select(
        *(c for c in queries.rows.columns if c in _QUERY_COLUMNS)
    )
    probes = _explode_buckets(probes)
    probed_buckets = queries.all_buckets() if queries.count < items.count else None
    candidates = _select_candidates(items, k + max_excluded, probed_buckets)

    group_keys = ["bucket"]
    grid = _plan_tile_grid(queries, items)
    if grid is not None:
        probes = _assign_tiles(probes, grid, own="query", other="item")
        candidates = _assign_tiles(candidates, grid, own="item", other="query")
        group_keys += ["query_tile", "item_tile"]

    schema = _hit_schema(probes.schema["id"].dataType, candidates.schema, with_vectors)
    pa_schema = arrow_schema(schema)

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if tile_queries.num_rows == 0 or tile_items.num_rows == 0:
            return pa_schema.empty_table()
        return (
            closest(tile_queries, tile_items, k).select(pa_schema.names).cast(pa_schema)
        )

    # Both sides may share lineage; toDF re-aliases one side to avoid ambiguous column references.
    tiles = probes.groupBy(*group_keys).cogroup(
        candidates.toDF(*candidates.columns).groupBy(*group_keys)
    )
    return merge_top_k_hits(tiles.applyInArrow(search_tile, schema), k)


def merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Deduplicate ``(query_id, distance, id)`` rows and collect the top ``k`` for each query."""
    rank_sql = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY distance, id) AS place"
    )
    fields = "distance, id, vector" if "vector" in hits.columns else "distance, id"
    neighbours = expr(f"sort_array(collect_set(struct({fields}))) AS neighbours")
    return (
        hits.selectExpr("*", rank_sql)
        .filter(f"place <= {k:d}")
        .groupBy("query_id")
        .agg(neighbours)
    )


def _broadcast_scan(
    df: DataFrame, small_table: pa.Table, search_fn: Callable, schema: StructType
) -> DataFrame:
    spark = df.sparkSession
    pa_schema = arrow_schema(schema)
    if small_table.num_rows == 0:
        return spark.createDataFrame(pa_schema.empty_table(), schema)
    broadcast_table = spark.sparkContext.broadcast(small_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in search_fn(map(pa.table, batches), broadcast_table.value):
            yield from hits.select(pa_schema.names).cast(pa_schema).to_batches()

    return df.mapInArrow(search_partition, schema)


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", explode("buckets")).drop("buckets")


def _select_candidates(
    items: Points, top_n: int, probed_buckets: np.ndarray | None
) -> DataFrame:
    """Return one row per item and bucket for items that could be in any query's ``top_n``.

    Among identical vectors only the lowest ids qualify, so large groups of duplicates shrink to
    a few rows. If ``probed_buckets`` is given, other buckets are filtered out before the shuffle.
    """

    def limit_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        if items.count <= TILE_ROWS:
            return df
        return top_n_per_key(df, [*keys, xxhash64("vector"), "vector"], ["id"], top_n)

    df = items.rows.select("id", "vector", "buckets")
    if probed_buckets is None:
        candidates = _explode_buckets(limit_duplicates(df))
    else:
        bucket_keys = broadcast(
            df.sparkSession.createDataFrame(pa.table({"bucket": probed_buckets}))
        )
        candidates = limit_duplicates(
            _explode_buckets(df).join(bucket_keys, "bucket", "semi"), "bucket"
        )
        if ZERO_VECTOR_BUCKET not in probed_buckets:
            return candidates
    lowest_id_items = df.drop("buckets").orderBy("id").limit(top_n)
    return candidates.unionByName(
        lowest_id_items.withColumn("bucket", lit(ZERO_VECTOR_BUCKET))
    )


def _hit_schema(
    id_type: DataType, item_schema: StructType, with_vectors: bool
) -> StructType:
    item_columns = ("id", "vector") if with_vectors else ("id",)
    return StructType(
        [StructField("query_id", id_type), StructField("distance", DoubleType())]
        + [StructField(name, item_schema[name].dataType) for name in item_columns]
    )


def _plan_tile_grid(queries: Points, items: Points) -> DataFrame | None:
    """Return per-side tile counts for skewed buckets, or None. Sample sizes bound the row count."""
    query_tiles = queries.crowded_buckets(queries.sample)
    item_tiles = items.crowded_buckets(items.distinct_sample())
    rows = [
        {
            "bucket": b,
            "query_tiles": query_tiles.get(b, 1),
            "item_tiles": item_tiles.get(b, 1),
        }
        for b in query_tiles | item_tiles
    ]
    schema = "bucket bigint, query_tiles int, item_tiles int"
    return (
        create_local_dataframe(items.rows.sparkSession, rows, schema) if rows else None
    )


def _assign_tiles(df: DataFrame, grid: DataFrame, own: str, other: str) -> DataFrame:
    """Salt each row with one ``own`` tile and replicate it across all ``other`` tiles."""
    own_tiles, other_tiles = (
        coalesce(f"{side}_tiles", lit(1)) for side in (own, other)
    )
    return df.join(broadcast(grid), "bucket", "left").select(
        *df.columns,
        pmod(F.hash("id"), own_tiles).alias(f"{own}_tile"),
        explode(sequence(lit(0), other_tiles - 1)).alias(f"{other}_tile"),
    )
