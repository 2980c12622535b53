"""Exact k-nearest-neighbour search for every vector in a table, for all widths in one plan.

Vectors are sorted by a locality-sensitive key and packed into blocks of bounded size. A search
within each block gives an upper bound on each vector's k-th neighbour distance. The block is then
summarised by a few bounding balls, and by a margin: a high quantile of its distance bounds.

Distance is symmetric, so for each pair of blocks one acts as the target (``host``) of a two-way
(``mutual``) comparison. The source block sends it one packed row with only the vectors that are
within their own bound, or the target's margin, of one of its balls. Only the target's few queries
whose bound exceeds its margin are shuffled in the opposite direction.

On unclustered data few vectors are pruned and the computation is quadratic, as for any exact
search. Each vector is then shuffled to half of the blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from timbrel.functions.arrow import to_lists, to_matrix, to_ragged_lists
from timbrel.functions.neighbours import directions
from timbrel.functions.screening import knn_within_block, knn_between_blocks
from timbrel.functions.vectors import DISTANCE_DECIMALS, all_finite
from timbrel.operators.matching import merge_top_k_hits
from timbrel.operators.ordering import top_n_per_key, number_rows
from timbrel.operators.search import NEIGHBOURS
from timbrel.session import arrow_schema, checkpoint

BLOCK_ROWS = 16_384
_BLOCK_VALUES = 1 << 21
_NUM_BALLS = 64
# If the margin covered every bound, a single outlier could cause whole blocks to be shuffled.
_MARGIN_SHARE = 0.95
_DISTANCE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS
_DEDUP_KEY = ["digest", "vector"]


def find_exact_neighbours(
    vectors: DataFrame, k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each finite ``vector``'s ``k`` nearest neighbours of equal width, breaking ties by ``id``.

    The result has ``query_id`` and ``neighbours``, and does not depend on ``block_rows``. Duplicate
    vectors share one search result, and only their ``k + 1`` lowest ids can appear as neighbours.
    """
    valid = vectors.select("id", "vector").filter(all_finite("vector"))
    valid = valid.withColumn("digest", xxhash64("vector"))
    candidates = top_n_per_key(valid, _DEDUP_KEY, ["id"], k + 1, rank="copy")
    dedup_window = Window.partitionBy(*_DEDUP_KEY).orderBy("id")
    dedup_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_columns = {
        "first": first("id").over(dedup_window),
        "copies": count("*").over(dedup_window),
    }
    sort_columns = {
        "width": size("vector"),
        "locality": arrow_udf(_locality_sort_key, "long")("vector"),
    }
    candidates = checkpoint(
        candidates.withColumns(dedup_columns).withColumns(sort_columns)
    )
    hits = _search_blocks(_pack_blocks(candidates, block_rows), k + 1)

    neighbour_lists = _propagate_lists_to_duplicates(
        merge_top_k_hits(hits, k + 1).toDF("first", "neighbours"), candidates, valid, k
    )
    without_self = F.slice(
        F.filter("neighbours", lambda entry: entry["id"] != col("id")), 1, k
    )
    return (
        neighbour_lists.select("id", without_self)
        .toDF("query_id", "neighbours")
        .filter(size("neighbours") > 0)
    )


def _propagate_lists_to_duplicates(
    neighbour_lists: DataFrame, candidates: DataFrame, valid: DataFrame, k: int
) -> DataFrame:
    """Return each valid row's ``id`` with the ``neighbours`` of its vector's ``first`` occurrence.

    Candidates are joined by id. Only vectors with more than ``k`` occurrences can have rows missing
    from ``candidates``, so only those are shuffled again for a join on the vector itself.
    """
    frequent_key = when(col("copy") > k, struct(*_DEDUP_KEY)).alias("frequent")
    joined = checkpoint(
        candidates.select("id", "first", "copies", frequent_key).join(
            neighbour_lists, "first"
        )
    )
    by_id = joined.filter(col("copies") <= k).select("id", "neighbours")
    by_vector = joined.filter(col("frequent").isNotNull()).select(
        "frequent.*", "neighbours"
    )
    if by_vector.isEmpty():
        return by_id
    return by_id.union(valid.join(by_vector, _DEDUP_KEY).select("id", "neighbours"))


def _locality_sort_key(vectors: pa.Array) -> pa.Array:
    """Compute a locality-sensitive hash for sorting, with one bit per fixed random hyperplane."""
    widths = vectors.value_lengths().to_numpy()
    keys = np.zeros(len(vectors), np.int64)
    for width in np.unique(widths):
        hyperplanes = np.random.default_rng(width).normal(size=(width, 48))
        sign_bits = directions(vectors.filter(widths == width)) @ hyperplanes > 0
        keys[widths == width] = sign_bits @ (1 << np.arange(48))
    return pa.array(keys)


def _pack_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Pack vectors into one row of ``members`` per ``width`` and zero-based ``block``."""
    block_size = least(lit(block_rows), ceil(_BLOCK_VALUES / col("width")))
    # Number rows globally: numbering per width would add a shuffle, and there are few widths.
    sort_columns = ["width", "locality", "id"]
    numbered = number_rows(
        candidates.select(*sort_columns, "vector"), "place", sort_columns
    )
    offsets = numbered.groupBy("width").agg(F.min("place").alias("start"))
    block = floor((col("place") - col("start")) / block_size).alias("block")
    blocks = numbered.join(broadcast(offsets), "width").groupBy("width", block)
    return blocks.agg(collect_list(struct("id", "vector")).alias("members"))


def _search_blocks(packed: DataFrame, k: int) -> DataFrame:
    """Return (``query_id``, ``distance``, ``id``) rows that include each member's top ``k``."""
    members_type = packed.schema["members"].dataType
    id_type = members_type.elementType["id"].dataType.simpleString()
    hits_ddl = (
        f"hits array<struct<query_id: {id_type}, distance: double, id: {id_type}>>"
    )
    block_ddl = f"members {members_type.simpleString()}, bounds array<double>"

    def summarise_block(row: pa.StructScalar) -> dict[str, pa.Array]:
        table = pa.Table.from_struct_array(row["members"].values)
        hits = knn_within_block(table, k)
        distances = hits["distance"].to_numpy().reshape(len(table), -1)
        bounds = (
            distances.max(axis=1) if len(table) >= k else np.full(len(table), np.inf)
        )
        centres, radii = _compute_bounding_balls(directions(table["vector"]))
        summary = {
            "centres": to_lists(centres),
            "radii": radii,
            "hits": _as_structs(hits),
        }
        return summary | {"members": row["members"].values, "bounds": bounds}

    def prune_members(row: pa.StructScalar) -> dict[str, pa.Array]:
        members = row["members"].values
        bounds = row["bounds"].values.to_numpy()
        distances = _pairwise_distances(
            directions(members.field("vector")), to_matrix(row["centres"].values)
        )
        distances = (distances - row["radii"].values.to_numpy()).min(
            axis=1
        ) - _DISTANCE_TOLERANCE
        if row["mutual"].as_py():
            in_range = distances <= np.maximum(bounds, row["host_margin"].as_py())
        else:
            in_range = (distances <= bounds) & (bounds > row["margin"].as_py())
        return {"members": members.filter(in_range), "bounds": bounds[in_range]}

    def search_block_pair(row: pa.StructScalar) -> dict[str, pa.Array]:
        source, target = (
            pa.Table.from_struct_array(row[n].values) for n in ("guests", "members")
        )
        source_bounds, target_bounds = (
            row[n].values.to_numpy() for n in ("guest_bounds", "bounds")
        )
        is_query = row["mutual"].as_py() & (target_bounds <= row["margin"].as_py())
        hits = knn_between_blocks(
            source, source_bounds, target, np.where(is_query, target_bounds, np.nan), k
        )
        return {"hits": _as_structs(hits)}

    summary_ddl = (
        f"{block_ddl}, centres array<array<double>>, radii array<double>, {hits_ddl}"
    )
    summaries = _map_blocks(packed, summarise_block, ["width", "block"], summary_ddl)
    margin = get(sort_array("bounds"), (size("bounds") * _MARGIN_SHARE).cast("int"))
    blocks = checkpoint(summaries.withColumn("margin", margin))
    # Both joins use the same projection, so they share one shuffle.
    block_contents = blocks.select("width", "block", "members", "bounds", "margin")
    last_blocks = blocks.groupBy("width").agg(F.max("block").alias("last"))
    # Alternate the direction so that each block is the target of half of its two-way comparisons.
    is_mutual = (col("block") > col("host")) == ((col("block") + col("host")) % 2 == 1)
    block_pairs = (
        blocks.selectExpr(
            "width", "block AS host", "centres", "radii", "margin AS host_margin"
        )
        .join(last_blocks, "width")
        .repartition("width", "host")
        .withColumn("block", explode(sequence(lit(0), "last")))
        .filter(col("block") != col("host"))
        .join(block_contents, ["width", "block"])
        .withColumn("mutual", is_mutual)
    )
    pruned = _map_blocks(
        block_pairs, prune_members, ["width", "host", "mutual"], block_ddl
    )
    pruned = pruned.toDF("width", "block", "mutual", "guests", "guest_bounds")
    comparisons = pruned.filter(size("guests") > 0).join(
        block_contents, ["width", "block"]
    )
    cross_block_hits = _map_blocks(comparisons, search_block_pair, ["width"], hits_ddl)
    return cross_block_hits.select(inline("hits")).union(blocks.select(inline("hits")))


def _map_blocks(
    rows: DataFrame, lists_of: Callable, keep: list[str], columns: str
) -> DataFrame:
    """Apply ``lists_of`` to each row to produce the array ``columns``, passing ``keep`` through."""
    schema = f"{rows.select(*keep).schema.toDDL()}, {columns}"
    batch_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, row in enumerate(batch.to_struct_array()):
                computed = {
                    name: to_ragged_lists(v, [len(v)])
                    for name, v in lists_of(row).items()
                }
                passthrough = {
                    name: batch[name][row_idx : row_idx + 1] for name in keep
                }
                yield pa.record_batch(passthrough | computed).select(
                    batch_schema.names
                ).cast(batch_schema)

    return rows.mapInArrow(process_batches, schema)


def _compute_bounding_balls(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and radii of balls that cover the points, using farthest-point clustering."""
    min_distances = np.full(len(points), np.inf)
    labels = np.zeros(len(points), int)
    for label in range(min(_NUM_BALLS, len(points))):
        distances = _pairwise_distances(points, points[[min_distances.argmax()]])[:, 0]
        labels[distances < min_distances] = label
        min_distances = np.minimum(min_distances, distances)
    clusters = [points[labels == label] for label in np.unique(labels)]
    radii = [
        np.linalg.norm(cluster - cluster.mean(axis=0), axis=1).max()
        for cluster in clusters
    ]
    return np.array([cluster.mean(axis=0) for cluster in clusters]), np.array(radii)


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _as_structs(hits: pa.Table) -> pa.Array:
    return (
        hits.select(["query_id", "distance", "id"]).to_struct_array().combine_chunks()
    )
