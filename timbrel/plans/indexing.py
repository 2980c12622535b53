"""The persisted approximate nearest neighbour index, and the neighbour table derived from it.

``index`` holds one row per track: its id, its vector and its bucket in every tree. Its manifest
records the settings, a fingerprint of the tracks, the name of the trees table, and the search
budget with its measured recall and cost. The trees are written first, so readers never see a
partially written index.

``postings`` holds the vectors sorted by bucket, for lookups, and ``neighbours`` holds every track's
neighbour list. Both record the index state they were derived from. After a rebuild or an
interrupted run that state no longer matches, so they are treated as stale and recomputed.
"""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from timbrel.functions.arrow import to_matrix
from timbrel.functions.forest import Tree
from timbrel.functions.vectors import is_vector
from timbrel.operators.evaluation import compute_index_recall, overall_recall
from timbrel.operators.matching import Points, match_buckets, scan_buckets
from timbrel.operators.recommend import get_usable_tracks
from timbrel.operators.search import (
    NEIGHBOURS,
    SearchBudget,
    SearchSettings,
    calibrate,
    with_self_excluded,
    fit_trees,
    nearest_exact,
    assign_item_buckets,
    assign_query_buckets,
    backfill_short_lists,
    search_buckets,
)
from timbrel.session import (
    checkpoint,
    collect_within_limit,
    compute_fingerprint,
    create_local_dataframe,
)
from timbrel.sources.schemas import VECTOR_DIM
from timbrel.sources.versioned import VersionedTable

MAX_LOOKUP_QUERIES = 1024
# Scans skip whole Parquet pages, so a page should be about as small as a bucket.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}
_ENTRY_COLUMNS = ("id", "vector", "buckets")
_MATRIX_COLUMNS = ("centres", "pivots", "planes")
_TREE_SCHEMA = "tree_id int, depths array<bigint>, " + ", ".join(
    f"{name} array<array<double>>" for name in _MATRIX_COLUMNS
)


def save_neighbours(neighbour_lists: DataFrame, target: str) -> DataFrame:
    """Overwrite the ``neighbours`` table, which has one row per query, and read it back."""
    return VersionedTable(neighbour_lists.sparkSession, target, "neighbours").replace(
        neighbour_lists
    )


class TrackIndex:
    """The track index stored under ``target``. Nothing is cached in memory between calls."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.table = VersionedTable(spark, target, "index")
        self.postings = VersionedTable(
            spark, target, "postings", write_options=_SMALL_PAGE_OPTIONS
        )
        self.neighbours = VersionedTable(spark, target, "neighbours")

    def load_or_build(self, tracks: DataFrame, rebuild: bool = False, **options) -> str:
        """Index ``tracks`` unless the saved index already matches; return ``loaded`` or ``built``.

        ``options`` are passed to :class:`~timbrel.operators.search.SearchSettings`. Set
        ``rebuild`` when added tracks have outgrown the trees, which makes searches slower.
        """
        settings = SearchSettings(**options)
        count, total = compute_fingerprint(tracks, "id", "vector")
        cache_key = {
            "settings": asdict(settings),
            "n_tracks": count,
            "fingerprint": total,
        }
        if not rebuild and cache_key.items() <= self.table.facts().items():
            return "loaded"

        points = Points.of(
            with_self_excluded(tracks), settings.seed, count, settings.sample_size
        )
        trees, budget = [], SearchBudget()
        entries = points.rows.withColumn("buckets", array().cast("array<bigint>"))
        if count:
            trees = fit_trees(points, settings)
            budget = calibrate(trees, points, points, NEIGHBOURS, settings)
            entries = assign_item_buckets(points, trees).rows
        fit_metadata = {
            "trees": self._save_trees(trees),
            "fitted_on": count,
            "effort": budget._asdict(),
        }
        self.table.replace(entries.select(*_ENTRY_COLUMNS), **cache_key, **fit_metadata)
        self._renew_postings()
        return "built"

    def effort(self) -> SearchBudget:
        """Return the search budget, with the recall and cost measured at build time."""
        return SearchBudget(**self.table.facts()["effort"])

    def entries(self) -> DataFrame:
        """Return one row per track and tree: ``id``, ``tree_id`` and ``bucket``."""
        return self.table.read().select(
            "id", posexplode("buckets").alias("tree_id", "bucket")
        )

    def summary(self) -> DataFrame:
        """Return one row with the track, tree and entry counts of the saved index."""
        buckets_per_track = size("buckets")
        configured_trees = self.table.facts()["settings"]["n_trees"]
        return self.table.read().agg(
            F.count("*").alias("n_tracks"),
            coalesce(F.max(buckets_per_track), lit(configured_trees)).alias("n_trees"),
            coalesce(F.sum(buckets_per_track), lit(0)).alias("n_entries"),
        )

    def points(self, n_trees: int | None = None) -> Points:
        """Return the tracks with their buckets in up to ``n_trees`` trees, excluding self-matches."""
        rows = self.table.read().withColumn("excluded", array("id"))
        if n_trees is not None:
            rows = rows.withColumn("buckets", F.slice("buckets", 1, n_trees))
        return self._sampled(rows, self.table.facts()["n_tracks"])

    def trees(self) -> list[Tree]:
        """Load the saved trees, which assign new vectors to buckets."""
        trees_df = VersionedTable(
            self.spark, self.target, self.table.facts()["trees"]
        ).read()
        return [
            Tree(
                tree_id=row["tree_id"].as_py(),
                depths=row["depths"].values.to_numpy(),
                **{name: to_matrix(row[name].values) for name in _MATRIX_COLUMNS},
            )
            for row in trees_df.toArrow().sort_by("tree_id").to_struct_array()
        ]

    def search(
        self, queries: DataFrame, k: int = NEIGHBOURS, max_excluded: int = 1
    ) -> DataFrame:
        """Return neighbour lists for ``queries``. A small batch reads only the buckets it probes."""
        budget = self.effort()
        local_queries = collect_within_limit(queries, MAX_LOOKUP_QUERIES)
        if not budget.n_trees:
            return nearest_exact(self.table.read(), queries, k, max_excluded)
        query_points = (
            self._sampled(queries)
            if local_queries is None
            else Points(queries, len(local_queries), local_queries)
        )
        query_points = assign_query_buckets(
            query_points, self.trees()[: budget.n_trees], budget.probes
        )
        if not local_queries or not self._is_current(self.postings):
            return search_buckets(
                query_points, self.points(budget.n_trees), k, max_excluded
            )
        matches = scan_buckets(query_points, self.postings.read(), k)
        return backfill_short_lists(
            matches, query_points, self.table.read(), k, max_excluded
        )

    def measure_recall(self, requests: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
        """Write ``recall`` per requested track, and aggregate recall and cost to ``overall_recall``."""
        table = VersionedTable(self.spark, self.target, "recall")
        per_query = table.replace(compute_index_recall(self.points(), requests, k))
        VersionedTable(self.spark, self.target, "overall_recall").replace(
            overall_recall(per_query)
        )
        return per_query

    def write_neighbours(self, k: int = NEIGHBOURS) -> DataFrame:
        """Write every indexed track's neighbours, using the budget calibrated for the target recall."""
        budget = self.effort()
        points = self.points(budget.n_trees)
        query_points = assign_query_buckets(
            points, self.trees()[: budget.n_trees], budget.probes
        )
        return self.neighbours.replace(
            search_buckets(query_points, points, k), k=k, index=self._state()
        )

    def add(self, tracks: DataFrame) -> int:
        """Index the ``tracks`` that are new, update ``neighbours``, and return the number added.

        Regardless of batch size, new tracks are bucketed with the saved trees and searched against
        all tracks. Existing tracks are searched against new ones only; changed lists are upserted.
        """
        neighbour_lists, k = self._current_lists()
        facts = self.table.facts()
        budget = self.effort()
        trees = self.trees()
        new_tracks = checkpoint(
            with_self_excluded(tracks.join(self.table.read(), "id", "anti"))
        )
        count, total = compute_fingerprint(new_tracks, "id", "vector")
        if count and not trees:
            self.load_or_build(new_tracks, **facts["settings"])
            self.write_neighbours(k)
        elif count:
            existing_points = assign_query_buckets(
                self.points(), trees[: budget.n_trees], budget.probes
            )
            new_points = assign_item_buckets(self._sampled(new_tracks, count), trees)
            self.table.append(
                new_points.rows.select(*_ENTRY_COLUMNS),
                **_update_fingerprint(facts, count, total),
            )
            self.postings.append(
                self._postings_of(self.table.last_written()), index=self._state()
            )
            if existing_points.count > k:
                updates = _merge_improved_lists(
                    neighbour_lists,
                    match_buckets(existing_points, new_points, k, max_excluded=1),
                    k,
                )
            else:
                # Existing lists have fewer than k neighbours, and bucket matches might not fill them.
                updates = self._search_thoroughly(existing_points, k)
            updates = updates.unionByName(self._search_thoroughly(new_points, k))
            self.neighbours.upsert(updates, ["query_id"], k=k, index=self._state())
        return count

    def withdraw(self, ids: DataFrame) -> int:
        """Delete tracks by ``id``, recompute affected neighbour lists, and return the number deleted.

        Lists that reference no deleted track are unchanged, and unknown ids are ignored.
        """
        neighbour_lists, k = self._current_lists()
        facts = self.table.facts()
        indexed = self.table.read()
        deleted = checkpoint(indexed.join(ids.select("id").distinct(), "id", "semi"))
        count, total = compute_fingerprint(deleted, "id", "vector")
        if not count:
            return 0
        remaining = self.table.replace(
            indexed.join(deleted, "id", "anti"),
            **_update_fingerprint(facts, -count, -total),
        )
        self._renew_postings()

        neighbour_pairs = neighbour_lists.select(
            "query_id", explode("neighbours.id").alias("id")
        )
        affected_ids = neighbour_pairs.join(deleted, "id", "semi").select(
            col("query_id").alias("id")
        )
        stale_ids = checkpoint(affected_ids.union(deleted.select("id")).distinct())
        queries = self._sampled(
            checkpoint(with_self_excluded(remaining.join(stale_ids, "id", "semi")))
        )
        unchanged_lists = neighbour_lists.join(
            stale_ids.toDF("query_id"), "query_id", "anti"
        )
        updated_lists = unchanged_lists.unionByName(self._search_thoroughly(queries, k))
        self.neighbours.replace(updated_lists, k=k, index=self._state())
        return count

    def _search_thoroughly(self, queries: Points, k: int) -> DataFrame:
        """Search all trees, because the budget was not calibrated for these queries."""
        query_points = assign_query_buckets(queries, self.trees(), self.effort().probes)
        return search_buckets(query_points, self.points(), k)

    def _sampled(self, rows: DataFrame, count: int | None = None) -> Points:
        return Points.of(rows, self.table.facts()["settings"]["seed"], count)

    def _state(self) -> list:
        facts = self.table.facts()
        return [facts["trees"], facts["n_tracks"], facts["fingerprint"]]

    def _is_current(self, derived_table: VersionedTable) -> bool:
        return derived_table.facts().get("index") == self._state()

    def _current_lists(self) -> tuple[DataFrame, int]:
        """Refresh both derived tables if stale; return the neighbour lists and their ``k``."""
        self._renew_postings()
        k = self.neighbours.facts().get("k", NEIGHBOURS)
        is_current = self._is_current(self.neighbours)
        return self.neighbours.read() if is_current else self.write_neighbours(k), k

    def _renew_postings(self) -> None:
        if not self._is_current(self.postings):
            self.postings.replace(
                self._postings_of(self.table.read()), index=self._state()
            )

    def _postings_of(self, entries: DataFrame) -> DataFrame:
        searched_buckets = F.slice("buckets", 1, self.effort().n_trees)
        postings = entries.select(
            explode(searched_buckets).alias("bucket"), "id", "vector"
        )
        return postings.orderBy("bucket", "id")

    def _save_trees(self, trees: list[Tree]) -> str:
        table_name = f"trees/{uuid.uuid4().hex}"
        rows = [
            tree._asdict()
            | {field: list(getattr(tree, field)) for field in _MATRIX_COLUMNS}
            for tree in trees
        ]
        table = VersionedTable(self.spark, self.target, table_name)
        table.replace(
            create_local_dataframe(self.spark, rows, _TREE_SCHEMA).coalesce(1)
        )
        return table_name


def index_embeddings(embeddings: DataFrame, target: str, **options) -> TrackIndex:
    """Load or build the index of ``embeddings``; quarantine invalid rows in ``unusable_embeddings``."""
    index = TrackIndex(embeddings.sparkSession, target)
    index.load_or_build(get_usable_tracks(embeddings), **options)
    unusable = embeddings.filter(~is_vector("embedding", VECTOR_DIM))
    fingerprint = list(compute_fingerprint(unusable, to_json(struct("*"))))
    table = VersionedTable(embeddings.sparkSession, target, "unusable_embeddings")
    if table.facts().get("identity") != fingerprint:
        has_expected_dim = array_size("embedding") == VECTOR_DIM
        reason = when(has_expected_dim, "not_finite").otherwise("wrong_width")
        table.replace(unusable.withColumn("reason", reason), identity=fingerprint)
    return index


def _update_fingerprint(facts: dict, count: int, total: int) -> dict:
    """Return the index metadata with count and fingerprint deltas applied (negative for deletes)."""
    updates = {
        "n_tracks": facts["n_tracks"] + count,
        "fingerprint": facts["fingerprint"] + total,
    }
    return facts | updates


def _merge_improved_lists(
    neighbour_lists: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    existing = coalesce("neighbours", array())
    merged = F.slice(sort_array(array_union(existing, "offered")), 1, k)
    joined = candidates.toDF("query_id", "offered").join(
        neighbour_lists, "query_id", "left"
    )
    return joined.filter(merged != existing).select(
        "query_id", merged.alias("neighbours")
    )
