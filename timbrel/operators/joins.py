"""Joins that choose their strategy from row counts measured at runtime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from timbrel.session import collect_within_limit

MAX_BROADCAST_KEYS = 1_000_000
MAX_BATCH_KEYS = 100_000
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 4096


def filter_by_keys(df: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, or anti-join if ``keep`` is false.

    Intended for rows that are expensive to shuffle, such as audio. The keys are counted and
    broadcast if small enough, which avoids shuffling ``df``; otherwise both sides are shuffled.
    """
    n_keys = keys.count()
    if n_keys == 0:
        return df.limit(0) if keep else df
    right = broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys
    return df.join(right, keys.columns, "semi" if keep else "anti").select(*df.columns)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner- or left-join a micro-batch with a large ``lookup`` that has one row per key.

    Adaptive query execution does not apply to stateful streams, so key counts are computed here.
    If the batch has few keys, they are broadcast to prefilter the lookup. Up to ``MAX_HOT_KEYS``
    hot keys use a broadcast join; all other keys use a shuffle join.
    """
    key_counts = facts.groupBy(key).count()
    if (local_counts := collect_within_limit(key_counts, MAX_BATCH_KEYS)) is not None:
        key_counts = facts.sparkSession.createDataFrame(local_counts, key_counts.schema)
        lookup = lookup.join(broadcast(key_counts), key, "semi")
    hot_key_counts = key_counts.filter(col("count") > hot_key_rows).orderBy(
        desc("count")
    )
    hot_keys = [row[key] for row in hot_key_counts.take(MAX_HOT_KEYS)]
    if not hot_keys:
        return facts.join(lookup, key, how)
    is_hot = col(key).isNull() | col(key).isin([k for k in hot_keys if k is not None])
    hot_joined = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, how)
    return hot_joined.unionByName(facts.filter(~is_hot).join(lookup, key, how))
