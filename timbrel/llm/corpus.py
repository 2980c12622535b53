"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    desc,
    get,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from timbrel.operators.ordering import top_n_per_key
from timbrel.session import checkpoint, default_settings

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Every running task holds each text batch twice off-heap and twice in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with ``text`` as UTF-8 bytes. Other columns are ignored.

    Null text is treated as empty, and rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the lexicographically greatest text. The ids are checked first, to avoid
    shuffling the texts when there are no duplicates.
    """
    df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text")
    )
    df = df.filter(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return df
    return settle(top_n_per_key(df, ["doc_id"], [desc("text")]))


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up upstream shuffle files.

    Otherwise the files stay on executor disks until a later garbage collection, and a multi-step
    job needs disk space for all of its shuffles at once.
    """
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        # Spark fixes the shuffle cleanup mode when a DataFrame is created, so create a new one.
        return checkpoint(rows.select("*"))


def aggregate_with_own_shuffle(
    rows: DataFrame, key_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``key_cols`` without sharing a shuffle with an upstream or downstream join.

    Adaptive query execution (AQE) only splits a skewed join key if no other operator relies on the
    join's shuffles. Grouping by a struct of the key stops Spark from reusing the partitioning.
    """
    grouped = rows.groupBy(struct(*key_cols).alias("whole_key")).agg(*agg_exprs)
    return grouped.select("whole_key.*", *grouped.columns[1:])


def salt_by_weight(
    rows: DataFrame,
    key_cols: list[str],
    hash_col: str,
    weight: Column,
    bucket_weight: int,
) -> DataFrame:
    """Salt each key's rows into buckets with a total weight of about ``bucket_weight``.

    Adds ``lanes``, the key's bucket count, and ``lane``, the row's bucket, derived from
    ``hash_col``. Weights are partially aggregated before the shuffle and AQE splits the join on a
    skewed key, so no task has to process a whole group.
    """
    bucket_counts = aggregate_with_own_shuffle(
        rows, key_cols, ceil(F.sum(weight) / bucket_weight).alias("lanes")
    )
    return rows.join(bucket_counts, key_cols).withColumn(
        "lane", pmod(xxhash64(hash_col), "lanes")
    )


def count_at_most(
    sorted_array: Column, start: Column, size: int, value: Column
) -> Column:
    """Count the elements <= ``value`` in ``sorted_array[start : start + size]`` by binary search."""

    def advance(count: Column, step: Column) -> Column:
        can_advance = (count + step <= size) & (
            get(sorted_array, start + count + step - 1) <= value
        )
        return when(can_advance, count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(max(size, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def constant_array(values: list[int]) -> Column:
    """Embed a non-empty list in the plan as one constant instead of one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
