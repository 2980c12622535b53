"""Top-N selection and row numbering that avoid sending a large group to a single task."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from timbrel.session import arrow_schema, checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str | Column],
    order_by: Sequence[str | Column],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in column ``rank`` if given.

    Spark also applies the limit before the shuffle, so even a hot key shuffles at most
    ``count`` rows per input partition.
    """
    rank_col = rank or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    top_rows = ranked.filter(col(rank_col) <= count)
    return top_rows if rank else top_rows.drop(rank_col)


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index ``name``, ordered by ``order_by`` in each ``within`` group.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition is
    numbered independently, then offset by the group's row count in earlier partitions. The
    checkpoint pins the partition boundaries, which Spark chooses by random sampling.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    if within:
        local_index = (
            row_number().over(Window.partitionBy("_range", *within).orderBy(*order_by))
            - 1
        )
    else:
        partitioned = partitioned.sortWithinPartitions(*order_by)
        local_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    numbered = checkpoint(partitioned.withColumn(name, local_index.cast("bigint")))
    numbered = numbered.withColumn("_group", struct(*within) if within else lit(0))
    return (
        numbered.join(
            broadcast(_range_offsets(numbered, name)), ["_range", "_group"], "left"
        )
        .withColumn(name, col(name) + coalesce("_offset", lit(0)))
        .select(*df.columns, name)
    )


def _range_offsets(numbered: DataFrame, name: str) -> DataFrame:
    """Return at most one row per partition: the group it may continue and that group's offset."""
    last_row = F.max(struct("_group", col(name).alias("_offset"))).alias("last")
    boundaries = numbered.groupBy("_range").agg(last_row).select("_range", "last.*")
    group_counts, offsets = Counter(), []
    sorted_boundaries = sorted(boundaries.collect(), key=lambda row: row["_range"])
    for previous, current in pairwise(sorted_boundaries):
        group = previous["_group"]
        group_counts[group] += previous["_offset"] + 1
        offsets.append(
            {
                "_range": current["_range"],
                "_group": group,
                "_offset": group_counts[group],
            }
        )
    table = pa.Table.from_pylist(offsets, arrow_schema(boundaries.schema))
    return numbered.sparkSession.createDataFrame(table, boundaries.schema)
