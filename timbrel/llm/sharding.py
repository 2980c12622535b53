"""Uniform shuffle into exactly sized shards, with one exchange and no Python on the executors.

The number of rows each input partition sends to each shard is sampled up front, from the
distribution of those counts under a uniformly random permutation (Gustedt 2003). Each partition
then permutes its rows and distributes them by those counts, and each shard permutes its input.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from timbrel.llm.corpus import constant_array, count_at_most, settle

# Largest good or bad item count supported by NumPy's hypergeometric sampler.
_LARGEST_URN = 10**9 - 1
# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    lane_rows: int = 256,
    max_cells: int = 1 << 22,
) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``, with slots contiguous from 0 in each shard.

    Shard sizes differ by at most one, with larger shards first. Column values are ignored, so nulls
    and duplicates are treated like any other row. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input yields empty output. The order is deterministic for a given seed and
    partitioning. The input is checkpointed so that retried tasks see the rows that were counted.

    The count matrix is embedded in the query plan, and input partitions are coalesced to keep it
    within ``max_cells``. To avoid sorting a whole shard in one task, each shard is split into
    random buckets (lanes) of about ``lane_rows`` rows. The lanes are permuted and concatenated,
    which still gives a uniform permutation.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot").coalesce(max(1, max_cells // shards))
    row_id = monotonically_increasing_id().alias("serial")
    checkpointed = settle(df.select(struct("*").alias("row"), row_id))
    partition_id = shiftright("serial", _ROW_BITS).cast("int")
    row_counts = dict(checkpointed.groupBy(partition_id).count().collect())
    partition_sizes = np.array(
        [row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)]
    )
    shard_sizes = (partition_sizes.sum() - np.arange(shards) + shards - 1) // shards
    count_matrix = sample_communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(seed)
    )

    def random_key(salt: str) -> Column:
        return xxhash64(lit(f"{seed} {salt}"), "serial")

    shard_boundaries = constant_array(count_matrix.cumsum(axis=1).ravel().tolist())
    assigned = (
        checkpointed.sortWithinPartitions(random_key("sending"))
        .withColumn(
            "rank", monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        )
        .withColumn(
            "shard",
            count_at_most(shard_boundaries, partition_id * shards, shards, col("rank")),
        )
        .withColumn(
            "lane",
            pmod(
                random_key("lane"), lit(max(1, math.ceil(shard_sizes[0] / lane_rows)))
            ),
        )
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    lanes = settle(
        assigned.groupBy("shard", "lane").count().withColumn("before", lane_offset)
    )
    rank_in_lane = row_number().over(
        Window.partitionBy("shard", "lane").orderBy(random_key("receiving"))
    )
    ranked = assigned.withColumn("place", rank_in_lane).join(lanes, ["shard", "lane"])
    return ranked.select(
        "row.*", "shard", (col("before") + col("place") - 1).alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard in a uniform shuffle.

    Rows sum to ``partition_sizes`` and columns to ``shard_sizes``. Each shard samples without
    replacement from the remaining rows by recursively splitting its draws between two halves of
    the partitions.
    """
    remaining = np.pad(
        partition_sizes,
        (0, (1 << (len(partition_sizes) - 1).bit_length()) - len(partition_sizes)),
    )
    columns = []
    for size in shard_sizes:
        draws = np.array([size])
        while len(draws) < len(remaining):
            lower_counts, upper_counts = (
                remaining.reshape(len(draws), 2, -1).sum(axis=2).T
            )
            lower_draws = hypergeometric(lower_counts, upper_counts, draws, rng)
            draws = np.column_stack([lower_draws, draws - lower_draws]).ravel()
        remaining = remaining - draws
        columns.append(draws[: len(partition_sizes)])
    return np.column_stack(columns)


def hypergeometric(
    num_good: np.ndarray,
    num_bad: np.ndarray,
    draws: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of good items in ``draws`` draws without replacement, at any population size.

    A sample is a prefix of a random permutation. Populations too large for NumPy are reduced
    without approximation by assigning each item to the front or back part with probability 0.5,
    then continuing in the part where the prefix ends.
    """
    successes = np.zeros_like(draws)
    while max(num_good.max(), num_bad.max()) > _LARGEST_URN:
        front_good = rng.binomial(num_good, 0.5)
        front_bad = rng.binomial(num_bad, 0.5)
        covers_front = front_good + front_bad <= draws
        successes = successes + covers_front * front_good
        draws = draws - covers_front * (front_good + front_bad)
        num_good = np.where(covers_front, num_good - front_good, front_good)
        num_bad = np.where(covers_front, num_bad - front_bad, front_bad)
    return successes + rng.hypergeometric(num_good, num_bad, draws)
