"""Tests for the helpers that mitigate data skew by spreading hot keys across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lpad, when

from tests.llm.builders import documents
from timbrel.llm.anchors import find_repeated_anchors
from timbrel.llm.corpus import (
    aggregate_with_own_shuffle,
    settle,
    texts_by_id,
    salt_by_weight,
)
from timbrel.llm.suffix_dedup import remove_repeated_bytes
from timbrel.llm.words import Words


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_salting_splits_hot_key_in_join_and_aggregation(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    salted_df = salt_by_weight(skewed_df.fillna(-1), ["key"], "id", lit(1), 500)
    counts_df = aggregate_with_own_shuffle(
        salted_df, ["key", "lane"], count("*").alias("size")
    )
    assert "skew=true" in final_plan(counts_df, capsys)
    assert 500 <= counts_df.agg(F.max("size")).first()[0] < 600


def test_salting_frequent_seeds_finds_all_repeats(spark, configure):
    def hash_words(texts: list[bytes]):
        words = Words(texts)
        return words.hashes(), words.counts

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    numbers = np.random.default_rng(0).zipf(1.3, 2000).tolist()
    texts_df = texts_by_id(documents(spark, list(enumerate(map(str, numbers)))))
    repeated_ids = sorted(
        row.doc_id
        for row in find_repeated_anchors(texts_df, hash_words, 1, 1, ["at"]).collect()
    )
    assert repeated_ids == [
        doc_id for doc_id, number in enumerate(numbers) if numbers.count(number) > 1
    ]


def test_arrow_batch_bytes_are_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 40, 1, 1).select(
        lpad(col("id").cast("string"), 1 << 20, "x")
    )
    sizes = [
        row.size
        for row in settle(
            texts_df.mapInArrow(measure_batch_sizes, "size long")
        ).collect()
    ]
    assert sum(sizes) >= 40 << 20 and max(sizes) < 10 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_unique_ids_skip_shuffle_and_joins_reuse_exchange(
    spark, configure, capsys, target
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents(
        spark, {i: f"{i} and a passage that repeats" for i in range(9)}
    ).write.parquet(target)
    docs_df = spark.read.parquet(target)
    assert "Exchange" not in final_plan(texts_by_id(docs_df), capsys)
    plan = final_plan(remove_repeated_bytes(docs_df, 10), capsys)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
