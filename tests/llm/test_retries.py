"""Test that output is deterministic, since a retried task may receive rows in a different order."""

import random

import numpy as np
from pyspark.sql.functions import asc, desc

from tests.llm.builders import documents, random_words
from timbrel.llm.anchors import classify_anchors
from timbrel.llm.corpus import texts_by_id
from timbrel.llm.words import Words


def test_anchor_classification_is_independent_of_row_order(spark):
    def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        return words.hashes(), words.counts

    rng = random.Random(0)
    shared_passage = random_words(rng, 30)
    corpus = {
        doc_id: " ".join(random_words(rng, 20) + shared_passage) for doc_id in range(60)
    }
    docs = texts_by_id(documents(spark, corpus)).repartition(8, "doc_id")
    asc_result, desc_result = (
        sorted(
            classify_anchors(
                docs.sortWithinPartitions(order), hash_words, 13, 7, ["at"]
            ).collect()
        )
        for order in (asc("doc_id"), desc("doc_id"))
    )
    assert len({row.kind for row in asc_result}) == 3
    assert asc_result == desc_result
