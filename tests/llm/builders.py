"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "nul\0inside and \x1c separators \x85 that \xa0 are not ASCII white space",
    "Ünïcödé İΣ 中文字符 😀😀 e\u0301 " * 12,
    "a " * 400,
    "a" * 3000,
    "ab" * 200,
    "it's  they'll\n\n  <|endoftext|>  x<|endoftext|><|startoftext|>. 1,234.5...  ",
]

# Column names the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "count start end seed group lane rank row serial shard slot score judged digest size "
    "length piece offset sequence_id fingerprint n_tokens n_words emptied part place key"
).split()


def documents(
    spark: SparkSession, rows: list[tuple] | dict, add_conflicts: bool = True
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with three partitions.

    By default, adds extra columns to check that operators handle column name collisions.
    """
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return (
        docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        if add_conflicts
        else docs
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)]


def repetitive_corpus(seed: int = 0) -> dict[int, str | None]:
    """Generate a corpus with heavy duplication.

    Includes exact and near duplicates, a shared passage, texts with a two-word vocabulary, one
    very long text, and two copies of each edge-case text.
    """
    rng = random.Random(seed)
    shared = random_words(rng, 26)
    frequent = random_words(rng, 120)
    word_lists = [random_words(rng, rng.randrange(1, 150)) for _ in range(30)]
    for source in rng.choices(word_lists, k=30) + [frequent] * 30:
        variant = list(source)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(3))
        word_lists.append(variant)
    word_lists += [
        random_words(rng, rng.randrange(9), 2) + shared + random_words(rng, 9, 2)
        for _ in range(40)
    ]
    word_lists += [random_words(rng, rng.randrange(10, 200), 2) for _ in range(15)]
    word_lists.append(
        random_words(rng, 60_000) + frequent + random_words(rng, 60_000) + frequent
    )
    texts = [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in word_lists
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-50, 5000), len(texts) - 1) + [2**62]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def with_duplicate_and_null_ids(corpus: dict[int, str | None]) -> list[tuple]:
    """Return the corpus rows plus duplicate rows, null texts for existing ids, and a null id.

    The extra rows do not change which documents the corpus represents.
    """
    rows = list(corpus.items())
    return (
        rows
        + rows[:5]
        + [(doc_id, None) for doc_id, _ in rows[5:9]]
        + [(None, rows[0][1])]
    )
