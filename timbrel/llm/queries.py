"""Predefined queries that run the corpus operators on the tables in a data directory.

Each returns one row per document, piece or conversation, with digests in place of long values, so
that two runs or two copies of a corpus can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from timbrel.llm.chat import format_conversations
from timbrel.llm.chunks import tokenizer_file
from timbrel.llm.corpus import utf8
from timbrel.llm.decontamination import find_contamination
from timbrel.llm.jaccard_join import jaccard_components
from timbrel.llm.packing import tokenize_into_pieces, pack_pieces
from timbrel.llm.sharding import shuffle_into_shards
from timbrel.llm.substring_dedup import remove_repeated_passages
from timbrel.llm.suffix_dedup import remove_repeated_bytes
from timbrel.llm.tables import read_table
from timbrel.llm.token_counts import count_tokens
from timbrel.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
SHARDS, ROW_OVERHEAD_BYTES = 40, 16


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's placement and token id checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).placements


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        "offending",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document contamination stats based on 13-word overlaps with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and return per-document stats."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's placement."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 row-balanced shards."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return sharded.select(
        "doc_id",
        (length(utf8("text")).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost and render it as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
