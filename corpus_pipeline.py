"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves the columns
of ``docs``, regardless of their names. Null and empty texts pass through every stage, and empty
input produces empty output. Rows with the same id are treated as one document and are kept or
dropped together. Rows with a null id are subject to the toxicity filter, but are not compared with
other texts and are excluded from packing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from timbrel.llm.corpus import settle
from timbrel.llm.decontamination import remove_contaminated
from timbrel.llm.jaccard_join import jaccard_components
from timbrel.llm.queries import sequence_layout, toxicity_model
from timbrel.llm.substring_dedup import remove_repeated_passages
from timbrel.llm.tables import read_table
from timbrel.llm.toxicity import remove_toxic
from timbrel.operators.joins import filter_by_keys
from timbrel.session import new_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return remove_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    components = jaccard_components(docs, shingle_words=5, threshold=0.8)
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return filter_by_keys(docs, settle(duplicates), keep=False)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; drop documents this empties."""
    trimmed = remove_repeated_passages(docs, min_words=50).filter(col("n_removed") > 0)
    is_fully_removed = col("n_removed") == col("n_words")
    updates = settle(
        trimmed.select("doc_id", "text", is_fully_removed.alias("emptied"))
    )
    text = coalesce(updates["text"], docs["text"])
    updated_cols = {"text": text}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = coalesce(length(updates["text"]), docs["n_chars"])
    return (
        docs.join(updates, docs["doc_id"] == updates["doc_id"], "left")
        .filter(~updates["emptied"].eqNullSafe(True))
        .select(
            *(
                updated_cols.get(name, docs[f"`{name}`"]).alias(name)
                for name in docs.columns
            )
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 4096 tokens."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
