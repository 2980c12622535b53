"""Input tables for the corpus queries.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
