"""Read and parse feature documents exported from a document database as JSON Lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    forall,
    lit,
    regexp_substr,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from timbrel.functions.columns import with_pushdown_barrier
from timbrel.functions.strict_json import (
    CORRUPT_RECORD_COLUMN,
    as_string,
    is_object,
    is_single_json_object,
    get_field,
    parse_object,
)
from timbrel.sources.schemas import FEATURE_COLUMNS, FEATURES_SCHEMA, TAG_FIELDS

# For files without tags, the exported ``metadata`` is a plain string instead of an object.
EXPORT_SCHEMA = f"_id struct<`$oid`: variant>, file_name variant, {FEATURES_SCHEMA}, metadata variant"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the text lines at ``path``. ``line_id`` is a content hash used only as a tiebreaker."""
    return (
        spark.read.text(path)
        .select(xxhash64("value"), "value")
        .toDF("line_id", "doc_json")
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse ``doc_json`` into typed columns, with a rejection ``reason`` for invalid lines."""
    parsed = when(
        is_single_json_object("doc_json"), parse_object("doc_json", EXPORT_SCHEMA)
    )
    oid = as_string("doc._id.`$oid`")
    file_name = as_string("doc.file_name")
    tags = [
        as_string(get_field("doc.metadata", field)).alias(field) for field in TAG_FIELDS
    ]
    has_features = reduce(
        Column.__and__,
        (_is_valid_nested_array(f"doc.{column}") for column in FEATURE_COLUMNS),
    )
    reason = (
        when(col("doc").isNull(), "not_json_object")
        .when(col(f"doc.{CORRUPT_RECORD_COLUMN}").isNotNull(), "wrong_type")
        .when(oid.isNull() | (oid == ""), "no_id")
        .when(file_name.isNull() | (file_name == ""), "no_file_name")
        .when(~has_features, "missing_features")
    )
    return lines.select("*", with_pushdown_barrier(parsed).alias("doc")).select(
        *lines.columns,
        oid.alias("oid"),
        file_name.alias("file_name"),
        *(f"doc.{column}" for column in FEATURE_COLUMNS),
        when(is_object("doc.metadata"), struct(*tags)).alias("metadata"),
        reason.alias("reason"),
    )


def extract_oid_timestamp(oid: Column | str) -> Column:
    """Decode the timestamp in an ObjectId's first eight hex digits; null for an invalid id."""
    hex_seconds = regexp_substr(oid, lit(r"\A[0-9a-fA-F]{8}(?=[0-9a-fA-F]{16}\z)"))
    return timestamp_seconds(conv(hex_seconds, 16, 10).cast("bigint"))


def _is_valid_nested_array(column: str) -> Column:
    return coalesce(forall(column, lambda inner: inner.isNotNull()), lit(False))
