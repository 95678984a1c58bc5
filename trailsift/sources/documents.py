"""Read and write event log documents, and read the index catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from trailsift import schemas
from trailsift.operators.extract import flatten, filter_not_null
from trailsift.operators.indices import list_indices, restore_empty_index_name
from trailsift.sources.exports import STATUS_VALID, summarize_dump_errors, require_seq


def read_documents(
    spark: SparkSession, path: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read nested documents in any Spark-supported format. A null ``seq`` fails on evaluation.

    The explicit schema avoids a schema inference pass, yields null for fields missing from an
    index, and keeps partition values such as ``index_name=007`` as strings.
    """
    reader = spark.read.format(source_format).schema(schemas.DOCUMENTS_SCHEMA)
    return require_seq(reader.options(**options).load(path), path)


def to_events(df: DataFrame, path: str) -> DataFrame:
    """Convert a batch or stream of nested documents or loaded dump lines to flat events."""
    if "winlog" in df.columns:
        return flatten(require_seq(df, path))
    valid_lines = df.filter(coalesce("line_status", lit(STATUS_VALID)) == STATUS_VALID)
    return require_seq(restore_empty_index_name(valid_lines), path).select(
        *schemas.EVENT_FIELDS
    )


def detect_source_schema(
    spark: SparkSession, path: str, source_format: str = "parquet"
) -> str:
    """Detect a loaded dump by its partitions, or else use the first schema that yields an account.

    Raises ValueError if there are rows but none has an account, because an audit would find
    nothing in them and still record them as processed.
    """
    reader = spark.read.format(source_format)
    has_status_partition = (
        "line_status" in reader.schema(schemas.DOCUMENTS_SCHEMA).load(path).columns
    )
    if (
        has_status_partition
        and "user_name" in spark.read.format(source_format).load(path).columns
    ):
        return schemas.LOG_LINES_SCHEMA
    for schema in (schemas.DOCUMENTS_SCHEMA, schemas.LOG_LINES_SCHEMA):
        df = reader.schema(schema).load(path)
        if not filter_not_null(to_events(df, path), "user_name").isEmpty():
            return schema
    if df.isEmpty():
        return schemas.DOCUMENTS_SCHEMA
    account_fields = f"{schemas.EVENT_FIELDS['user_name']} or user_name"
    raise ValueError(f"no row in {path} has an account, as {account_fields}")


class Logs(NamedTuple):
    """A table's flat ``events`` and its ``indices``, including indices with no valid lines.

    For a loaded dump, ``faults`` summarizes the indices that have quarantined lines. Those lines
    are stored and overwritten with their index, so they are always consistent with ``events``.
    """

    events: DataFrame
    indices: DataFrame
    faults: DataFrame | None


def read_logs(spark: SparkSession, path: str, source_format: str = "parquet") -> Logs:
    """Read nested documents or a loaded dump table as a ``Logs``."""
    schema = detect_source_schema(spark, path, source_format)
    df = spark.read.format(source_format).schema(schema).load(path)
    if schema == schemas.DOCUMENTS_SCHEMA:
        return Logs(to_events(df, path), list_indices(df), None)
    lines = restore_empty_index_name(df)
    return Logs(to_events(df, path), list_indices(lines), summarize_dump_errors(lines))


def read_events(
    spark: SparkSession, path: str, source_format: str = "parquet"
) -> DataFrame:
    return read_logs(spark, path, source_format).events


def write_documents(documents: DataFrame, path: str) -> None:
    """Write Parquet with a folder for each index. A large index is written by many tasks."""
    documents.hint("rebalance", "index_name").write.partitionBy("index_name").parquet(
        path
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.INDEX_CATALOG_SCHEMA).parquet(path)
