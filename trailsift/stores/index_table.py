"""A Parquet table with a folder for each index, read with every field that its files have."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from trailsift import schemas
from trailsift.operators.indices import restore_empty_index_name
from trailsift.stores import files
from trailsift.stores.parts import PartStore, OutputReplacer, split_path

_PARTITION_PREFIX = "index_name="

# The partition value that Spark writes for an empty index name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IndexTable:
    """A table of nested documents or a loaded dump, from which whole indices can be removed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        """Read all rows, merging schemas across indices. Index names such as 007 stay strings."""
        spark = self._spark
        OutputReplacer(spark, self.path, children=True).settle()
        df = spark.read.schema(schemas.DOCUMENTS_SCHEMA).parquet(self.path)
        if not df.select("index_name").isEmpty():
            data_schema = (
                spark.read.parquet(self.path, mergeSchema=True)
                .drop("index_name")
                .schema
            )
            schema = StructType([StructField("index_name", StringType()), *data_schema])
            df = spark.read.schema(schema).parquet(self.path)
        return restore_empty_index_name(df)

    def folders(self) -> dict[str, str]:
        """Map each index name to the name of its partition directory."""
        children = files.list_child_names(self._spark, self.path)
        partitions = [name for name in children if name.startswith(_PARTITION_PREFIX)]
        names = (
            unquote(partition.removeprefix(_PARTITION_PREFIX))
            for partition in partitions
        )
        return {
            "" if name == _NULL_PARTITION else name: partition
            for name, partition in zip(names, partitions)
        }

    def take_out(self, indices: Collection[str]) -> None:
        """Move each index, with a single rename, to the sibling directory ``_retired_<table>=<n>``.

        No other file is touched. Space is reclaimed once the table's owner deletes that directory.
        """
        spark, (parent, name) = self._spark, split_path(self.path)
        archive = PartStore(spark, parent, f"_retired_{name}")
        partitions = self.folders()
        files.make_dir(spark, target := archive.path_of(archive.next_number()))
        for index in sorted(indices):
            files.rename(
                spark,
                f"{self.path}/{partitions[index]}",
                f"{target}/{partitions[index]}",
            )
