"""The ledger: a plain-text checkpoint listing the indices a job has finished, one per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, raise_error, when

from trailsift.functions.text import strip
from trailsift.operators.indices import pending_indices
from trailsift.stores import files
from trailsift.stores.parts import PartStore, create_empty_df


def ledger_entries(lines: DataFrame) -> DataFrame:
    """Return one trimmed ``index_name`` per non-blank line, keeping duplicates."""
    return lines.select(strip("raw_line").alias("index_name")).filter(
        col("index_name") != ""
    )


def read_index_names(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the lines of text files verbatim as ``index_name``, skipping missing paths."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return create_empty_df(spark, "index_name string")
    return spark.read.text(existing_paths, lineSep="\n").select(
        col("value").alias("index_name")
    )


def write_index_names(indices: DataFrame, path: str) -> None:
    indices.select("index_name").write.text(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger file maintained by hand or by another tool, trimming any padding.

    A file that is not UTF-8 would match no index, so reading one raises an error.
    """
    line = col("index_name")
    is_valid = is_valid_utf8(line) & ~line.contains("\0")
    validated = when(is_valid, line).otherwise(raise_error(f"{path} is not UTF-8"))
    return ledger_entries(
        read_index_names(spark, path).select(validated.alias("raw_line"))
    )


class Ledger:
    """A job's own ledger, stored as one part per run.

    ``inherited`` is the path of a read-only legacy ledger file that predates the job. It is ignored
    once an index has been reopened, since the job's own ledger then holds all remaining entries.
    """

    def __init__(self, spark: SparkSession, path: str, inherited: str | None = None):
        self._spark = spark
        self._inherited = inherited
        self.runs = PartStore(spark, path, "run_no")

    def entries(self) -> DataFrame:
        run_nos = self.runs.numbers()
        entries_df = read_index_names(self._spark, *map(self.runs.path_of, run_nos))
        if self._inherited is None or (run_nos and self.runs.is_base(run_nos[0])):
            return entries_df
        return entries_df.unionByName(read_ledger(self._spark, self._inherited))

    def reopen(self, indices: DataFrame) -> None:
        """Rewrite the ledger without these indices. A crash leaves the old or the new version.

        The new ledger reuses the last run's number, so no earlier run is recorded again.
        """
        remaining = pending_indices(self.entries(), indices)
        with self.runs.publishing(self.runs.next_number() - 1, base=True) as path:
            write_index_names(remaining, path)

    def record(self, indices: DataFrame, run_no: int | None = None) -> None:
        run_no = self.runs.next_number() if run_no is None else run_no
        with self.runs.publishing(run_no) as path:
            write_index_names(indices, path)
