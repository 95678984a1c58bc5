"""Ingest JSON Lines dumps as files arrive, loading each line exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from trailsift.functions.search import is_account
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.sources.exports import (
    STATUS_BLANK,
    STATUS_CORRUPT,
    STATUS_VALID,
    assign_line_numbers,
    parse_lines,
    require_seq,
)
from trailsift.stores.log_table import AppendOnlyLogTable
from trailsift.streaming.runner import StreamJob


class ExportIngest(StreamJob):
    """Appends documents and corrupt lines to the ``logs`` table.

    Lines with a ``seq`` may be redelivered at any time. Tracking every key would make streaming
    state unbounded, so each batch is deduplicated against the table instead. Lines without a
    ``seq`` arrive once, with their file, and are numbered after their index's existing lines.
    """

    def __init__(self, spark: SparkSession, account: str, output_dir: str):
        super().__init__(output_dir)
        self._account = account
        self.table = AppendOnlyLogTable(spark, f"{output_dir}/logs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def result(self) -> DataFrame:
        """Return the number of loaded and quarantined lines per index."""
        status = col("line_status")
        return (
            self.table.all_lines()
            .filter(status != STATUS_BLANK)
            .groupBy("index_name")
            .agg(
                count_if(status == STATUS_VALID).alias("loaded"),
                count_if(status == STATUS_CORRUPT).alias("quarantined"),
                count_if(is_account(self._account)).alias("sa_documents"),
                F.max("seq").alias("last_seq"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.loads:
            return
        if "seq" in batch_df.columns:
            new_lines_df = self.table.not_stored(require_seq(batch_df, "the stream"))
            parsed_df = parse_lines(new_lines_df).dropDuplicates([*ARRIVAL_ORDER])
        else:
            parsed_df = parse_lines(assign_line_numbers(batch_df, self.table.extents()))
        self.table.add(parsed_df, batch_id)
