"""Ingest dump files as they arrive and report an account's new actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from trailsift.operators.dedup import exclude_known, keep_first
from trailsift.operators.extract import extract_account_actions
from trailsift.operators.joins import fits_broadcast
from trailsift.schemas import HOST_ACTION_KEY, REPORT_COLUMNS, SEEN_KEYS_SCHEMA
from trailsift.stores.log_table import select_valid_documents
from trailsift.stores.parts import PartStore
from trailsift.stores.report import Report, select_report_keys
from trailsift.stores.scratch import materialize
from trailsift.streaming.export_ingest import ExportIngest


class DumpAudit(ExportIngest):
    """Writes each micro-batch to ``logs``, ``pair_counts`` and the CSV ``report``.

    Each output is committed under the batch ID, and the last two are derived from the stored
    logs, so a replayed batch writes only what the interrupted attempt did not commit. Pairs are
    deduplicated against the report's own keys, which avoids unbounded streaming state.
    Once the report has a header, a batch with no new (host, action) pairs adds no file to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        account: str,
        output_dir: str,
        earlier_report: str | None = None,
    ):
        super().__init__(spark, account, output_dir)
        self._report = Report(spark, f"{output_dir}/report", earlier_report)
        self._counts = PartStore(spark, f"{output_dir}/pair_counts", "batch_no")

    def has_run(self) -> bool:
        return bool(self._counts.numbers())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        if batch_id in self._report.runs:
            return
        actions_df = extract_account_actions(
            select_valid_documents(self.table.all_lines([batch_id])), self._account
        )
        actions_df = actions_df.select(*REPORT_COLUMNS, "seq")
        pairs_df = materialize(
            keep_first(actions_df, HOST_ACTION_KEY, documents=count("*")), "pairs"
        )
        if batch_id not in self._counts:
            with self._counts.publishing(batch_id) as path:
                pairs_df.select(*HOST_ACTION_KEY, "documents").write.parquet(path)

        # For a small batch, prefilter the history with a broadcast semi join to avoid shuffling it.
        known_keys_df = select_report_keys(self._report.keys())
        if fits_broadcast(batch_keys_df := pairs_df.select(*HOST_ACTION_KEY)):
            known_keys_df = known_keys_df.join(
                broadcast(batch_keys_df), [*HOST_ACTION_KEY], "left_semi"
            )
        new_pairs_df = materialize(exclude_known(pairs_df, known_keys_df), "new-pairs")
        if not (new_pairs_df.isEmpty() and self._report.runs.numbers()):
            self._report.append(new_pairs_df, run_no=batch_id)

    def result(self) -> DataFrame:
        """Return the rows reported by the stream, with each pair's running ``documents`` total."""
        counts_df = self._counts.read_parquet(f"{SEEN_KEYS_SCHEMA}, documents bigint")
        totals_df = counts_df.groupBy(*HOST_ACTION_KEY).agg(
            F.sum("documents").alias("documents")
        )
        reported_df = self._report.rows_of(self._report.runs.numbers())
        return reported_df.join(totals_df, [*HOST_ACTION_KEY]).select(
            *REPORT_COLUMNS, "documents"
        )
