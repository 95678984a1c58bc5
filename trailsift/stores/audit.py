"""Audit state persisted between runs: the report, the ledger and the per-index status."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trailsift.operators.indices import IndexSet, pending_indices
from trailsift.stores import files
from trailsift.stores.ledger import Ledger, read_index_names, write_index_names
from trailsift.stores.parts import PartStore
from trailsift.stores.report import Report

DONE = "done"
FAILED = "failed"
PENDING = "pending"

# Matching documents are counted in ``matches`` for finished indices, ``waiting_matches`` if failed.
INDEX_STATUS_SCHEMA = """
    index_name string, index_status string, matches bigint, new_rows bigint,
    waiting_matches bigint, fault string
"""

_FINISHED_INDICES_DIR = "_covers/indices"
_STATUS_DIR = "_covers/status"


class AuditStore:
    """Manages the ``report``, ``ledger`` and ``index_status`` directories of one audit.

    A run atomically commits its rows, its list of finished indices and their status, and then
    copies the last two to their own directories. If it is interrupted in between, the next run
    completes the copies before looking for pending work, so rows are neither lost nor duplicated.

    A ``sheet`` is an independent audit under ``<output_dir>/sheet=<label>``, whose header is
    written before it has any rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        earlier_report: str | None = None,
        earlier_ledger: str | None = None,
        sheet: str | None = None,
    ):
        if sheet is not None:
            label = "".join(c if c.isalnum() else quote(c, safe=" ") for c in sheet)
            output_dir = f"{output_dir}/sheet={label}"
        self._spark = spark
        self._output_dir = output_dir
        self._is_sheet = sheet is not None
        self._statuses = PartStore(spark, f"{output_dir}/index_status", "run_no")
        self.report = Report(spark, f"{output_dir}/report", earlier_report)
        self.ledger = Ledger(spark, f"{output_dir}/ledger", earlier_ledger)

    def begin(self, catalog: DataFrame) -> IndexSet:
        """Recover any interrupted run and return the catalog's pending indices."""
        self.settle_ledger()
        pending = IndexSet(pending_indices(catalog, self.ledger.entries()))
        if self._is_sheet:
            self.report.initialize()
        return pending

    def publish(
        self,
        df: DataFrame,
        finished_indices: DataFrame,
        build_status: Callable[[DataFrame], DataFrame] | None = None,
        run_no: int | None = None,
    ) -> int:
        """Commit a run. ``build_status`` derives the per-index status from the run's row keys."""
        if run_no is None:
            run_no = max(self.report.runs.next_number(), self.ledger.runs.next_number())
        with self.report.appending(df, run_no) as (path, keys):
            write_index_names(finished_indices, f"{path}/{_FINISHED_INDICES_DIR}")
            if build_status is not None:
                build_status(keys).write.parquet(f"{path}/{_STATUS_DIR}")
        return run_no

    def _unsettled_runs(self) -> dict[int, str]:
        """Return the directories of runs committed to the report but not yet to the ledger."""
        last_recorded = max(self.ledger.runs.numbers(), default=-1)
        newer_runs = {
            n: self.report.runs.path_of(n)
            for n in self.report.runs.numbers()
            if n > last_recorded
        }
        return {
            n: path
            for n, path in newer_runs.items()
            if files.exists(self._spark, f"{path}/{_FINISHED_INDICES_DIR}")
        }

    def _uncopied_status(self, run_no: int, run_dir: str) -> DataFrame | None:
        if (
            not files.exists(self._spark, f"{run_dir}/{_STATUS_DIR}")
            or run_no in self._statuses
        ):
            return None
        return self._spark.read.schema(INDEX_STATUS_SCHEMA).parquet(
            f"{run_dir}/{_STATUS_DIR}"
        )

    def settle_ledger(self) -> None:
        """Sync the metadata of every committed run to the status table, and then to the ledger."""
        for run_no, run_dir in self._unsettled_runs().items():
            if (status := self._uncopied_status(run_no, run_dir)) is not None:
                with self._statuses.publishing(run_no) as path:
                    status.write.parquet(path)
            self.ledger.record(
                read_index_names(self._spark, f"{run_dir}/{_FINISHED_INDICES_DIR}"),
                run_no,
            )

    def finished_indices(self) -> DataFrame:
        """Return the ledger entries, including those not yet synced. Nothing is written."""
        paths = (
            f"{run_dir}/{_FINISHED_INDICES_DIR}"
            for run_dir in self._unsettled_runs().values()
        )
        return self.ledger.entries().unionByName(read_index_names(self._spark, *paths))

    def status(self) -> DataFrame:
        """Return the status per index and ``run_no``, for runs whose input can be corrupt."""
        status_df = self._statuses.read_parquet(INDEX_STATUS_SCHEMA)
        for run_no, run_dir in self._unsettled_runs().items():
            if (status := self._uncopied_status(run_no, run_dir)) is not None:
                status_df = status_df.unionByName(
                    status.withColumn("run_no", lit(run_no))
                )
        return status_df

    def set_aside(self, df: DataFrame, name: str) -> DataFrame:
        """Save rows for inspection as the next attempt under ``<output_dir>/<name>``."""
        attempts = PartStore(self._spark, f"{self._output_dir}/{name}", "attempt_no")
        attempt_no = attempts.next_number()
        with attempts.publishing(attempt_no) as path:
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(attempts.path_of(attempt_no))
