"""Snapshots of the logs and audit files, archived as Parquet tables in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trailsift import schemas
from trailsift.operators.extract import flatten
from trailsift.sources.exports import Dump, write_bare_dump, write_numbered_dump
from trailsift.stores.ledger import ledger_entries
from trailsift.stores.report import write_report_csv
from trailsift.stores.scratch import scratch_path

TABLE_SCHEMAS = {
    "winlog_docs": schemas.DOCUMENTS_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "result_pages": schemas.RESULT_PAGES_SCHEMA,
    "prior_report": schemas.REPORT_SCHEMA,
    "index_catalog": schemas.INDEX_CATALOG_SCHEMA,
    "ledger_lines": schemas.LEDGER_LINES_SCHEMA,
    "search_clauses": schemas.SEARCH_CLAUSES_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a file or a directory.

    Jobs read ledgers, reports and dumps as text, CSV and JSON Lines. The ``restore_*`` methods
    export a table to the corresponding format, row for row.
    """

    spark: SparkSession
    data_dir: str

    def path_of(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path_of(table))

    def documents(self) -> DataFrame:
        return self._read("winlog_docs")

    def events(self) -> DataFrame:
        return flatten(self.documents())

    def catalog(self) -> DataFrame:
        return self._read("index_catalog")

    def export_lines(self) -> DataFrame:
        return self._read("export_lines")

    def result_pages(self) -> DataFrame:
        return self._read("result_pages")

    def search_clauses(self) -> DataFrame:
        return self._read("search_clauses")

    def prior_report(self) -> DataFrame:
        return self._read("prior_report")

    def ledger(self) -> DataFrame:
        return ledger_entries(self._read("ledger_lines"))

    def restore_ledger(self) -> str:
        path = scratch_path(self.spark, "ledger")
        self._read("ledger_lines").select("raw_line").write.text(path)
        return path

    def restore_report(self) -> str:
        path = scratch_path(self.spark, "report")
        write_report_csv(self.prior_report(), path)
        return path

    def restore_dump(self) -> Dump:
        return write_numbered_dump(
            self.export_lines(), scratch_path(self.spark, "dump")
        )

    def restore_bare_dump(self) -> Dump:
        return write_bare_dump(self.export_lines(), scratch_path(self.spark, "dump"))
