"""Action report stored as CSV files with five fixed headers, one directory per run."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    when,
)

from trailsift.labels import REPORT_HEADERS
from trailsift.schemas import HOST_ACTION_KEY, REPORT_SCHEMA, REPORT_COLUMNS
from trailsift.stores import files
from trailsift.stores.csv_files import csv_reader, csv_writer
from trailsift.stores.parts import PartStore, create_empty_df, overwriting

# Spreadsheets are limited to 2**20 rows, including the header.
MAX_SHEET_ROWS = 2**20 - 1

_KEY_COLUMNS = REPORT_COLUMNS[:-1]
_KEYS_DIR = "_covers/keys"
_STRICT_CSV_OPTIONS = {"unescapedQuoteHandling": "RAISE_ERROR"}


def with_report_headers(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the five report columns in order and rename them to their display headers."""
    return df.select(*REPORT_COLUMNS, *extra_columns).toDF(
        *REPORT_HEADERS, *extra_columns
    )


def write_report_csv(
    df: DataFrame, path: str, rows_per_file: int = MAX_SHEET_ROWS
) -> None:
    """Write report rows to a new directory, capping rows per file since one task reads each."""
    csv_writer(with_report_headers(df)).save(path, maxRecordsPerFile=rows_per_file)


def read_report_csv(spark: SparkSession, *paths: str, **options: str) -> DataFrame:
    """Read the report columns, followed by any partition columns. Fails on a header mismatch."""
    return _read(spark, REPORT_HEADERS, paths, options)


def read_external_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by another tool. Each file may use LF or CRLF line endings.

    A missing path returns an empty DataFrame, and rows may omit trailing fields. Invalid UTF-8
    or an unclosed quote fails the read, since keys would otherwise be lost and reported again.
    """
    file_paths = _list_input_files(spark, path)
    if not file_paths:
        return create_empty_df(spark, REPORT_SCHEMA)
    df = _fail_on_corrupt_files(spark, file_paths)
    crlf_paths = [
        file_path for file_path in file_paths if _has_crlf_header(spark, file_path)
    ]
    if crlf_paths:
        df = df.union(_read_crlf(spark, crlf_paths))
    if lf_paths := sorted({*file_paths} - {*crlf_paths}):
        df = df.union(
            _read(
                spark, REPORT_HEADERS, map(_escape_glob, lf_paths), _STRICT_CSV_OPTIONS
            )
        )
    return df


def _list_input_files(spark: SparkSession, path: str) -> list[str]:
    if not files.exists(spark, path):
        return []
    return sorted(map(unquote, spark.read.text(_escape_glob(path)).inputFiles()))


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _fail_on_corrupt_files(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    """Return a DataFrame that is empty if all files are valid and otherwise fails on evaluation."""
    line = col("value")
    quote_count = octet_length(line) - octet_length(F.replace(line, lit('"')))
    reason = when(~bool_and(is_valid_utf8(line)), " is not UTF-8")
    reason = reason.when(F.sum(quote_count) % 2 == 1, " has an unclosed quote")
    lines_df = spark.read.text([*map(_escape_glob, file_paths)], lineSep="\n")
    checked_df = lines_df.groupBy("_metadata.file_path").agg(reason.alias("fault"))
    error = raise_error(concat("file_path", "fault")).cast("boolean")
    corrupt_df = checked_df.filter(when(isnotnull("fault"), error).otherwise(False))
    return corrupt_df.select(*(col("fault").alias(name) for name in REPORT_COLUMNS))


def _read_crlf(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    # With CRLF as the line separator, the CSV parser also rewrites line breaks inside values.
    # Split on LF instead and strip the trailing CR from the last field of each row.
    headers = (*REPORT_HEADERS[:-1], REPORT_HEADERS[-1] + "\r")
    columns = []
    for index, name in enumerate(REPORT_COLUMNS):
        is_last = coalesce(*REPORT_COLUMNS[index + 1 :], lit(None)).isNull()
        trimmed = regexp_replace(name, r"\r\z", "")
        columns.append(when(is_last, trimmed).otherwise(col(name)).alias(name))
    return _read(
        spark, headers, map(_escape_glob, file_paths), _STRICT_CSV_OPTIONS
    ).select(*columns)


def _has_crlf_header(spark: SparkSession, file_path: str) -> bool:
    return (
        files.read_first_bytes(spark, file_path, 256)
        .partition(b"\n")[0]
        .endswith(b"\r")
    )


def _read(
    spark: SparkSession,
    headers: Sequence[str],
    paths: Iterable[str],
    options: dict[str, str],
) -> DataFrame:
    schema = ", ".join(f"`{header}` string" for header in headers)
    df = csv_reader(spark, schema).options(**options).load(list(paths))
    return df.withColumnsRenamed(dict(zip(headers, REPORT_COLUMNS)))


def select_report_keys(
    df: DataFrame, key_columns: Sequence[str] = HOST_ACTION_KEY
) -> DataFrame:
    """Select the key columns, replacing nulls with empty strings. Does not deduplicate."""
    return df.select(*key_columns).fillna("")


class Report:
    """A report to which each run is appended atomically.

    Each CSV file must be parsed in full, including messages, by a single task. Every run
    therefore also stores its keys as Parquet, and later runs read only those.

    ``inherited`` is the path of a read-only legacy CSV report that predates this job. It is
    cached as Parquet, and the cache is refreshed only when the source changes.
    """

    def __init__(self, spark: SparkSession, path: str, inherited: str | None = None):
        self._spark = spark
        self._inherited = inherited
        self.runs = PartStore(spark, path, "run_no")

    def initialize(self) -> None:
        """Create a header-only report if none exists. Fails if the legacy report is corrupt."""
        if not self.runs.numbers():
            self.append(self.rows().limit(0), run_no=0)

    @contextmanager
    def appending(
        self, df: DataFrame, run_no: int, base: bool = False
    ) -> Iterator[tuple[str, DataFrame]]:
        """Stage a run and yield its directory and keys. Commit it if the block succeeds."""
        with self.runs.publishing(run_no, base) as path:
            write_report_csv(df, path)
            keys_df = read_report_csv(self._spark, path).select(*_KEY_COLUMNS)
            keys_df.write.parquet(f"{path}/{_KEYS_DIR}")
            yield path, self._stored_keys([path])

    def append(self, df: DataFrame, run_no: int | None = None) -> int:
        """Commit the rows as a new run and return its run number."""
        run_no = self.runs.next_number() if run_no is None else run_no
        with self.appending(df, run_no):
            return run_no

    def replace(self, df: DataFrame) -> int:
        """Commit a run that supersedes the entire report, including legacy rows."""
        with self.appending(df, run_no := self.runs.next_number(), base=True):
            return run_no

    def rows_of(self, run_numbers: Sequence[int]) -> DataFrame:
        """Read the rows written by the given runs, including the ``run_no`` column."""
        if not run_numbers:
            return create_empty_df(self._spark, f"{REPORT_SCHEMA}, run_no int")
        paths = map(self.runs.path_of, run_numbers)
        return read_report_csv(self._spark, *paths, basePath=self.runs.path)

    def rows(self) -> DataFrame:
        return self._with_inherited(
            self.rows_of(self.runs.numbers()).select(*REPORT_COLUMNS)
        )

    def keys(self) -> DataFrame:
        """Return all rows without messages, parsing CSV only for runs that have no stored keys."""
        run_dirs = {run_no: self.runs.path_of(run_no) for run_no in self.runs.numbers()}
        csv_only_runs = [
            n
            for n, path in run_dirs.items()
            if not files.exists(self._spark, f"{path}/{_KEYS_DIR}")
        ]
        keys_df = self._stored_keys(
            [path for n, path in run_dirs.items() if n not in csv_only_runs]
        )
        if csv_only_runs:
            keys_df = keys_df.unionByName(
                self.rows_of(csv_only_runs).select(*_KEY_COLUMNS)
            )
        return self._with_inherited(keys_df)

    def _stored_keys(self, run_dirs: Sequence[str]) -> DataFrame:
        if not run_dirs:
            return create_empty_df(self._spark, REPORT_SCHEMA).select(*_KEY_COLUMNS)
        paths = (f"{run_dir}/{_KEYS_DIR}" for run_dir in run_dirs)
        return (
            self._spark.read.schema(REPORT_SCHEMA).parquet(*paths).select(*_KEY_COLUMNS)
        )

    def _with_inherited(self, df: DataFrame) -> DataFrame:
        if self._inherited is None or any(
            map(self.runs.is_base, self.runs.numbers()[:1])
        ):
            return df
        return self._inherited_rows().select(*df.columns).unionByName(df)

    def _inherited_rows(self) -> DataFrame:
        spark = self._spark
        if not (file_paths := _list_input_files(spark, self._inherited)):
            return create_empty_df(spark, REPORT_SCHEMA)
        file_stats = repr(
            [
                (file_path, *files.get_size_and_mtime(spark, file_path))
                for file_path in file_paths
            ]
        )
        cache_dir = f"{self.runs.path}/_inherited"
        cache_key = hashlib.sha256(file_stats.encode()).hexdigest()
        if not files.exists(spark, f"{cache_dir}/{cache_key}"):
            with overwriting(spark, cache_dir, cache_key) as path:
                read_external_report(spark, self._inherited).write.parquet(path)
        return spark.read.schema(REPORT_SCHEMA).parquet(f"{cache_dir}/{cache_key}")
