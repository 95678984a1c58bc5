"""The flat log tables that dumps are loaded into, with a quarantine for their corrupt lines.

Rows are partitioned by ``index_name=<name>/line_status=<sound|corrupt|blank>``. Valid and
quarantined rows are sibling partitions, so a dump is parsed once and both are committed together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from trailsift.operators.indices import IndexSet, list_indices, restore_empty_index_name
from trailsift.schemas import ARRIVAL_ORDER, EVENT_FIELDS, LOG_LINES_SCHEMA
from trailsift.sources.exports import STATUS_CORRUPT, STATUS_VALID
from trailsift.stores import files
from trailsift.stores.parts import (
    PartStore,
    OutputReplacer,
    get_version_history,
    create_empty_df,
    replacing_children,
    staging,
)

LOG_COLUMNS = (
    "index_name",
    "seq",
    "ts",
    "host_name",
    "user_name",
    "user_domain",
    "event_id",
    "message",
)

_SEQ_RANGES_SCHEMA = "index_name string, first_seq bigint, last_seq bigint, load_no int"
_SEQ_RANGES_DIR = "_covers/extents"


def select_valid_documents(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_status") == STATUS_VALID).select(*LOG_COLUMNS)


def select_quarantined_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_status") == STATUS_CORRUPT).select(
        "index_name", "seq", "raw_line"
    )


def _write_partitioned(parsed_df: DataFrame, path: str) -> None:
    df = parsed_df.select(*EVENT_FIELDS, "raw_line", "line_status").hint(
        "rebalance", "index_name"
    )
    df.write.partitionBy("index_name", "line_status").parquet(path)


def _compute_seq_ranges(lines: DataFrame) -> DataFrame:
    bounds = F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    return lines.groupBy("index_name").agg(*bounds)


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in files.list_child_names(spark, path) if "=" in name]


def _list_status_partitions(
    spark: SparkSession, load_dir: str, index_dirs: set[str]
) -> set[str]:
    """Return the ``line_status`` partitions under ``index_dirs``, relative to ``load_dir``."""
    existing = index_dirs.intersection(_list_partitions(spark, load_dir))
    return {
        f"{index}/{status}"
        for index in existing
        for status in _list_partitions(spark, f"{load_dir}/{index}")
    }


def _move_partitions(
    spark: SparkSession, partitions: set[str], source: str, target: str
) -> None:
    for partition in sorted(partitions):
        files.make_dir(spark, f"{target}/{partition.rpartition('/')[0]}")
        files.rename(spark, f"{source}/{partition}", f"{target}/{partition}")


class LogTable:
    """A table in which each load fully overwrites the partitions of the indices it contains."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def replace_indices(self, parsed_df: DataFrame) -> None:
        with replacing_children(self._spark, self._path) as path:
            _write_partitioned(parsed_df, path)

    def latest_lines(self) -> DataFrame:
        """Return the lines from the most recent load of each index."""
        OutputReplacer(self._spark, self._path, children=True).settle()
        return restore_empty_index_name(
            self._spark.read.schema(LOG_LINES_SCHEMA).parquet(self._path)
        )


class AppendOnlyLogTable:
    """A table in which each load appends its lines as a ``load_no=<n>`` partition.

    Every load records the per-index ``seq`` ranges of itself and all earlier loads. New lines are
    deduplicated only against the loads whose ranges they overlap, which are usually none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.loads = PartStore(spark, path, "load_no")

    def extents(self) -> DataFrame:
        """Return ``first_seq`` and ``last_seq`` for each index and load."""
        if not (load_nos := self.loads.numbers()):
            return create_empty_df(self._spark, _SEQ_RANGES_SCHEMA)
        path = f"{self.loads.path_of(load_nos[-1])}/{_SEQ_RANGES_DIR}"
        return self._spark.read.schema(_SEQ_RANGES_SCHEMA).parquet(path)

    def not_stored(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose ``(index_name, seq)`` key is not in any existing load."""
        if not self.loads.numbers():
            return lines
        ranges = _compute_seq_ranges(lines).toDF("index_name", "low", "high")
        overlaps = self.extents().join(ranges, "index_name")
        overlaps = overlaps.filter("first_seq <= high AND low <= last_seq")
        scan_bounds = overlaps.agg(collect_set("load_no"), F.min("low"), F.max("high"))
        load_nos, low, high = scan_bounds.first()
        if not load_nos:
            return lines
        stored = IndexSet(list_indices(overlaps)).keep(self.all_lines(load_nos))
        return lines.join(
            stored.filter(col("seq").between(low, high)), [*ARRIVAL_ORDER], "left_anti"
        )

    def add(self, parsed_df: DataFrame, load_no: int) -> None:
        prior_ranges = self.extents()
        with self.loads.publishing(load_no) as path:
            _write_partitioned(parsed_df, path)
            new_ranges = self._written_extents(path, load_no)
            prior_ranges.union(new_ranges).hint("rebalance").write.parquet(
                f"{path}/{_SEQ_RANGES_DIR}"
            )

    def replace_damaged(self, parsed_df: DataFrame) -> None:
        """Replace indices that have corrupt lines with the complete, valid ones in ``parsed_df``.

        The new lines are added to the latest load, the old ones are archived next to the table, and
        no other index is touched. Quarantine partitions move last, so after an interruption an
        index is either complete or still corrupt, and no audit marks it as done prematurely.
        """
        spark = self._spark
        latest_load_no = self.loads.numbers()[-1]
        load_dir = self.loads.path_of(latest_load_no)
        history = get_version_history(spark, self.loads.path)
        archive_dir = history.path_of(history.next_number())
        with staging(spark, self.loads.path) as staged:
            _write_partitioned(parsed_df, staged)
            # Stale ranges are harmless, so the old ones are kept.
            new_ranges = self._written_extents(staged, latest_load_no)
            new_ranges.write.mode("append").parquet(f"{load_dir}/{_SEQ_RANGES_DIR}")
            index_dirs = {*_list_partitions(spark, staged)}
            old_paths = [
                f"{part}/{partition}"
                for part in _list_partitions(spark, self.loads.path)
                for partition in _list_status_partitions(
                    spark, f"{self.loads.path}/{part}", index_dirs
                )
            ]
            quarantine = {
                path
                for path in old_paths
                if path.endswith(f"/line_status={STATUS_CORRUPT}")
            }
            _move_partitions(
                spark, {*old_paths} - quarantine, self.loads.path, archive_dir
            )
            _move_partitions(
                spark,
                _list_status_partitions(spark, staged, index_dirs),
                staged,
                load_dir,
            )
            _move_partitions(spark, quarantine, self.loads.path, archive_dir)

    def _written_extents(self, path: str, load_no: int) -> DataFrame:
        written = restore_empty_index_name(
            self._spark.read.schema(LOG_LINES_SCHEMA).parquet(path)
        )
        return _compute_seq_ranges(written).withColumn("load_no", lit(load_no))

    def all_lines(self, load_nos: list[int] | None = None) -> DataFrame:
        """Return the lines of the given loads (default: all)."""
        return restore_empty_index_name(
            self.loads.read_parquet(LOG_LINES_SCHEMA, load_nos)
        )
