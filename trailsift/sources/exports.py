"""JSON Lines dumps, partitioned by ``index_name=<name>``, with one document per line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from trailsift import schemas
from trailsift.functions.json_values import (
    json_digits,
    json_integer,
    json_text,
    once,
    parse_object,
)
from trailsift.functions.times import parse_zoned_time
from trailsift.operators.indices import IndexSet, list_indices, restore_empty_index_name
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores import files
from trailsift.stores.parts import create_empty_df
from trailsift.stores.scratch import materialize

STATUS_VALID = "sound"
STATUS_CORRUPT = "corrupt"
STATUS_BLANK = "blank"

_FILE_LISTING_SCHEMA = """
    path string, modificationTime timestamp, length bigint, content binary, index_name string
"""
_TEXT_COLUMNS = (
    "host_name",
    "user_name",
    "user_domain",
    "workstation",
    "outcome",
    "message",
)
_DOCUMENT_FIELDS = """
    `@timestamp`: string, ingested_at: string, message: string, outcome: string,
    host: struct<name: string>,
    winlog: struct<
        event_id: string, record_id: string,
        event_data: struct<
            SubjectUserName: string, SubjectDomainName: string, WorkstationName: string>>
"""


@dataclass(frozen=True)
class Dump:
    """Reader for a dump directory.

    In a ``numbered`` dump each line is ``{"seq": ..., "raw_line": ...}``. Otherwise each line
    is a bare document, and ``seq`` is its line number across the index's files, sorted by name.
    """

    spark: SparkSession
    path: str
    numbered: bool = False

    def _has_folders(self) -> bool:
        return any(
            "index_name=" in name
            for name in files.list_child_names(self.spark, self.path)
        )

    def indices(self) -> DataFrame:
        """Return the indices that have files, based on their partition directory names."""
        if not self._has_folders():
            return list_indices(self.lines())
        listing = (
            self.spark.read.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .load(self.path)
        )
        return list_indices(restore_empty_index_name(listing))

    def lines(self, indices: IndexSet | None = None) -> DataFrame:
        """Return ``index_name``, ``seq`` and ``raw_line`` for the given indices (default: all)."""
        df = self.read(self.spark.read)
        if not self._has_folders() and not df.inputFiles():
            return create_empty_df(self.spark, schemas.EXPORT_LINES_SCHEMA)
        df = df if indices is None else indices.keep(df)
        return df if self.numbered else assign_line_numbers(df)

    def events(self, indices: IndexSet | None = None) -> DataFrame:
        """Return the valid lines of the given indices (default: all) as flattened events."""
        valid_df = parse_lines(self.lines(indices)).filter(
            col("line_status") == STATUS_VALID
        )
        return valid_df.select(*schemas.EVENT_FIELDS)

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the lines as a batch or a stream. Bare lines still need ``assign_line_numbers``.

        Reading a numbered dump as bare, or vice versa, would lose documents and raises an error.
        """
        line = col("raw_line")
        if self.numbered:
            df = reader.schema(schemas.EXPORT_LINES_SCHEMA).json(
                self.path, mode="FAILFAST"
            )
            line = coalesce(line, raise_error(f"{self.path} is not a numbered dump"))
            df = restore_empty_index_name(df).select(
                *ARRIVAL_ORDER, line.alias("raw_line")
            )
            return require_seq(df, self.path)
        df = reader.schema("raw_line string, index_name string").text(self.path)
        is_numbered = line.rlike(r'^\{"seq": ?-?\d+, ?"raw_line":')
        line = when(
            is_numbered, raise_error(f"{self.path} is a numbered dump")
        ).otherwise(line)
        df = df.select(
            "index_name", line, "_metadata.file_path", "_metadata.file_block_start"
        )
        return restore_empty_index_name(
            df.toDF("index_name", "raw_line", "file", "split")
        )


def require_seq(df: DataFrame, source: str) -> DataFrame:
    """Fail on evaluating a null ``seq``, since such rows would all be treated as duplicates."""
    return df.withColumn(
        "seq", coalesce("seq", raise_error(f"a row in {source} has no seq"))
    )


def assign_line_numbers(
    lines: DataFrame, seq_ranges: DataFrame | None = None
) -> DataFrame:
    """Number each index's bare lines, starting at 1 or after its ``last_seq`` in ``seq_ranges``.

    Spark may split the files differently on each read. The lines are therefore materialized once
    with their positions, and each position is offset by the line count of the preceding splits.
    """
    lines = materialize(
        lines.withColumn("place", monotonically_increasing_id()), "dump-lines"
    )
    split_keys = ["index_name", "file", "split"]
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("index_name").orderBy("file", "split")
    )
    if seq_ranges is not None:
        last_seqs = seq_ranges.groupBy("index_name").agg(
            F.max("last_seq").alias("last_seq")
        )
        splits = splits.join(last_seqs, "index_name", "left")
        running_count += coalesce("last_seq", lit(0))
    offsets = splits.select(*split_keys, (running_count - col("last")).alias("shift"))
    joined = lines.join(materialize(offsets, "split-shifts"), split_keys)
    return joined.select(
        "index_name", (col("place") + col("shift")).alias("seq"), "raw_line"
    )


def write_numbered_dump(lines: DataFrame, path: str) -> Dump:
    lines.select(*ARRIVAL_ORDER, "raw_line").write.partitionBy("index_name").json(path)
    return Dump(lines.sparkSession, path, numbered=True)


def write_bare_dump(lines: DataFrame, path: str) -> Dump:
    """Write lines in the server's format. Raw line breaks become spaces (equivalent in JSON)."""
    one_line = replace(replace("raw_line", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    sorted_df = lines.orderBy(*ARRIVAL_ORDER).select(
        "index_name", one_line.alias("raw_line")
    )
    sorted_df.write.partitionBy("index_name").text(path)
    return Dump(lines.sparkSession, path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a flat event with a ``line_status`` of 'sound', 'corrupt' or 'blank'.

    A line is valid ('sound') if it is a single JSON object whose ``host``, ``winlog`` and
    ``winlog.event_data`` are objects, null or absent. Only corrupt lines keep ``raw_line``.
    """
    raw_line = col("raw_line")
    document = col("document")
    event_id = document["winlog"]["event_id"]
    text_cols = {
        name: col(f"document.{schemas.EVENT_FIELDS[name]}") for name in _TEXT_COLUMNS
    }
    status = (
        when(document.isNotNull(), STATUS_VALID)
        .when(trim(raw_line) == "", STATUS_BLANK)
        .otherwise(STATUS_CORRUPT)
    )
    return lines.withColumn(
        "document", once(parse_object(raw_line, _DOCUMENT_FIELDS))
    ).select(
        "index_name",
        "seq",
        parse_zoned_time(document["@timestamp"]).alias("ts"),
        parse_zoned_time(document["ingested_at"]).alias("ingested_at"),
        json_text(document["winlog"]["record_id"])
        .try_cast("bigint")
        .alias("record_id"),
        *(json_text(value).alias(name) for name, value in text_cols.items()),
        coalesce(json_integer(event_id), json_digits(event_id))
        .try_cast("int")
        .alias("event_id"),
        status.alias("line_status"),
        when(status == STATUS_CORRUPT, raw_line).alias("raw_line"),
    )


def summarize_dump_status(parsed_df: DataFrame) -> DataFrame:
    """Return line counts and a status per index: 'failed' if any line is corrupt, else 'done'."""
    is_corrupt = col("line_status") == STATUS_CORRUPT
    return parsed_df.groupBy("index_name").agg(
        count_if(col("line_status") == STATUS_VALID).alias("sound_lines"),
        count_if(is_corrupt).alias("corrupt_lines"),
        F.min(when(is_corrupt, col("seq"))).alias("first_corrupt_seq"),
        when(bool_or(is_corrupt), "failed").otherwise("done").alias("index_status"),
    )


def summarize_dump_errors(parsed_df: DataFrame) -> DataFrame:
    """Return a ``fault`` message per corrupt index with the error count and the first error."""
    corrupt_df = parsed_df.filter(col("line_status") == STATUS_CORRUPT)
    is_object = parse_object(col("raw_line"), "message: string").isNotNull()
    reason = when(
        min_by(is_object, "seq"), "has no object as host, winlog or event_data"
    )
    details = count("*"), F.min("seq"), reason.otherwise("is not one JSON object")
    error_message = format_string("corrupt lines: %d; the first, line %d, %s", *details)
    return corrupt_df.groupBy("index_name").agg(error_message.alias("fault"))
