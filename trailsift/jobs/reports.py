"""Reports regenerated on every run: hosts, domain users, timelines and spreadsheet exports.

Each job overwrites only its own fixed subdirectories of ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    when,
)

from trailsift import labels
from trailsift.analytics import accounts, forensics
from trailsift.functions.search import is_account
from trailsift.functions.text import format_host_line
from trailsift.operators.dedup import keep_first
from trailsift.operators.extract import (
    extract_account_actions,
    extract_strict,
    find_strict_rejects,
)
from trailsift.operators.indices import IndexSet
from trailsift.operators.ordered import (
    running_sum,
    with_running_aggregates,
    with_global_row_number,
)
from trailsift.schemas import ARRIVAL_ORDER, REPORT_SCHEMA, REPORT_COLUMNS
from trailsift.stores import files
from trailsift.stores.csv_files import csv_reader, csv_writer
from trailsift.stores.parts import create_empty_df, overwriting
from trailsift.stores.report import (
    MAX_SHEET_ROWS,
    read_report_csv,
    with_report_headers,
    write_report_csv,
)
from trailsift.stores.scratch import materialize

MAX_ROWS_PER_SHEET = 10_000


def build_host_report_lines(hosts: DataFrame, account: str) -> DataFrame:
    """Build the numbered report lines from ``hosts``, which holds the first event per host."""
    body = with_global_row_number(hosts, ARRIVAL_ORDER)
    separator = lit(labels.HOST_REPORT_SEPARATOR)
    blank = lit("")
    header = [lit(labels.HOST_REPORT_TITLE % account), separator, blank]
    footer = [blank, separator, format_string(labels.HOST_REPORT_TOTAL, "n")]
    header_and_footer = body.agg(count("*").alias("n")).select(
        "n", posexplode(array(*header, *footer)).alias("place", "line_text")
    )
    line_offset = when(col("place") < len(header), 0).otherwise(col("n"))
    return body.select(
        (col("position") + len(header)).alias("line_no"),
        format_host_line("host_name", "user_name").alias("line_text"),
    ).unionByName(
        header_and_footer.select(
            (col("place") + 1 + line_offset).alias("line_no"), "line_text"
        )
    )


def write_host_report(hosts: DataFrame, account: str, output_dir: str) -> DataFrame:
    """Write ``host_report`` as text files ordered by file name, and return its lines."""
    lines = materialize(build_host_report_lines(hosts, account), "host-report")
    with overwriting(hosts.sparkSession, output_dir, "host_report") as path:
        lines.orderBy("line_no").select("line_text").write.text(path)
    return lines


def host_inventory(
    events: DataFrame, catalog: DataFrame, account: str, output_dir: str
) -> DataFrame:
    """Report every host on which the account was active, in order of first appearance.

    The account's events that have no host are written to ``host_rejects``.
    """
    account_events = IndexSet(catalog).keep(events).filter(is_account(account))
    with overwriting(events.sparkSession, output_dir, "host_rejects") as path:
        find_strict_rejects(account_events, ["host_name"]).write.parquet(path)
    host_events = extract_strict(account_events, ["host_name"]).select(
        "host_name", "user_name", *ARRIVAL_ORDER
    )
    return write_host_report(
        keep_first(host_events, ["host_name"]), account, output_dir
    )


def list_domain_users(events: DataFrame, domain: str, output_dir: str) -> DataFrame:
    """Write the domain's users to ``users``, one per line, and return them."""
    users = materialize(accounts.domain_users(events, domain), "domain-users")
    with overwriting(events.sparkSession, output_dir, "users") as path:
        users.orderBy("user_name").write.text(path)
    return users


def report_domain_actions(events: DataFrame, domain: str, output_dir: str) -> DataFrame:
    """Write the timestamped actions of the domain's users to ``actions`` as CSV."""
    actions = accounts.domain_user_actions(events, domain)
    with overwriting(events.sparkSession, output_dir, "actions") as path:
        csv_writer(actions).save(path)
    return csv_reader(events.sparkSession, actions.schema).load(f"{output_dir}/actions")


def write_timeline(events: DataFrame, account: str, output_dir: str) -> DataFrame:
    """Write the account's events to ``timeline`` as CSV files ordered by file name."""
    timeline = materialize(forensics.account_timeline(events, account), "timeline")
    with overwriting(events.sparkSession, output_dir, "timeline") as path:
        csv_writer(timeline.orderBy("event_no")).save(
            path, maxRecordsPerFile=MAX_SHEET_ROWS
        )
    return csv_reader(events.sparkSession, timeline.schema).load(
        f"{output_dir}/timeline"
    )


def export_sheets(
    events: DataFrame,
    account: str,
    output_dir: str,
    sheet_rows: int = MAX_ROWS_PER_SHEET,
) -> DataFrame:
    """Write all of the account's actions to ``sheets`` in arrival order, one CSV file per sheet."""
    if not 1 <= sheet_rows <= MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet holds from 1 to {MAX_SHEET_ROWS} rows, not {sheet_rows}"
        )
    spark = events.sparkSession
    actions = extract_account_actions(events, account).select(*REPORT_COLUMNS, "seq")
    sheets = with_report_headers(
        _partition_into_sheets(actions, sheet_rows), "sheet_no"
    )
    with overwriting(spark, output_dir, "sheets") as path:
        csv_writer(sheets).partitionBy("sheet_no").save(
            path, maxRecordsPerFile=sheet_rows
        )
        if not files.exists(spark, f"{path}/sheet_no=1"):
            write_report_csv(
                create_empty_df(spark, REPORT_SCHEMA), f"{path}/sheet_no=1"
            )
    return read_sheets(spark, f"{output_dir}/sheets")


def _partition_into_sheets(actions: DataFrame, sheet_rows: int) -> DataFrame:
    """Assign each row a ``sheet_no``, with each sheet sorted within a single partition.

    Duplicates of a document are shuffled as one row and exploded only after repartitioning.
    """
    documents = keep_first(actions, ARRIVAL_ORDER, copies=count("*"))
    row_ranges = with_running_aggregates(
        documents, [], ARRIVAL_ORDER, last=running_sum(col("copies"))
    )
    row_ranges = row_ranges.withColumn("first", col("last") - col("copies") + 1)
    sheet_no_template = f"(%s - 1) div {sheet_rows} + 1"
    sheet_numbers = sequence(
        expr(sheet_no_template % "first"), expr(sheet_no_template % "last")
    )
    sheet_end = col("sheet_no") * sheet_rows
    positions = sequence(
        greatest("first", sheet_end - sheet_rows + 1), least("last", sheet_end)
    )
    return (
        row_ranges.withColumn("sheet_no", explode(sheet_numbers))
        .repartition("sheet_no")
        .withColumn("place", explode(positions))
        .sortWithinPartitions("sheet_no", "place")
    )


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read exported rows with their ``sheet_no`` and their ``row_no`` within the sheet."""
    rows = read_report_csv(spark, path).withColumn(
        "place", monotonically_increasing_id()
    )
    row_no = row_number().over(Window.partitionBy("sheet_no").orderBy("place"))
    return rows.select(
        col("sheet_no").cast("int"), row_no.alias("row_no"), *REPORT_COLUMNS
    )
