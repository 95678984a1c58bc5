"""Jobs that load, clean and maintain Parquet tables in an output directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from trailsift import schemas
from trailsift.operators.dedup import deduplicate_events
from trailsift.operators.indices import (
    IndexSet,
    list_indices,
    restore_empty_index_name,
    pending_indices,
)
from trailsift.sources import exports, pages
from trailsift.sources.documents import write_documents
from trailsift.stores.key_set import KeySet
from trailsift.stores.ledger import Ledger, read_index_names, write_index_names
from trailsift.stores.log_table import (
    AppendOnlyLogTable,
    LogTable,
    select_valid_documents,
    select_quarantined_lines,
)
from trailsift.stores.parts import PartStore, publish_version
from trailsift.stores.scratch import materialize

_ACCOUNT_HOSTS_SCHEMA = """
    user_name string, host_name string, documents bigint,
    first_ts timestamp_ntz, last_ts timestamp_ntz, change_kind string
"""
_MERGED_INDICES_PATH = "_covers/indices"


def load_dump(lines: DataFrame, output_dir: str, has_copies: bool = True) -> DataFrame:
    """Load a dump into the ``logs`` table, quarantining corrupt lines, and return the table.

    Indices in the dump overwrite their earlier loads, and all others are unchanged. Lines numbered
    at read time have no duplicates, so ``has_copies=False`` can be used to avoid a shuffle.
    """
    table = LogTable(lines.sparkSession, f"{output_dir}/logs")
    parsed = exports.parse_lines(lines)
    table.replace_indices(
        parsed.dropDuplicates([*schemas.ARRIVAL_ORDER]) if has_copies else parsed
    )
    return select_valid_documents(table.latest_lines())


def reload_damaged(dump: exports.Dump, output_dir: str) -> DataFrame:
    """Reload the corrupt indices in a stopped dump stream's ``logs`` table from a new dump.

    Only the corrupt indices are read from the dump. Returns one row for each, with an
    ``index_status`` of 'reloaded', 'failed' (the new dump also has corrupt lines for it) or
    'missing' (the new dump has no lines for it). Failed and missing indices are left unchanged.
    """
    table = AppendOnlyLogTable(dump.spark, f"{output_dir}/logs")
    if not table.loads.numbers():
        raise ValueError(f"no stream has loaded anything into {output_dir}")
    corrupt_indices = IndexSet(
        list_indices(select_quarantined_lines(table.all_lines()))
    )
    parsed = exports.parse_lines(dump.lines(corrupt_indices))
    parsed = (
        parsed.dropDuplicates([*schemas.ARRIVAL_ORDER]) if dump.numbered else parsed
    )
    parsed = materialize(parsed, "parsed-lines")

    status = exports.summarize_dump_status(parsed).replace(
        "done", "reloaded", "index_status"
    )
    status = corrupt_indices.table.join(status, "index_name", "left").fillna(
        {"index_status": "missing"}
    )
    status = materialize(status, "index-status")
    valid_indices = IndexSet(status.filter(col("index_status") == "reloaded"))
    if not valid_indices.is_empty:
        table.replace_damaged(valid_indices.keep(parsed))
    return status


def load_pages(saved_pages: DataFrame, output_dir: str) -> DataFrame:
    """Return the hits of the deduplicated result pages; write bad pages to ``unreadable_pages``."""
    parsed = pages.parse_pages(saved_pages).dropDuplicates(["scan_id", "page_no"])
    parsed = materialize(parsed, "parsed-pages")
    publish_version(pages.unreadable_pages(parsed), f"{output_dir}/unreadable_pages")
    return pages.explode_hits(parsed)


def check_dump(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``index_status`` for a dump, and add its valid indices to ``ledger``."""
    status = exports.summarize_dump_status(exports.parse_lines(lines))
    status = publish_version(status, f"{output_dir}/index_status")
    ledger = Ledger(lines.sparkSession, f"{output_dir}/ledger")
    valid_indices = status.filter(col("index_status") == "done")
    ledger.record(pending_indices(valid_indices, ledger.entries()))
    return status


def clean_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated events, with all fields, as a new version of the ``documents`` table."""
    versions = PartStore(documents.sparkSession, f"{output_dir}/documents", "version")
    with versions.publishing(versions.next_number(), base=True) as path:
        write_documents(deduplicate_events(documents), path)
    cleaned = versions.read_parquet(f"{schemas.DOCUMENTS_SCHEMA}, copies bigint")
    return restore_empty_index_name(cleaned).drop("version")


def update_seen_keys(
    reported_keys: DataFrame, run_keys: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a report's keys and a run's keys into ``seen_keys``, writing only the new ones."""
    seen_keys = KeySet(
        run_keys.sparkSession, f"{output_dir}/seen_keys", schemas.SEEN_KEYS_SCHEMA
    )
    return seen_keys.merge(reported_keys, run_keys)


def upsert_account_hosts(
    events: DataFrame, indices: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert indices into ``account_hosts``, which records where and when each account was active.

    Each version is published together with the list of indices merged into it, so no index is
    counted or read twice. ``change_kind`` records how this call changed each row.
    """
    spark = events.sparkSession
    versions = PartStore(spark, f"{output_dir}/account_hosts", "version")
    existing = versions.read_parquet(_ACCOUNT_HOSTS_SCHEMA).drop(
        "version", "change_kind"
    )
    index_list_paths = (
        f"{versions.path_of(version)}/{_MERGED_INDICES_PATH}"
        for version in versions.numbers()
    )
    merged_indices = read_index_names(spark, *index_list_paths)
    pending = IndexSet(pending_indices(indices, merged_indices))
    if pending.is_empty:
        return existing.withColumn("change_kind", lit("unchanged"))

    new_events = pending.keep(events).filter(
        "user_name IS NOT NULL AND host_name IS NOT NULL"
    )
    with versions.publishing(versions.next_number(), base=True) as path:
        _merge_account_hosts(existing, new_events).write.parquet(path)
        write_index_names(
            merged_indices.unionByName(pending.table), f"{path}/{_MERGED_INDICES_PATH}"
        )
    return versions.read_parquet(_ACCOUNT_HOSTS_SCHEMA).drop("version")


def _merge_account_hosts(existing: DataFrame, new_events: DataFrame) -> DataFrame:
    updates = new_events.select(
        "user_name",
        "host_name",
        lit(1).alias("documents"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(True).alias("is_new"),
    )
    change_kind = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    combined = existing.withColumn("is_new", lit(False)).unionByName(updates)
    return combined.groupBy("user_name", "host_name").agg(
        F.sum("documents").alias("documents"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        change_kind.alias("change_kind"),
    )
