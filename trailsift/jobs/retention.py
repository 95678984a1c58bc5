"""Drop expired, audited indices from a log table, archiving the account's documents as evidence."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from trailsift.functions.search import term
from trailsift.functions.times import timestamp_literal
from trailsift.operators.indices import (
    IndexSet,
    count_per_index,
    list_indices,
    restore_empty_index_name,
)
from trailsift.schemas import ARRIVAL_ORDER, EVENT_FIELDS
from trailsift.sources.documents import write_documents
from trailsift.stores.index_table import IndexTable
from trailsift.stores.parts import PartStore
from trailsift.stores.scratch import materialize

KEPT = "kept"
RETIRED = "retired"
OVERDUE = "overdue"


def _read_archive(archive: PartStore, reference_df: DataFrame) -> DataFrame:
    return restore_empty_index_name(
        archive.read_parquet(reference_df.schema.toDDL())
    ).to(reference_df.schema)


def _hash_rows(df: DataFrame) -> DataFrame:
    return df.select(*ARRIVAL_ORDER, xxhash64(to_json(struct("*"))))


def _archive_and_verify(
    documents: DataFrame, indices: IndexSet, archive: PartStore
) -> None:
    """Append the indices' unarchived documents to the archive, then verify none are missing."""
    archived = indices.keep(_read_archive(archive, documents))
    missing = documents if archived.isEmpty() else documents.exceptAll(archived)
    if not missing.isEmpty():
        with archive.publishing(archive.next_number()) as path:
            write_documents(missing, path)
    read_back = indices.keep(_read_archive(archive, documents))
    if not _hash_rows(documents).exceptAll(_hash_rows(read_back)).isEmpty():
        raise OSError(
            f"{archive.path} lacks documents that were written, so no index is retired"
        )


def retire_indices(
    table: IndexTable,
    ledger: DataFrame,
    account: str,
    cutoff: datetime,
    output_dir: str,
) -> DataFrame:
    """Retire ledger indices whose ``last_seen`` (event or ingestion time) is before ``cutoff``.

    The account's documents are copied unchanged to ``archive``, and an index is dropped only after
    they have been read back. A restart archives only what is still missing. Expired indices not
    yet audited are 'overdue', and indices that are recent or have no timestamp are 'kept'; neither
    is dropped. Returns one row per index, with its row counts in the table and the archive.
    """
    rows = table.rows()
    is_account_row = term(
        EVENT_FIELDS["user_name"] if "winlog" in rows.columns else "user_name", account
    )
    indices = rows.groupBy("index_name").agg(
        greatest(F.max("ts"), F.max("ingested_at")).alias("last_seen"),
        count("*").alias("all_rows"),
        count_if(is_account_row).alias("own_rows"),
    )
    audited = list_indices(ledger).withColumn("is_audited", lit(True))
    is_expired = col("last_seen") < timestamp_literal(cutoff)
    status = (
        when(is_expired & col("is_audited"), RETIRED)
        .when(is_expired, OVERDUE)
        .otherwise(KEPT)
    )
    indices = indices.join(audited, "index_name", "left").withColumn(
        "index_status", status
    )
    indices = materialize(indices, "retention")

    archive = PartStore(rows.sparkSession, f"{output_dir}/archive", "run_no")
    to_retire = IndexSet(indices.filter(col("index_status") == RETIRED))
    if not to_retire.is_empty:
        if not to_retire.names <= table.folders().keys():
            raise ValueError(f"{table.path} does not have a folder for each index")
        _archive_and_verify(
            to_retire.keep(rows).filter(is_account_row), to_retire, archive
        )
        table.take_out(to_retire.names)

    dfs_to_count = {
        "live_rows": table.rows(),
        "archived_rows": _read_archive(archive, rows),
    }
    for count_col, df in dfs_to_count.items():
        indices = indices.join(count_per_index(df, count_col), "index_name", "left")
    return indices.fillna(0, [*dfs_to_count]).selectExpr(
        *("index_name", "index_status", "last_seen", *dfs_to_count),
        f"all_rows - live_rows - if(index_status = '{RETIRED}', own_rows, 0) AS dropped_rows",
    )
