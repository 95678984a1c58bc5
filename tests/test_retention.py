"""Tests for index retention: removal from the log table, archiving and failure recovery."""

import pytest
from pyspark.sql.functions import col

from tests.support import (
    to_multiset,
    create_catalog_df,
    document,
    create_df,
    at_minute,
    list_part_files,
)
from trailsift.jobs import retention
from trailsift.sources.documents import write_documents
from trailsift.stores import files
from trailsift.stores.index_table import IndexTable

INDICES_TO_RETIRE = ["007", "a/b=c%", "", "no evidence"]
DOCUMENTS = [
    *[document(index="007")] * 2,
    *(document(index=index) for index in ("a/b=c%", "", "unaudited")),
    *(document(user="ann", index=index) for index in ("007", "no evidence")),
    document(index="late arrival", ingested_at=at_minute(10)),
    document(index="undated", ts=None),
]
EXPECTED_RESULT = [
    ("007", "retired", at_minute(0), 0, 2, 1),
    ("a/b=c%", "retired", at_minute(0), 0, 1, 0),
    ("", "retired", at_minute(0), 0, 1, 0),
    ("no evidence", "retired", at_minute(0), 0, 0, 1),
    ("unaudited", "overdue", at_minute(0), 1, 0, 0),
    ("late arrival", "kept", at_minute(10), 1, 0, 0),
    ("undated", "kept", None, 1, 0, 0),
]


@pytest.fixture
def table(spark, tmp_path):
    documents_df = create_df(spark, "winlog_docs", DOCUMENTS)
    write_documents(
        documents_df.withColumn("undeclared", col("seq") * 2), f"{tmp_path}/logs"
    )
    return IndexTable(spark, f"{tmp_path}/logs")


@pytest.fixture
def retire(spark, table, tmp_path):
    ledger_df = create_catalog_df(
        spark, *INDICES_TO_RETIRE, "007", "late arrival", "undated", "UNAUDITED"
    )
    return lambda: to_multiset(
        retention.retire_indices(table, ledger_df, "sa", at_minute(10), str(tmp_path))
    )


@pytest.fixture
def evidence(table):
    account_df = table.rows().filter("winlog.event_data.SubjectUserName = 'sa'")
    return to_multiset(account_df.filter(col("index_name").isin(INDICES_TO_RETIRE)))


def read_archived_rows(spark, output_dir):
    return to_multiset(IndexTable(spark, f"{output_dir}/archive").rows().drop("run_no"))


def test_expired_audited_indices_are_dropped_and_account_rows_archived(
    spark, retire, evidence, tmp_path
):
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in list_part_files(tmp_path / "logs")
    }
    assert retire() == to_multiset(EXPECTED_RESULT)
    assert read_archived_rows(spark, tmp_path) == evidence and evidence.total() == 4
    mtimes_after = {
        file: file.stat().st_mtime_ns for file in list_part_files(tmp_path / "logs")
    }
    assert len(mtimes_after) == 3 and mtimes_after.items() <= mtimes_before.items()

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert retire() == to_multiset(EXPECTED_RESULT[4:])
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_restart_does_not_lose_or_duplicate_archived_rows(
    spark, table, retire, evidence, tmp_path, monkeypatch, renames
):
    original_rename = files.rename
    allowed_calls = iter(range(renames))

    def failing_rename(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", failing_rename)
        retire()
    assert retire() <= to_multiset(EXPECTED_RESULT)
    assert read_archived_rows(spark, tmp_path) == evidence and table.rows().count() == 3


def test_no_index_is_dropped_if_archive_is_incomplete(table, retire, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="no index is retired"
    ):
        patch.setattr(
            retention,
            "write_documents",
            lambda df, path: write_documents(df.distinct(), path),
        )
        retire()
    assert table.rows().count() == len(DOCUMENTS)
    assert retire() == to_multiset(EXPECTED_RESULT)


def test_rejects_table_not_partitioned_by_index(spark, tmp_path):
    create_df(spark, "winlog_docs", DOCUMENTS).write.parquet(f"{tmp_path}/flat")
    table = IndexTable(spark, f"{tmp_path}/flat")
    ledger_df = create_catalog_df(spark, "007")
    with pytest.raises(ValueError, match="a folder for each index"):
        retention.retire_indices(table, ledger_df, "sa", at_minute(10), str(tmp_path))
