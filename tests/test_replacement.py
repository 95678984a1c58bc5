"""Check overwritten outputs with a plain Spark reader, including after an interrupted job."""

from itertools import count

import pytest

from tests.support import column, create_df
from trailsift.jobs import tables
from trailsift.jobs.audit import Audit, compact_report
from trailsift.stores import files
from trailsift.stores.log_table import LogTable


def inject_rename_failure(patch, path_suffix, fail_at, permanent):
    """Fail matching rename number `fail_at`, and all later ones if `permanent` (a process crash)."""
    original_rename = files.rename
    call_counter = count()

    def failing_rename(spark, source, target):
        if source.endswith(path_suffix) or target.endswith(path_suffix):
            if (call_index := next(call_counter)) == fail_at or (
                permanent and call_index > fail_at
            ):
                raise InterruptedError
        original_rename(spark, source, target)

    patch.setattr(files, "rename", failing_rename)


RENAME_FAILURE_CASES = pytest.mark.parametrize(
    ("number", "for_good"), [(0, True), (1, False), (1, True), (2, True)]
)


@RENAME_FAILURE_CASES
def test_interrupted_compaction_recovers_to_old_or_new_report(
    spark, tmp_path, monkeypatch, number, for_good
):
    def count_rows_on_disk():
        return spark.read.csv(f"{tmp_path}/report", header=True).count()

    job = Audit(spark, str(tmp_path))
    job.report.append(
        create_df(spark, "prior_report", [("h1", "sa", "a", "Opened", "Opened.")] * 3)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, "report", number, for_good)
        compact_report(job)
    if for_good:
        job.settle_ledger()
    assert (
        count_rows_on_disk() == job.report.rows().count() == (1 if number == 2 else 3)
    )
    compact_report(job)
    assert count_rows_on_disk() == 1


@RENAME_FAILURE_CASES
def test_interrupted_reload_recovers_to_old_or_new_index(
    spark, tmp_path, monkeypatch, number, for_good
):
    def load(*keys):
        tables.load_dump(
            create_df(spark, "export_lines", [(*k, "{}") for k in keys]), str(tmp_path)
        )

    def read_seqs_on_disk():
        return column(spark.read.parquet(f"{tmp_path}/logs"), "seq")

    load(("a", 1), ("a", 2), ("b", 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, ("index_name=a", "logs"), number, for_good)
        load(("a", 3))
    if for_good:
        LogTable(spark, f"{tmp_path}/logs").latest_lines()
    assert read_seqs_on_disk() == ([3, 9] if number == 2 else [1, 2, 9])
    load(("a", 3))
    assert read_seqs_on_disk() == [3, 9]
