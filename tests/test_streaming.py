"""Compare each streaming job with batch SQL under out-of-order input and mid-batch failures."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    to_multiset,
    column,
    document,
    create_df,
    at_minute,
    run_sql,
)
from trailsift import schemas
from trailsift.operators.extract import flatten
from trailsift.plans import steps, streams
from trailsift.session import DEFAULT_SPARK_CONF
from trailsift.sources.snapshot import Snapshot
from trailsift.stores import files
from trailsift.stores.log_table import select_quarantined_lines
from trailsift.streaming.account_sessions import AccountSessions
from trailsift.streaming.export_ingest import ExportIngest
from trailsift.streaming.host_inventory import HostInventory
from trailsift.streaming.hourly_activity import HourlyActivity
from trailsift.streaming.new_actions import NewActions
from trailsift.streaming.runner import read_file_stream
from trailsift.streaming.sign_in_alerts import SignInAlerts


class LandingZone:
    """A stream input directory. Each delivery restarts the job, so only on-disk state persists."""

    def __init__(self, spark, base_dir, job_factory, table="winlog_docs"):
        self.spark = spark
        self.folder = base_dir / "in"
        self.table = table
        self.job = lambda: job_factory(str(base_dir / "out"))
        self.folder.mkdir()

    def catch_up(self):
        if self.table == "winlog_docs":
            stream_df = flatten(
                read_file_stream(self.spark, str(self.folder), schemas.DOCUMENTS_SCHEMA)
            )
        else:
            stream_df = read_file_stream(
                self.spark, str(self.folder), schemas.EXPORT_LINES_SCHEMA
            )
        self.job().start(stream_df).awaitTermination()
        return self.job().result()

    def deliver(self, rows):
        file_no = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(self.table, rows), self.folder / f"{file_no}.parquet"
        )
        return self.catch_up()

    def deliver_roughly(self, data_dir, monkeypatch):
        """Deliver three batches, failing the second after its first commit to each store."""
        rows = pq.read_table(f"{data_dir}/{self.table}.parquet").to_pylist()
        self.deliver(rows[0::3])
        original_rename = files.rename
        interrupted_stores = set()

        def rename_then_fail(spark, source, target):
            original_rename(spark, source, target)
            if (store_dir := target.rpartition("/")[0]) not in interrupted_stores:
                interrupted_stores.add(store_dir)
                raise InterruptedError

        monkeypatch.setattr(files, "rename", rename_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.deliver(rows[1::3])
        try:
            self.catch_up()
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
        return self.deliver(rows[2::3])


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (HostInventory, "winlog_docs", streams.STREAM_HOST_INVENTORY_SQL),
        (HourlyActivity, "winlog_docs", streams.STREAM_HOURLY_ACTIVITY_SQL),
        (AccountSessions, "winlog_docs", streams.STREAM_ACCOUNT_SESSIONS_SQL),
        (ExportIngest, "export_lines", streams.STREAM_EXPORT_INGEST_SQL),
    ],
    ids=["hosts", "hours", "sessions", "dump"],
)
def test_tables_match_batch_sql_after_failures(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: job(spark, "sa", output_dir), table
    )
    assert_matches_sql(landing_zone.deliver_roughly(odd_dir, monkeypatch), odd_dir, sql)


def test_alerts_match_batch_sql_after_failures(spark, data_dir, tmp_path, monkeypatch):
    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: SignInAlerts(spark, output_dir)
    )
    alerts_df = landing_zone.deliver_roughly(data_dir, monkeypatch)
    assert_matches_sql(alerts_df, data_dir, streams.STREAM_FAILURES_THEN_SUCCESS_SQL)


def test_each_new_action_is_reported_once(spark, odd_dir, tmp_path, monkeypatch):
    prior_report_df = Snapshot(spark, odd_dir).restore_report()
    landing_zone = LandingZone(
        spark,
        tmp_path,
        lambda output_dir: NewActions(spark, "sa", output_dir, prior_report_df),
    )
    reported_df = landing_zone.deliver_roughly(odd_dir, monkeypatch)
    expected_keys_sql = (
        f"SELECT host_name, short_message FROM ({streams.STREAM_NEW_ACTIONS_SQL})"
    )
    assert_matches_sql(
        reported_df.select(*schemas.HOST_ACTION_KEY), odd_dir, expected_keys_sql
    )
    assert to_multiset(reported_df) <= to_multiset(
        run_sql(odd_dir, steps.SHAPE_REPORT_SQL).fetchall()
    )


def test_running_stream_picks_up_new_files_in_existing_partition(
    spark, tmp_path, configure
):
    def write_input_file(name, *messages):
        table = create_arrow_table("winlog_docs", map(document, messages)).drop_columns(
            "index_name"
        )
        pq.write_table(table, tmp_path / name)
        (tmp_path / name).rename(partition_dir / name)

    configure(
        {key: value for key, value in DEFAULT_SPARK_CONF.items() if "stateStore" in key}
    )
    partition_dir = tmp_path / "in" / "index_name=007"
    partition_dir.mkdir(parents=True)
    write_input_file("1.parquet", "Opened. 1", "Opened. 2")
    job = NewActions(spark, "sa", f"{tmp_path}/out")
    events_df = flatten(
        read_file_stream(spark, f"{tmp_path}/in", schemas.DOCUMENTS_SCHEMA)
    )
    query = job.start(events_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_file("2.parquet", "Opened. 3", "Closed. 4")
        query.processAllAvailable()
    finally:
        query.stop()
    reported_df = job.result().select("index_name", "message")
    assert to_multiset(reported_df) == to_multiset(
        [("007", "Opened. 1"), ("007", "Closed. 4")]
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: AccountSessions(spark, "sa", output_dir)
    )
    assert (
        landing_zone.deliver(
            [document(ts=at_minute(minute)) for minute in (0, 60, 500)]
        ).count()
        == 3
    )
    assert landing_zone.deliver([document(user="ann")]).count() == 3
    merged_df = landing_zone.deliver(
        [document(ts=at_minute(30), outcome="failure"), document(ts=at_minute(-30))]
    )
    expected = [
        ("h1", at_minute(-30), at_minute(60), 4, 1),
        ("h1", at_minute(500), at_minute(500), 1, 0),
    ]
    assert to_multiset(merged_df) == to_multiset(expected)
    assert column(landing_zone.deliver([document(ts=at_minute(90))]), "documents") == [
        1,
        5,
    ]


def test_late_sign_in_failures_trigger_then_update_alert(spark, tmp_path):
    def make_attempt(minute, outcome="failure"):
        return document(workstation="-", ts=at_minute(minute), outcome=outcome)

    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: SignInAlerts(spark, output_dir)
    )
    failures = [make_attempt(6), make_attempt(15)]
    assert landing_zone.deliver(
        [make_attempt(15, "success"), make_attempt(4.99), *failures]
    ).isEmpty()
    assert landing_zone.deliver(failures).isEmpty()
    assert to_multiset(
        row[-2:] for row in landing_zone.deliver([make_attempt(12)]).collect()
    ) == to_multiset([(3, at_minute(6))])
    assert to_multiset(
        row[-2:] for row in landing_zone.deliver([make_attempt(5)]).collect()
    ) == to_multiset([(4, at_minute(5))])


def test_late_rows_go_to_the_side_output(spark, tmp_path):
    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: HourlyActivity(spark, "sa", output_dir)
    )
    lateness_cutoff = at_minute(24 * 60)
    ingestion_times = [
        None,
        lateness_cutoff,
        lateness_cutoff + timedelta(microseconds=1),
    ]
    landing_zone.deliver(
        [document(seq=seq, ingested_at=ts) for seq, ts in enumerate(ingestion_times)]
    )
    assert column(landing_zone.job().late_rows(), "seq") == [2]


def test_corrupt_line_is_quarantined_once_with_raw_text(spark, tmp_path):
    landing_zone = LandingZone(
        spark,
        tmp_path,
        lambda output_dir: ExportIngest(spark, "sa", output_dir),
        "export_lines",
    )
    for _ in range(2):
        # The corrupt line is synthetic test data.
        landing_zone.deliver([("007", 1, "{cut"), ("007", 2, "{}")])
    assert to_multiset(
        select_quarantined_lines(landing_zone.job().table.all_lines())
    ) == to_multiset([("007", 1, "{cut")])


def test_deduplication_scans_only_overlapping_loads(spark, tmp_path):
    landing_zone = LandingZone(
        spark,
        tmp_path,
        lambda output_dir: ExportIngest(spark, "sa", output_dir),
        "export_lines",
    )
    for seqs in ([1, 2], [5, 7]):
        landing_zone.deliver([("a", seq, "{}") for seq in seqs])
    new_lines_df = landing_zone.job().table.not_stored(
        create_df(spark, "export_lines", [("a", 6, ""), ("a", 7, "")])
    )
    assert column(new_lines_df, "seq") == [6]
    assert all("load_no=000001" in path for path in new_lines_df.inputFiles())


def test_new_actions_state_store_excludes_message_text(spark, tmp_path):
    landing_zone = LandingZone(
        spark, tmp_path, lambda output_dir: NewActions(spark, "sa", output_dir)
    )
    assert column(landing_zone.deliver([document("x" * 60_000)]), "message") == [
        "x" * 60_000
    ]
    (state,) = (
        spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint").collect()
    )
    assert len(str(state)) < 500
