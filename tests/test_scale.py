"""Tests for physical plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.support import create_catalog_df, column, document, create_df
from trailsift.analytics import accounts, activity
from trailsift.functions.search import is_account
from trailsift.jobs import tables
from trailsift.jobs.audit import Audit, audit_actions, audit_dump
from trailsift.operators import dedup
from trailsift.operators.extract import (
    extract_account_actions,
    flatten,
    select_report_columns,
)
from trailsift.operators.indices import NAMES_PER_PAGE
from trailsift.operators.joins import fits_broadcast, join_lookup, join_salted, screen
from trailsift.operators.ordered import running_sum, with_running_aggregates
from trailsift.plans import actions, hosts, steps
from trailsift.sources import exports, pages
from trailsift.sources.documents import read_documents, write_documents
from trailsift.sources.snapshot import Snapshot

NUM_ROWS = 90_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame that the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one hot key holds a third of the rows."""
    return spark.range(NUM_ROWS, numPartitions=32).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


def max_partition_size(df):
    return max(column(df.groupBy(spark_partition_id()).count(), "count"))


def test_scan_pushes_down_account_filter_and_prunes_nested_columns(
    spark, sample_dir, plan_of
):
    actions_df = select_report_columns(
        extract_account_actions(Snapshot(spark, sample_dir).events(), "sa")
    )
    for df in (actions_df, dedup.keep_first_index_rows(actions_df)):
        plan = plan_of(df)
        assert "EqualTo(winlog.event_data.SubjectUserName,sa)" in plan
        assert "winlog:struct<event_data:struct<SubjectUserName:string>>" in plan


@pytest.mark.parametrize("further_indices", [0, NAMES_PER_PAGE + 1])
def test_audit_prunes_partitions_of_completed_indices(spark, tmp_path, further_indices):
    documents_df = create_df(
        spark, "winlog_docs", [document(index, index=index) for index in ("1", "2")]
    )
    write_documents(documents_df, f"{tmp_path}/logs")

    def run_audit(*indices):
        events_df = flatten(read_documents(spark, f"{tmp_path}/logs"))
        job = Audit(spark, f"{tmp_path}/out")
        catalog_df = create_catalog_df(spark, *indices)
        return column(
            audit_actions(job, events_df, catalog_df, is_account("sa")), "message"
        )

    assert run_audit("1") == ["1"]
    # Add a deliberately corrupt file so that any read of this index would fail.
    (tmp_path / "logs" / "index_name=1" / "unreadable.parquet").write_text(
        "not Parquet"
    )
    assert run_audit("1", *(f"empty-{n}" for n in range(further_indices)), "2") == ["2"]


def test_dump_audit_prunes_partitions_of_completed_indices(spark, tmp_path):
    # The completed index's file is deliberately invalid gzip, so reading it would fail.
    for index, file_name in [("done", "a.json.gz"), ("007", "a.json")]:
        partition_dir = tmp_path / "dump" / f"index_name={index}"
        partition_dir.mkdir(parents=True)
        (partition_dir / file_name).write_text(
            '{"winlog":{"event_data":{"SubjectUserName":"sa"}}}'
        )
    (tmp_path / "done.txt").write_text("done")
    job = Audit(spark, f"{tmp_path}/out", earlier_ledger=f"{tmp_path}/done.txt")
    appended_df = audit_dump(
        job, exports.Dump(spark, f"{tmp_path}/dump"), is_account("sa")
    )
    assert column(appended_df, "index_name") == ["007"]


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(steps.first_per_host_action(spark, sample_dir))
    assert "partial_min_by" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [actions.rare_actions, actions.review_sample, hosts.host_profiles]
)
def test_top_n_per_group_is_applied_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d, Partial", plan_of(query(spark, sample_dir)))


def test_json_is_parsed_once_regardless_of_downstream_filters(
    spark, sample_dir, plan_of
):
    snapshot = Snapshot(spark, sample_dir)
    lines_df = exports.parse_lines(snapshot.export_lines()).filter(
        "line_status = 'sound' AND event_id > 0"
    )
    assert plan_of(lines_df).count("from_json") == 1
    hits_df = pages.explode_hits(pages.parse_pages(snapshot.result_pages())).filter(
        is_account("sa")
    )
    assert plan_of(hits_df).count("from_json") == len(
        ["page", "page with doubtful hits", "hit"]
    )


def test_sessionization_scans_message_column_once(
    spark, sample_dir, written_plans, plan_of
):
    final_plan = plan_of(
        activity.activity_sessions(Snapshot(spark, sample_dir).events())
    )
    assert (
        len(re.findall(r"ReadSchema:.*message", "".join([*written_plans, final_plan])))
        == 1
    )


def test_shuffle_keys_exclude_payload_columns(spark, odd_dir, tmp_path, written_plans):
    tables.load_dump(Snapshot(spark, odd_dir).export_lines(), str(tmp_path))
    tables.load_pages(Snapshot(spark, odd_dir).result_pages(), str(tmp_path))
    shuffle_keys = " ".join(
        re.findall(r"hashpartitioning\((.*?)\)", "".join(written_plans))
    )
    assert {*re.findall(r"(\w+)#", shuffle_keys)} == {
        "index_name",
        "seq",
        "scan_id",
        "page_no",
    }


def test_domain_filter_is_pushed_down_to_scan(spark, sample_dir, written_plans):
    accounts.domain_user_actions(Snapshot(spark, sample_dir).events(), "sa")
    assert "EqualTo(winlog.event_data.SubjectDomainName,sa)" in written_plans[0]


def test_aqe_skew_join_splits_hot_key_between_two_aggregations(
    skewed, configure, plan_of
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(col("id") + col("count")))
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_broadcast_limit_is_measured_in_bytes_not_rows(spark):
    df = spark.range(1_000)
    assert fits_broadcast(df, 100_000) and not fits_broadcast(
        spark.range(2_000), 100_000
    )
    for wide_expr in ("repeat('x', 99)", "struct(id, sequence(1, 50))"):
        assert not fits_broadcast(df.selectExpr(wide_expr), 100_000)


def test_screen_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, NUM_ROWS, 3)
    candidates_df = screen(spark.range(NUM_ROWS), keys_df, "passes").filter("passes")
    assert (
        keys_df.count()
        == candidates_df.filter("id % 3 = 0").count()
        > 0.99 * candidates_df.count()
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_key_and_preserves_all_rows(skewed, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    totals_df = skewed.groupBy("key").agg(
        count("*").alias("rows"), F.max("id").alias("last")
    )
    joined_df = join_salted(skewed, totals_df, ["key"], "rows", rows_per_salt=1000)
    assert max_partition_size(joined_df) < NUM_ROWS / 5
    assert (
        joined_df.count()
        == joined_df.filter(f"last = if(key = 0, {NUM_ROWS - 3}, id)").count()
        == NUM_ROWS
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_split_hot_key_across_partitions(spark, skewed):
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], position=running_sum(lit(1))
    )
    partition_sizes = [
        spark.read.parquet(file).count() for file in result_df.inputFiles()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 5
    assert result_df.filter("position = if(key = 0, id / 3 + 1, 1)").count() == NUM_ROWS
