"""Data quality checks for log completeness and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import quality
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents with null audited fields, and those rejected in strict mode, per index."""
    return quality.field_completeness(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


FIELD_COMPLETENESS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT index_name, count(*) AS documents, count(*) - count(host_name) AS no_host,
        count(*) - count(user_name) AS no_user, count(*) - count(message) AS no_message,
        count(*) - count(ts) AS no_ts,
        count(*) FILTER (user_name = 'sa' AND (host_name IS NULL OR message IS NULL)) AS sa_rejected
    FROM flat GROUP BY index_name
"""


def scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved paginated scan is complete."""
    return quality.check_scan_completeness(Snapshot(spark, data_dir).result_pages())


SCAN_COMPLETENESS_SQL = f"""
    WITH {sql.PAGES_CTE}
    SELECT scan_id, index_name, count(*) AS saved_pages, count(*) - count(n) AS unreadable_pages,
        greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS missing_pages,
        first(total_hits ORDER BY page_no) FILTER (n IS NOT NULL) AS expected_hits,
        coalesce(sum(n), 0)::BIGINT AS received_hits,
        coalesce(last(n ORDER BY page_no) = 0, false) AS ended,
        ended AND unreadable_pages = 0 AND missing_pages = 0
            AND received_hits IS NOT DISTINCT FROM expected_hits AS is_complete
    FROM (SELECT DISTINCT * EXCLUDE (hit_list), len(hit_list) AS n FROM saved)
    GROUP BY scan_id, index_name
"""


def export_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types observed in each index's dump."""
    return quality.profile_json_fields(Snapshot(spark, data_dir).export_lines())


EXPORT_FIELD_CENSUS_SQL = f"""
    WITH RECURSIVE {sql.NUMBERED_DUMP_CTE},
    nodes AS (
        SELECT index_name, seq, NULL::TEXT AS leaf_path, doc AS node
        FROM parsed WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT index_name, seq, concat_ws('/', leaf_path, unnest(json_keys(node))),
            unnest(json_extract(node, '$.*'))
        FROM nodes WHERE json_type(node) = 'OBJECT'
    )
    SELECT index_name, leaf_path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
        count(*) AS documents, min(seq) AS first_seq
    FROM nodes WHERE leaf_path IS NOT NULL AND len(json_keys(node)) = 0 GROUP BY ALL
"""


def record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each host's record IDs, which indicate events missing from the audit."""
    return quality.record_gaps(Snapshot(spark, data_dir).events())


RECORD_GAPS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT machine, lag(record_id) OVER (PARTITION BY machine ORDER BY record_id) AS low_id,
        record_id AS high_id, high_id - low_id - 1 AS missing_records
    FROM flat WHERE machine IS NOT NULL AND record_id IS NOT NULL QUALIFY missing_records > 0
"""


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag quantiles per index, to decide how long to wait before closing it."""
    return quality.ingest_lag_quantiles(Snapshot(spark, data_dir).events())


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with positive clock skew, whose event timestamps are unreliable."""
    return quality.fast_clocks(Snapshot(spark, data_dir).events())


FAST_CLOCKS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT machine,
        floor((epoch_us(ts) - epoch_us(ingested_at)) / 9e8 + 0.5)::BIGINT * 15 AS offset_minutes,
        sum(count(*)) OVER (PARTITION BY machine)::BIGINT AS documents,
        count(*) / documents AS offset_share
    FROM flat WHERE machine IS NOT NULL AND offset_minutes IS NOT NULL
    GROUP BY machine, offset_minutes
    QUALIFY offset_minutes > 0 AND offset_share > 0.5 AND documents >= 10
"""
