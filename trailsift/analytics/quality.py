"""Data quality checks for the logs: missing fields, pages and records, and ingestion lag."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
)

from trailsift.functions.json_values import json_type, parse_object
from trailsift.functions.search import is_account
from trailsift.functions.text import machine_of
from trailsift.functions.times import seconds_between
from trailsift.operators.extract import filter_not_null
from trailsift.operators.ordered import running_max, with_running_aggregates
from trailsift.session import session_setting
from trailsift.sources.pages import parse_pages
from trailsift.stores.scratch import materialize


def field_completeness(events: DataFrame, account: str) -> DataFrame:
    """Count the documents missing each audited field, per index."""
    is_host_null = isnull("host_name")
    is_message_null = isnull("message")
    return events.groupBy("index_name").agg(
        count("*").alias("documents"),
        count_if(is_host_null).alias("no_host"),
        count_if(isnull("user_name")).alias("no_user"),
        count_if(is_message_null).alias("no_message"),
        count_if(isnull("ts")).alias("no_ts"),
        count_if(is_account(account) & (is_host_null | is_message_null)).alias(
            "sa_rejected"
        ),
    )


def check_scan_completeness(saved_pages: DataFrame) -> DataFrame:
    """Check that each paginated scan has all of its pages and the expected number of hits."""
    pages = parse_pages(saved_pages).withColumn("hits", array_size("hits")).distinct()
    page_no, hits = col("page_no"), col("hits")
    scans = pages.groupBy("scan_id", "index_name").agg(
        count("*").alias("saved_pages"),
        count_if(hits.isNull()).alias("unreadable_pages"),
        (greatest(F.max(page_no), lit(0)) - count_if(page_no >= 1)).alias(
            "missing_pages"
        ),
        min_by("total_hits", when(hits.isNotNull(), page_no)).alias("expected_hits"),
        coalesce(F.sum(hits), lit(0)).alias("received_hits"),
        max_by(hits, page_no).eqNullSafe(0).alias("ended"),
    )
    is_complete = expr(
        "ended AND unreadable_pages = 0 AND missing_pages = 0 AND received_hits <=> expected_hits"
    )
    return scans.withColumn("is_complete", is_complete)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the leaf fields present in each index's JSON objects, by path and type.

    Lines are first grouped by inferred schema, so only one sample per schema is flattened.
    """
    spark = lines.sparkSession
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        objects = lines.filter(
            parse_object(col("raw_line"), "_unused: string").isNotNull()
        )
        inferred_schema = schema_of_variant(try_parse_json("raw_line"))
        schema_samples = objects.groupBy(
            "index_name", inferred_schema.alias("shape")
        ).agg(
            count("*").alias("documents"),
            F.min("seq").alias("first_seq"),
            try_parse_json(F.min("raw_line")).alias("node"),
            lit(None).cast("string").alias("leaf_path"),
        )
        parents = materialize(schema_samples.drop("shape"), "shapes")

    has_children = schema_of_variant("node").rlike("^OBJECT<[^>]")
    leaves = []
    while not leaves or not parents.isEmpty():
        children = parents.lateralJoin(
            spark.tvf.variant_explode(col("node").outer())
        ).select(
            "index_name",
            "documents",
            "first_seq",
            col("value").alias("node"),
            concat_ws("/", "leaf_path", "key").alias("leaf_path"),
        )
        children = materialize(children, "json-members")
        leaves.append(children.filter(~has_children))
        parents = children.filter(has_children)
    # A key containing '/' can produce the same path twice in one schema, so deduplicate first.
    return (
        reduce(DataFrame.union, leaves)
        .withColumn("json_type", json_type(col("node")))
        .drop("node")
        .distinct()
        .groupBy("index_name", "leaf_path", "json_type")
        .agg(
            F.sum("documents").alias("documents"), F.min("first_seq").alias("first_seq")
        )
    )


def record_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each machine's record IDs, where events were lost or deleted.

    IDs are first packed into 64-bit bitmaps, which shrinks a dense log 64-fold before the
    shuffle. Only the highest ID in each bitmap has to be carried over to the next one.
    """
    records = events.select(machine_of("host_name").alias("machine"), "record_id")
    bitmaps = (
        filter_not_null(records, "machine", "record_id")
        .groupBy("machine", expr("record_id & -64").alias("base"))
        .agg(
            expr("bit_or(shiftleft(1L, int(record_id & 63)))").alias("bits"),
            F.max("record_id").alias("highest"),
        )
    )
    previous_max_id = running_max(col("highest"), includes_own_row=False)
    bitmaps = with_running_aggregates(
        bitmaps, ["machine"], ["base"], before=previous_max_id
    )

    def decode_record_ids(bitmap_expr: str) -> Column:
        offsets = expr(f"filter(sequence(0, 63), i -> getbit({bitmap_expr}, i) = 1)")
        return transform(offsets, lambda offset: col("base") + offset)

    run_starts = decode_record_ids("bits & ~shiftleft(bits, 1)")
    run_ends = concat(
        array("before"), decode_record_ids("bits & ~shiftrightunsigned(bits, 1)")
    )
    gap_bounds = arrays_zip(run_ends.alias("low_id"), run_starts.alias("high_id"))
    gaps = bitmaps.select("machine", inline(gap_bounds)).filter("high_id - low_id > 1")
    return gaps.withColumn("missing_records", expr("high_id - low_id - 1"))


def ingest_lag_quantiles(events: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Return the approximate quantiles and maximum of ingestion lag per index, in seconds."""
    valid_events = filter_not_null(events, "ts", "ingested_at")
    lag = seconds_between(col("ts"), col("ingested_at"))
    quantiles = percentile_approx(lag, [0.5, 0.95, 0.99], int(1 / rank_error))
    return valid_events.groupBy("index_name").agg(
        count("*").alias("documents"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(("p50_lag", "p95_lag", "p99_lag"))
        ),
        F.max(lag).alias("max_lag"),
    )


def fast_clocks(
    events: DataFrame, step_minutes: int = 15, min_documents: int = 10
) -> DataFrame:
    """Find machines where most timestamps are ahead of ingestion by the same ``offset_minutes``.

    A slow clock is indistinguishable from ingestion lag, so it is not reported.
    """
    valid_events = filter_not_null(
        events.withColumn("machine", machine_of("host_name")), "ts", "ingested_at"
    )
    steps_ahead = seconds_between(col("ingested_at"), col("ts")) / (60 * step_minutes)
    offset = floor(steps_ahead + 0.5) * step_minutes
    counts = (
        filter_not_null(valid_events, "machine")
        .groupBy("machine", offset.alias("offset_minutes"))
        .count()
    )
    machines = counts.groupBy("machine").agg(
        max_by("offset_minutes", "count").alias("offset_minutes"),
        F.sum("count").alias("documents"),
        (F.max("count") / F.sum("count")).alias("offset_share"),
    )
    is_ahead = (col("offset_minutes") > 0) & (col("offset_share") > 0.5)
    return machines.filter(is_ahead & (col("documents") >= min_documents))
