"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from trailsift.functions.text import extract_action
from trailsift.labels import UNKNOWN
from trailsift.operators.bloom import probe_bloom_filter
from trailsift.operators.extract import (
    extract_account_actions,
    extract_lenient,
    filter_not_null,
)
from trailsift.operators.ordered import RunningAggregate, with_running_aggregates
from trailsift.schemas import HOST_ACTION_KEY

# HyperLogLog with 2**14 buckets has a standard error of 0.8% and is near exact for small sets.
_HLL_LG_CONFIG_K = 14

# Number of input partitions whose frequent-items sketches one task merges before the final merge.
_MERGE_FAN_IN = 256


def _distinct_sketch(hash_col: Column) -> Column:
    return hll_sketch_agg(hash_col, _HLL_LG_CONFIG_K)


def approx_hosts_per_account(events: DataFrame) -> DataFrame:
    """Estimate each account's distinct hosts and (host, action) pairs, i.e. its report size."""
    host_hash = when(isnotnull("host_name"), xxhash64("host_name"))
    pair_hash = xxhash64(coalesce("host_name", lit(UNKNOWN)), extract_action("message"))
    return (
        filter_not_null(events, "user_name")
        .select("user_name", host_hash.alias("host"), pair_hash.alias("pair"))
        .groupBy("user_name")
        .agg(
            count("*").alias("documents"),
            hll_sketch_estimate(_distinct_sketch(col("host"))).alias("approx_hosts"),
            hll_sketch_estimate(_distinct_sketch(col("pair"))).alias("approx_pairs"),
        )
    )


def build_index_key_sketches(events: DataFrame) -> DataFrame:
    """Return each index's ``documents`` count and an HLL ``sketch`` of its (user, host, action) keys."""
    keys = extract_lenient(events).withColumn(
        "key", xxhash64("user_name", *HOST_ACTION_KEY)
    )
    return keys.groupBy("index_name").agg(
        count("*").alias("documents"), _distinct_sketch(col("key")).alias("sketch")
    )


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-index and cumulative distinct keys from ``build_index_key_sketches`` output."""
    running_union = RunningAggregate(
        col("sketch"), hll_union_agg, lambda a, b: coalesce(hll_union(a, b), b)
    )
    return with_running_aggregates(
        sketches, [], ["index_name"], so_far=running_union
    ).select(
        "index_name",
        "documents",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate("so_far").alias("approx_keys_so_far"),
    )


def heavy_host_actions(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the (host, action) heavy hitters with at least ``1 / one_in`` of all events, in one pass.

    The frequent-items sketch never undercounts, and overcounts by less than a quarter of that
    threshold. Only sketches are shuffled, never the long tail of rare pairs.
    """
    max_items_tracked = 12 * one_in
    pairs = extract_lenient(events).select(
        to_json(array(*HOST_ACTION_KEY)).alias("pair"),
        floor(spark_partition_id() / _MERGE_FAN_IN).alias("shard"),
    )
    shard_sketches = pairs.groupBy("shard").agg(
        count("*").alias("documents"),
        expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to read.
    merged = shard_sketches.groupBy(lit(True)).agg(
        F.sum("documents").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    counts = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
    )
    pair = from_json("item", "array<string>")
    return counts.filter(col("count") * one_in >= col("total")).select(
        pair[0].alias("host_name"),
        pair[1].alias("short_message"),
        col("count").alias("approx_documents"),
        col("total").alias("total_documents"),
    )


def screen_known_keys(
    events: DataFrame, account: str, bloom_filter: DataFrame
) -> DataFrame:
    """Check the account's (host, action) pairs against a Bloom filter of the report's pairs."""
    pairs = extract_account_actions(events, account).groupBy(*HOST_ACTION_KEY)
    return probe_bloom_filter(
        pairs.agg(count("*").alias("documents")), HOST_ACTION_KEY, bloom_filter
    )
