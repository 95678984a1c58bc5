"""Action analytics: rare actions, changes over time, similarity clusters and transitions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trailsift.functions.search import is_account
from trailsift.functions.text import (
    action_key,
    first_sentence,
    extract_distinct_words,
    mask_numbers,
)
from trailsift.functions.times import timestamp_literal
from trailsift.operators.extract import extract_account_actions, filter_not_null
from trailsift.operators.graph import connected_components
from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import running_max, with_running_aggregates
from trailsift.operators.similarity.links import build_similarity_edges
from trailsift.schemas import ARRIVAL_ORDER, HOST_ACTION_KEY
from trailsift.stores.scratch import materialize


def rare_actions(events: DataFrame, account: str, max_hosts: int = 3) -> DataFrame:
    """Return the account's actions that occur on at most ``max_hosts`` hosts across all users."""
    valid_df = filter_not_null(events, "host_name", "message")
    host_counts_df = valid_df.groupBy(
        action_key("message").alias("action_key"), "host_name"
    ).agg(
        count("*").alias("documents"),
        count_if(is_account(account)).alias("sa_documents"),
    )
    # Keeping max_hosts + 1 hosts is enough to rule an action out. Spark also applies this limit
    # before the shuffle, so the full host list of a common action is never collected.
    row_number = F.row_number().over(
        Window.partitionBy("action_key").orderBy("host_name")
    )
    actions_df = host_counts_df.withColumn("place", row_number).filter(
        col("place") <= max_hosts + 1
    )
    actions_df = actions_df.groupBy("action_key").agg(
        sort_array(collect_list("host_name")).alias("host_names"),
        F.sum("documents").alias("documents"),
        F.sum("sa_documents").alias("sa_documents"),
    )
    return actions_df.filter(
        (F.size("host_names") <= max_hosts) & (col("sa_documents") > 0)
    )


def action_changes(events: DataFrame, account: str, cutoff: datetime) -> DataFrame:
    """Label the account's actions per host as "began", "stopped" or "kept" from ``cutoff`` on."""
    is_before_cutoff = col("ts") < timestamp_literal(cutoff)
    host_actions = extract_account_actions(
        filter_not_null(events, "ts"), account
    ).groupBy(*HOST_ACTION_KEY)
    host_actions = host_actions.agg(
        count_if(is_before_cutoff).alias("earlier_rows"),
        count_if(~is_before_cutoff).alias("later_rows"),
    )
    host_actions = materialize(host_actions, "period-counts")
    change_kind = (
        when(col("earlier_rows") == 0, "began")
        .when(col("later_rows") == 0, "stopped")
        .otherwise("kept")
    )
    changes_df = host_actions.withColumn("change_kind", change_kind)
    for key, flag_name in (("host_name", "new_host"), ("short_message", "new_action")):
        new_flags_df = host_actions.groupBy(key).agg(
            (F.sum("earlier_rows") == 0).alias(flag_name)
        )
        changes_df = join_lookup(changes_df, new_flags_df, [key])
    return changes_df


def action_templates(events: DataFrame) -> DataFrame:
    """Group actions into templates by masking numbers and addresses, and count their variants."""
    variants_df = filter_not_null(events, "message").select(
        action_key(mask_numbers("message")).alias("template_text"),
        first_sentence("message").alias("short_message"),
        "host_name",
    )
    return (
        variants_df.groupBy(*variants_df.columns)
        .count()
        .groupBy("template_text")
        .agg(
            F.sum("count").alias("documents"),
            count_distinct("host_name").alias("hosts"),
            count_distinct("short_message").alias("variants"),
            F.min("short_message").alias("example_action"),
        )
    )


def action_families(events: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Cluster actions into connected components by word-set Jaccard similarity >= ``threshold``."""
    action_keys = filter_not_null(events, "message").groupBy(
        action_key("message").alias("action_key")
    )
    action_keys = action_keys.agg(count("*").alias("documents")).withColumn(
        "items", extract_distinct_words("action_key")
    )
    # Deduplicate keys with identical word sets. A key with no words forms its own cluster.
    action_keys = action_keys.withColumn(
        "wordless_key", when(F.size("items") == 0, col("action_key"))
    )
    action_keys = materialize(action_keys, "action-keys")
    word_set_cols = ["items", "wordless_key"]
    word_sets_df = action_keys.groupBy(*word_set_cols).agg(
        F.min("action_key").alias("set_id"), count("*").alias("key_count")
    )
    word_sets_df = materialize(word_sets_df, "wordings")

    components_df = connected_components(
        build_similarity_edges(word_sets_df, threshold)
    ).toDF("set_id", "component")
    labelled_df = word_sets_df.join(components_df, "set_id", "left")
    labelled_df = labelled_df.withColumn("family_name", coalesce("component", "set_id"))
    family_sizes_df = labelled_df.groupBy("family_name").agg(
        F.sum("key_count").alias("family_size")
    )
    families_df = join_lookup(
        action_keys,
        join_lookup(labelled_df, family_sizes_df, ["family_name"]),
        word_set_cols,
    )
    return families_df.select("action_key", "family_name", "family_size", "documents")


def action_transitions(
    events: DataFrame, account: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count transitions between the account's consecutive actions on the same host."""
    account_events_df = filter_not_null(
        events.filter(is_account(account)), "host_name", "ts", "message"
    )
    order_cols = ["ts", *ARRIVAL_ORDER]
    actions_df = account_events_df.select(
        "host_name", *order_cols, action_key("message").alias("action")
    ).distinct()
    previous_event = running_max(struct(*order_cols, "action"), includes_own_row=False)
    transitions_df = (
        with_running_aggregates(
            actions_df, ["host_name"], order_cols, previous=previous_event
        )
        .filter(col("ts") <= col("previous.ts") + lit(gap))
        .groupBy(
            col("previous.action").alias("from_action"),
            col("action").alias("to_action"),
        )
        .agg(
            count("*").alias("transitions"), count_distinct("host_name").alias("hosts")
        )
    )
    transitions_df = materialize(transitions_df, "transitions")
    totals_df = transitions_df.groupBy("from_action").agg(
        F.sum("transitions").alias("total")
    )
    share = (col("transitions") / col("total")).alias("from_share")
    return join_lookup(transitions_df, totals_df, ["from_action"]).select(
        *transitions_df.columns, share
    )


def review_sample(
    events: DataFrame, account: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` of the account's documents per action by hashing the document key."""
    account_events_df = filter_not_null(events.filter(is_account(account)), "message")
    action_key_col = action_key("message").alias("action_key")
    documents_df = account_events_df.select(
        *ARRIVAL_ORDER, action_key_col, "host_name", "message"
    ).distinct()
    sample_hash = xxhash64(lit(seed), *ARRIVAL_ORDER)
    # Spark also applies the row number limit before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("action_key").orderBy(sample_hash, *ARRIVAL_ORDER)
    )
    sample_df = documents_df.withColumn("place", row_number).filter(
        col("place") <= size
    )
    populations_df = documents_df.groupBy("action_key").agg(
        count("*").alias("population")
    )
    return sample_df.join(populations_df, "action_key").select(
        *documents_df.columns, "population"
    )
