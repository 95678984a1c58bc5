"""Deduplication: keep the first row per key and exclude previously reported keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit, min_by, struct, when

from trailsift.functions.text import normalize_text
from trailsift.operators.joins import join_lookup, join_salted
from trailsift.schemas import ARRIVAL_ORDER, HOST_ACTION_KEY
from trailsift.stores.scratch import materialize


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = ARRIVAL_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key in ascending ``order``, with any named per-key aggregates.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(values, struct(*order)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return first_rows.select(*keys, "_first.*", *aggregates).select(
        *df.columns, *aggregates
    )


def keep_first_unreported(
    df: DataFrame, known_keys: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row for each key that is not in ``known_keys``.

    The known keys go through the same aggregation as the rows, so a single shuffle both
    deduplicates and filters, regardless of the size of the history.
    """
    combined = df.unionByName(
        known_keys.withColumn("_known", lit(True)), allowMissingColumns=True
    )
    first_rows = keep_first(
        combined, known_keys.columns, order, _times_known=count("_known")
    )
    return first_rows.filter(col("_times_known") == 0).select(*df.columns)


def exclude_known(df: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in ``known_keys``. The remaining rows are not deduplicated."""
    return join_lookup(df, known_keys.distinct(), known_keys.columns, "left_anti")


def keep_first_per_action(
    df: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per action, ignoring case and host, with its original text preserved."""
    keyed = df.withColumn("_action", normalize_text("short_message"))
    return keep_first(keyed, ["_action"], order).drop("_action")


def keep_first_index_rows(
    df: DataFrame, known_keys: DataFrame | None = None
) -> DataFrame:
    """Return all rows from the first index of each host-action pair not in ``known_keys``."""
    counts = df.groupBy(*HOST_ACTION_KEY, "index_name").count()
    first_indices = keep_first(counts, HOST_ACTION_KEY, ["index_name"])
    if known_keys is not None:
        first_indices = exclude_known(first_indices, known_keys)
    return join_salted(
        df,
        materialize(first_indices, "debuts"),
        [*HOST_ACTION_KEY, "index_name"],
        "count",
    )


def merge_keys(history_keys: DataFrame, run_keys: DataFrame) -> DataFrame:
    """Return the distinct keys of both tables, flagged with ``in_history`` and ``in_run``."""
    combined = history_keys.withColumn("_old", lit(True)).unionByName(
        run_keys.withColumn("_old", lit(False))
    )
    return combined.groupBy(*history_keys.columns).agg(
        bool_or("_old").alias("in_history"), bool_or(~col("_old")).alias("in_run")
    )


def deduplicate_events(documents: DataFrame) -> DataFrame:
    """Keep the earliest ingested document for each event, with its number of ``copies``.

    Events are keyed by host, record ID and timestamp. A document missing any of these is
    deduplicated only against copies of itself.
    """
    dedup_keys = {
        "_host": col("host.name"),
        "_record": col("winlog.record_id"),
        "_ts": col("ts"),
    }
    has_null_key = expr("host.name IS NULL OR winlog.record_id IS NULL OR ts IS NULL")
    dedup_keys |= {f"_{name}": when(has_null_key, col(name)) for name in ARRIVAL_ORDER}
    ingestion_order = [col("ingested_at").isNull(), "ingested_at", *ARRIVAL_ORDER]
    deduplicated = keep_first(
        documents.withColumns(dedup_keys),
        [*dedup_keys],
        ingestion_order,
        copies=count("*"),
    )
    return deduplicated.drop(*dedup_keys)
