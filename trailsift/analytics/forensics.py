"""Incident forensics: cross-machine timelines, session origins and log wipe detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from trailsift.functions.search import is_account, is_success
from trailsift.functions.text import extract_action, machine_of
from trailsift.operators.dedup import keep_first
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import broadcast_if_small, join_lookup
from trailsift.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
    with_global_row_number,
)
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.scratch import materialize

# Captures the session ID (ticket) from the message details, with an English or Russian label.
_TICKET_PATTERN = r"\t(?:Ticket|Талон):\t(0x[0-9A-Fa-f]++)"

_ONE_HOUR = timedelta(hours=1)


def _with_machine_column(events: DataFrame) -> DataFrame:
    return events.withColumn("machine", machine_of("host_name"))


def clock_shifts(events: DataFrame) -> DataFrame:
    """Return the machines whose clocks run ahead, with the offset in whole ``shift_hours``.

    The offset is the lower median of ``ts - ingested_at`` over a machine's distinct documents.
    Rounding preserves order, so the median is computed from a histogram of the rounded hours.
    Only machines with at least one positive rounded offset are deduplicated.
    """
    offset_plus_half_hour = col("ts") - col("ingested_at") + lit(_ONE_HOUR / 2)
    offset_hours = greatest(
        call_function("div", offset_plus_half_hour, lit(_ONE_HOUR)), lit(0)
    ).cast("int")
    offsets = filter_not_null(
        _with_machine_column(events), "ts", "ingested_at", "machine"
    )
    offsets = offsets.select(*ARRIVAL_ORDER, "machine", offset_hours.alias("hours"))
    candidates = materialize(
        offsets.filter("hours > 0").select("machine").distinct(), "fast-machines"
    )
    candidate_offsets = join_lookup(
        offsets, broadcast_if_small(candidates), ["machine"], "left_semi"
    )
    histogram = candidate_offsets.distinct().groupBy("machine", "hours").count()

    window = Window.partitionBy("machine")
    reaches_median = 2 * F.sum("count").over(window.orderBy("hours")) >= F.sum(
        "count"
    ).over(window)
    upper_half = histogram.withColumn("is_halfway", reaches_median).filter("is_halfway")
    medians = upper_half.groupBy("machine").agg(F.min("hours").alias("shift_hours"))
    return medians.filter("shift_hours > 0")


def account_timeline(events: DataFrame, account: str) -> DataFrame:
    """Return the account's deduplicated events, numbered across machines by corrected time.

    Documents with the same machine, record ID and timestamp are duplicates; the first to arrive
    is kept. ``corrected_ts`` subtracts the machine's clock offset and falls back to ``ingested_at``
    when ``ts`` is null. Ties are broken by machine, record ID and arrival order, with nulls last.
    """
    dedup_key = ["machine", "record_id", "ts"]
    account_events = _with_machine_column(events.filter(is_account(account)))
    has_null_key = expr(" OR ".join(f"{col_name} IS NULL" for col_name in dedup_key))
    documents = account_events.select(
        *dedup_key,
        *ARRIVAL_ORDER,
        "ingested_at",
        extract_action("message").alias("short_message"),
        when(has_null_key, struct(*ARRIVAL_ORDER)).alias("document"),
    )
    deduplicated = keep_first(documents, [*dedup_key, "document"])
    timeline = join_lookup(deduplicated, clock_shifts(events), ["machine"], "left")
    corrected_ts = coalesce(
        col("ts") - lit(_ONE_HOUR) * col("shift_hours"), "ingested_at"
    )
    timeline = timeline.fillna({"shift_hours": 0}).withColumn(
        "corrected_ts", corrected_ts
    )
    order_by = map(
        asc_nulls_last, ["corrected_ts", "machine", "record_id", *ARRIVAL_ORDER]
    )
    return with_global_row_number(timeline, [*order_by]).selectExpr(
        "position AS event_no",
        *(
            "corrected_ts",
            "machine",
            "short_message",
            "ts",
            "shift_hours",
            *ARRIVAL_ORDER,
        ),
    )


def sign_in_trail(events: DataFrame, account: str) -> DataFrame:
    """Match each of the account's documents to the sign-in that opened its session.

    The match is the latest successful sign-in with the same machine and ``ticket``, with no lookback
    limit; ties are broken by earliest arrival. ``origin`` is the sign-in's source machine, or the
    machine itself for a local sign-in. The as-of join runs as a single time-ordered pass, in which
    a ticket with many documents is spread across tasks.
    """
    account_events = _with_machine_column(
        events.filter(is_account(account))
    ).withColumn(
        "ticket", nullif(regexp_extract("message", _TICKET_PATTERN, 1), lit(""))
    )
    is_sign_in = is_success() & isnotnull("workstation")
    source_machine = when(is_sign_in, coalesce(machine_of("workstation"), "machine"))
    join_key = ["machine", "ticket", "ts"]
    documents = account_events.select(
        *ARRIVAL_ORDER, "host_name", *join_key, source_machine.alias("came_from")
    ).distinct()
    documents = materialize(documents, "ticketed")

    sign_in_arrival = when(isnotnull("came_from"), struct(*ARRIVAL_ORDER))
    session_times = filter_not_null(documents, *join_key).groupBy(*join_key)
    session_times = session_times.agg(
        min_by("came_from", sign_in_arrival).alias("origin")
    )
    sign_in = when(isnotnull("origin"), struct(col("ts").alias("sign_in_ts"), "origin"))
    latest_sign_ins = with_running_aggregates(
        session_times, join_key[:2], ["ts"], latest=running_max(sign_in)
    )
    trail = join_lookup(
        documents, latest_sign_ins.select(*join_key, "latest.*"), join_key, "left"
    )
    return trail.select(
        *ARRIVAL_ORDER, "host_name", "ts", "ticket", "sign_in_ts", "origin"
    )


def log_wipes(events: DataFrame, account: str) -> DataFrame:
    """Detect likely log wipes: timestamps at which a machine's record ID drops by half or more.

    Each timestamp is represented by its smallest positive record ID. A wipe is returned with the
    previous timestamp and ID, and the account's last action on that machine at or before the wipe.
    """
    valid_events = filter_not_null(_with_machine_column(events), "ts", "machine")
    min_record_ids = valid_events.filter("record_id > 0").groupBy("machine", "ts")
    min_record_ids = min_record_ids.agg(F.min("record_id").alias("number"))
    account_events_by_ts = valid_events.filter(is_account(account)).groupBy(
        "machine", "ts"
    )
    actions = account_events_by_ts.agg(
        max_by(extract_action("message"), struct(*ARRIVAL_ORDER)).alias("action")
    )

    def previous_non_null(col_name: str) -> RunningAggregate:
        return running_max(
            when(isnotnull(col_name), struct("ts", col_name)), includes_own_row=False
        )

    # Action rows have a null `number`, so they sort before the record ID row with the same timestamp.
    timeline = min_record_ids.unionByName(actions, allowMissingColumns=True)
    with_previous = with_running_aggregates(
        timeline,
        ["machine"],
        ["ts", "number"],
        before=previous_non_null("number"),
        last=previous_non_null("action"),
    )
    return with_previous.filter("number <= before.number div 2").selectExpr(
        "machine",
        "ts AS restart_ts",
        "number AS restart_id",
        "before.ts AS previous_ts",
        "before.number AS previous_id",
        "last.ts AS last_sa_ts",
        "last.action AS last_sa_action",
    )
