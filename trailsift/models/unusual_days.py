"""Anomaly scores comparing an account's daily activity on a host with its other days there.

Every event has an action, a time of day and an optional source. For each of these three aspects,
a host's baseline is the distribution of values over all its other days, smoothed towards the
fleet's when the host has little history. A day's departure is the Kullback-Leibler divergence of
its own distribution from that baseline, in bits, discounted if the day has only a few events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    get,
    greatest,
    hour,
    lit,
    log2,
    map_from_arrays,
    max_by,
    struct,
    substring_index,
    to_date,
    weekday,
    when,
)

from trailsift.functions.search import is_account
from trailsift.functions.text import (
    action_key,
    machine_of,
    mask_numbers,
    network_addresses,
)
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize

ASPECTS = ("action", "hours", "source")

# Weight of the fleet baseline, as a pseudo-count of the host's own events.
_FLEET_PRIOR_WEIGHT = 10.0

# The daily event count at which the divergence is discounted by half.
_EVIDENCE_HALF_SATURATION = 5.0


def _count_observations(events: DataFrame) -> DataFrame:
    start_hour = floor(hour("ts") / 3) * 3
    day_type = when(weekday("ts") < 5, "weekday").otherwise("weekend")
    subnet = substring_index(get(network_addresses("message"), 0), ".", 3)
    aspect_values = array(
        action_key(mask_numbers("message")),
        format_string("%s %02d-%02d", day_type, start_hour, start_hour + 3),
        coalesce(machine_of("workstation"), subnet),
    )
    observations = events.select(
        "host_name",
        to_date("ts").alias("event_day"),
        explode(map_from_arrays(lit(list(ASPECTS)), aspect_values)).alias(
            "aspect", "value"
        ),
    )
    return (
        filter_not_null(observations, "value")
        .groupBy(*observations.columns)
        .agg(count("*").alias("n"))
    )


def unusual_host_days(events: DataFrame, account: str) -> DataFrame:
    """Return the account's anomaly ``score`` and its ``main_reason`` for each host and day."""
    account_events = filter_not_null(
        events.filter(is_account(account)), "host_name", "ts"
    )
    counts = materialize(_count_observations(account_events), "observations")
    with_totals = counts
    for name, keys in {
        "day_total": ["host_name", "event_day", "aspect"],
        "host_n": ["host_name", "aspect", "value"],
        "host_total": ["host_name", "aspect"],
        "fleet_n": ["aspect", "value"],
    }.items():
        with_totals = join_lookup(
            with_totals, counts.groupBy(*keys).agg(F.sum("n").alias(name)), keys
        )
    # Safe to broadcast: there is only one row per aspect.
    fleet_totals = counts.groupBy("aspect").agg(F.sum("n").alias("fleet_total"))
    with_totals = with_totals.join(broadcast(fleet_totals), "aspect")

    n, day_total = col("n"), col("day_total")
    fleet_baseline = (col("fleet_n") - n + 1) / (col("fleet_total") - day_total + 1)
    host_baseline = (col("host_n") - n + _FLEET_PRIOR_WEIGHT * fleet_baseline) / (
        col("host_total") - day_total + _FLEET_PRIOR_WEIGHT
    )
    kl_term = (
        n
        / (day_total + _EVIDENCE_HALF_SATURATION)
        * log2(n / day_total / host_baseline)
    )
    divergences = {
        aspect: greatest(F.sum(when(col("aspect") == aspect, col("bits"))), lit(0.0))
        for aspect in ASPECTS
    }
    reason = concat_ws(": ", "aspect", "value")
    return (
        with_totals.withColumn("bits", kl_term)
        .groupBy("host_name", "event_day")
        .agg(
            F.max(day_total).alias("documents"),
            *(
                F.round(bits, 6).alias(f"{aspect}_departure")
                for aspect, bits in divergences.items()
            ),
            F.round(sum(divergences.values()), 6).alias("score"),
            max_by(reason, struct("bits", reason)).alias("main_reason"),
        )
    )
