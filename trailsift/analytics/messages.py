"""Extract fields and network addresses from the details after a message's first sentence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    instr,
    last,
    left,
    length,
    posexplode,
    split,
    substr,
    substring_index,
    when,
)

from trailsift.functions.search import is_account, is_failure
from trailsift.functions.text import network_addresses, strip
from trailsift.schemas import ARRIVAL_ORDER


def message_fields(events: DataFrame, account: str) -> DataFrame:
    """Return one row per ``<tab>Label: value`` line in the account's messages, with its section."""
    messages = (
        events.filter(is_account(account)).select(*ARRIVAL_ORDER, "message").distinct()
    )
    lines = messages.select(
        *ARRIVAL_ORDER, posexplode(split("message", "\n")).alias("place", "line")
    )
    line = col("line")
    is_indented = line.startswith("\t")
    stripped = strip(line)
    heading = when(
        ~is_indented & stripped.endswith(":"), left(stripped, length(stripped) - 1)
    )
    section = last(heading, ignorenulls=True).over(
        Window.partitionBy(*ARRIVAL_ORDER).orderBy("place")
    )
    fields = lines.withColumn("section_name", section).filter(
        is_indented & line.contains(":")
    )
    return fields.select(
        *ARRIVAL_ORDER,
        (col("place") + 1).alias("line_no"),
        "section_name",
        strip(substring_index(line, ":", 1)).alias("field_label"),
        strip(substr(line, instr(line, ":") + 1)).alias("field_value"),
    )


def source_addresses(events: DataFrame, account: str) -> DataFrame:
    """Return counts and first/last seen times for each network address in the account's messages."""
    account_events = events.filter(is_account(account))
    return (
        account_events.withColumn("address", explode(network_addresses("message")))
        .groupBy("address")
        .agg(
            count("*").alias("documents"),
            count_if(is_failure()).alias("failures"),
            count_distinct("host_name").alias("hosts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
