"""Query plans for incident investigation and for exporting logs to external investigators."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import forensics
from trailsift.jobs import reports, sharing
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.operators.aliases import NAME_FIELDS
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path

# This secret is public. Use it only to demo the export.
DEMO_SECRET = "trial"


def sign_in_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each of the account's documents to its session's sign-in time and source machine."""
    return forensics.sign_in_trail(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


SIGN_IN_TRAIL_SQL = rf"""
    WITH {sql.EVENTS_CTE},
    ticketed AS (
        SELECT DISTINCT *,
            nullif(regexp_extract(message, '\t(Ticket|Талон):\t(0x[0-9A-Fa-f]+)', 2), '') AS ticket
        FROM own
    )
    SELECT d.index_name, d.seq, d.host_name, d.ts, d.ticket, s.ts AS sign_in_ts,
        coalesce({sql.machine("s.workstation")}, s.machine) AS origin
    FROM ticketed d
    LEFT JOIN (FROM ticketed WHERE outcome = 'success' AND workstation IS NOT NULL) s
        ON s.ticket = d.ticket AND s.machine = d.machine AND s.ts <= d.ts
    {sql.qualify_first_row("d.index_name, d.seq", "s.ts DESC, s.index_name, s.seq")}
"""


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account's cross-machine timeline to CSV, corrected for clock skew, and read it back."""
    events = Snapshot(spark, data_dir).events()
    return reports.write_timeline(
        events, DEFAULT_ACCOUNT, scratch_path(spark, "timeline")
    )


ACCOUNT_TIMELINE_SQL = f"""
    WITH {sql.EVENTS_CTE},
    shifts AS (
        SELECT machine,
            floor(quantile_disc(epoch_us(ts) - epoch_us(ingested_at), 0.5) / 36e8 + 0.5) AS hours
        FROM (SELECT DISTINCT * FROM flat) GROUP BY machine
    ),
    happened AS (
        SELECT *, greatest(hours, 0)::INT AS shift_hours,
            coalesce(ts - to_hours(shift_hours), ingested_at) AS corrected_ts,
            if(machine IS NULL OR record_id IS NULL OR ts IS NULL,
                json_array(index_name, seq), json_array(machine, record_id, ts)) AS event
        FROM own_actions LEFT JOIN shifts USING (machine) {sql.qualify_first_row("event")}
    )
    SELECT row_number() OVER (ORDER BY corrected_ts, machine, record_id, index_name, seq)
            AS event_no,
        corrected_ts, machine, short_message, ts, shift_hours, index_name, seq
    FROM happened
"""


def log_wipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect record ID resets per machine, with the account's last action before each reset."""
    return forensics.log_wipes(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


LOG_WIPES_SQL = f"""
    WITH {sql.EVENTS_CTE},
    wipes AS (
        SELECT machine, ts AS restart_ts, min(record_id) AS restart_id,
            lag(ts) OVER w AS previous_ts, lag(min(record_id)) OVER w AS previous_id
        FROM flat WHERE machine IS NOT NULL AND ts IS NOT NULL AND record_id > 0
        GROUP BY machine, ts WINDOW w AS (PARTITION BY machine ORDER BY ts)
        QUALIFY 2::HUGEINT * restart_id <= previous_id
    )
    SELECT w.*, a.ts AS last_sa_ts, a.short_message AS last_sa_action
    FROM wipes w LEFT JOIN own_actions a ON a.machine = w.machine AND a.ts <= restart_ts
    {sql.qualify_first_row("w.machine, restart_ts", "a.ts DESC, index_name DESC, seq DESC")}
"""


def pseudonymise_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logs with all names and addresses pseudonymised, except the account's name."""
    output_dirs = scratch_path(spark, "shared"), scratch_path(spark, "private")
    events = Snapshot(spark, data_dir).events()
    return sharing.pseudonymise(events, DEFAULT_ACCOUNT, DEMO_SECRET, *output_dirs)


_WORD_PATTERN = r"[0-9]+(?:\.[0-9]+){3}|[\pL\pN_]+(?:-[\pL\pN_]+)*"
_TEXT_COLUMNS = (*NAME_FIELDS, "message")

PSEUDONYMISE_LOGS_SQL = rf"""
    WITH {sql.EVENTS_CTE},
    docs AS (SELECT DISTINCT * FROM flat),
    pieces AS (
        SELECT index_name, seq, field, unnest(list) AS piece, generate_subscripts(list, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(text, '{_WORD_PATTERN}|[^\pL\pN_]+') AS list
            FROM docs UNPIVOT (text FOR field IN ({", ".join(_TEXT_COLUMNS)}))
        )
    ),
    sensitive AS (
        SELECT lower(piece) AS word FROM pieces
        WHERE regexp_matches(piece, '^[\pL\pN_]') AND (field <> 'message' OR contains(piece, '.'))
        UNION
        SELECT lower(unnest(regexp_extract_all(message, '\t(?:Login|Логин):\t({_WORD_PATTERN})', 1)))
        FROM docs
    ),
    texts AS (
        SELECT index_name, seq, field, string_agg(
            coalesce('x' || sha256('{DEMO_SECRET}:' || word)[:16], piece), '' ORDER BY place
        ) AS text
        FROM pieces LEFT JOIN (FROM sensitive WHERE word <> 'sa') ON word = lower(piece)
        GROUP BY ALL
    )
    SELECT index_name, seq, ts, event_id, outcome,
        {", ".join(f"coalesce(min(text) FILTER (field = '{c}'), min({c})) AS {c}" for c in _TEXT_COLUMNS)}
    FROM docs LEFT JOIN texts USING (index_name, seq) GROUP BY ALL
"""
