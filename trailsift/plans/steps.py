"""Individual audit pipeline steps, exposed as plans so that each one's output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.functions import text
from trailsift.functions.search import is_account
from trailsift.jobs import reports
from trailsift.labels import DEFAULT_ACCOUNT, HOST_REPORT_LINE
from trailsift.operators import dedup, extract, indices
from trailsift.operators.ordered import with_global_row_number
from trailsift.plans import sql_views as sql
from trailsift.schemas import ARRIVAL_ORDER, HOST_ACTION_KEY, REPORT_COLUMNS
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.ledger import Ledger, read_ledger
from trailsift.stores.report import Report, read_external_report, select_report_keys
from trailsift.stores.scratch import scratch_path

_AUDITED_COLUMNS = (*ARRIVAL_ORDER, "host_name", "user_name", "message")
_REQUIRED_COLUMNS = ("host_name", "message")


def _read_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).events().filter(is_account(DEFAULT_ACCOUNT))


def _read_account_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_lenient(_read_account_events(spark, data_dir)).select(
        *REPORT_COLUMNS, "seq"
    )


def list_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty indices sorted by name, which is their order of precedence in an audit."""
    return indices.list_indices(Snapshot(spark, data_dir).documents()).orderBy(
        "index_name"
    )


LIST_INDICES_SQL = "SELECT DISTINCT index_name FROM winlog_docs ORDER BY index_name"


def pending_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty indices that are not recorded in the ledger file."""
    snapshot = Snapshot(spark, data_dir)
    stored_indices = indices.list_indices(snapshot.documents())
    return indices.pending_indices(
        stored_indices, read_ledger(spark, snapshot.restore_ledger())
    )


PENDING_INDICES_SQL = f"""
    WITH {sql.LEDGER_CTE} SELECT index_name FROM winlog_docs EXCEPT SELECT index_name FROM ledger
"""


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's documents, excluding indices already recorded in the ledger."""
    processed_indices = indices.IndexSet(
        indices.list_indices(Snapshot(spark, data_dir).ledger())
    )
    return processed_indices.skip(_read_account_events(spark, data_dir)).select(
        *_AUDITED_COLUMNS
    )


SKIP_PROCESSED_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}
    SELECT {", ".join(_AUDITED_COLUMNS)} FROM own ANTI JOIN ledger USING (index_name)
"""


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending indices to the ledger and read back its entries."""
    snapshot = Snapshot(spark, data_dir)
    ledger = Ledger(
        spark, scratch_path(spark, "ledger"), inherited=snapshot.restore_ledger()
    )
    ledger.record(
        indices.pending_indices(
            indices.list_indices(snapshot.documents()), ledger.entries()
        )
    )
    return ledger.entries()


APPEND_LEDGER_SQL = f"""
    WITH {sql.LEDGER_CTE}
    FROM ledger UNION ALL (SELECT index_name FROM winlog_docs EXCEPT SELECT index_name FROM ledger)
"""


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the audited fields of every document as flat columns."""
    return Snapshot(spark, data_dir).events().select(*_AUDITED_COLUMNS)


PROJECT_FIELDS_SQL = (
    f"WITH {sql.EVENTS_CTE} SELECT {', '.join(_AUDITED_COLUMNS)} FROM flat"
)


def extract_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the audited fields of every document, filling nulls with defaults."""
    return extract.extract_lenient(Snapshot(spark, data_dir).events()).select(
        *_AUDITED_COLUMNS
    )


EXTRACT_LENIENT_SQL = f"WITH {sql.EVENTS_CTE} SELECT {', '.join(_AUDITED_COLUMNS)} FROM {sql.with_defaults('flat')}"


def extract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's documents that have both a host and a message."""
    return extract.extract_strict(
        _read_account_events(spark, data_dir), _REQUIRED_COLUMNS
    ).select(*_AUDITED_COLUMNS)


EXTRACT_STRICT_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {", ".join(_AUDITED_COLUMNS)} FROM own WHERE host_name IS NOT NULL AND message IS NOT NULL
"""


def strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's documents with a null host or message, listing the missing fields."""
    return extract.find_strict_rejects(
        _read_account_events(spark, data_dir), _REQUIRED_COLUMNS
    )


STRICT_REJECTS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT index_name, seq, concat_ws(',',
        if(host_name IS NULL, 'host.name', NULL), if(message IS NULL, 'message', NULL)
    ) AS missing_fields
    FROM own WHERE missing_fields <> ''
"""


def extract_first_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first sentence of every message."""
    events = Snapshot(spark, data_dir).events()
    return events.select(
        *ARRIVAL_ORDER, text.first_sentence("message").alias("short_message")
    )


FIRST_SENTENCE_SQL = f"""
    SELECT index_name, seq, {sql.first_sentence("message")} AS short_message FROM winlog_docs
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's action key by lowercasing and trimming its first sentence."""
    action_key = text.normalize_text(text.first_sentence("message"))
    return (
        Snapshot(spark, data_dir)
        .events()
        .select(*ARRIVAL_ORDER, action_key.alias("action_key"))
    )


NORMALIZE_TEXT_SQL = (
    f"WITH {sql.EVENTS_CTE} SELECT index_name, seq, action_key FROM flat"
)


def build_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each of the account's documents to a report row, without deduplication."""
    return extract.select_report_columns(_read_account_actions(spark, data_dir))


SHAPE_REPORT_SQL = f"WITH {sql.EVENTS_CTE} SELECT {sql.REPORT_COLUMNS} FROM own_actions"


def order_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``position`` in arrival order, which decides the duplicate to keep."""
    return with_global_row_number(
        Snapshot(spark, data_dir).events().select(*ARRIVAL_ORDER).distinct(),
        ARRIVAL_ORDER,
    )


ORDER_BY_ARRIVAL_SQL = """
    SELECT *, row_number() OVER (ORDER BY index_name, seq) AS position
    FROM (SELECT DISTINCT index_name, seq FROM winlog_docs)
"""


def first_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's first document per host."""
    events_with_host = extract.filter_not_null(
        _read_account_events(spark, data_dir), "host_name"
    )
    return dedup.keep_first(
        events_with_host.select("host_name", "user_name", *ARRIVAL_ORDER), ["host_name"]
    )


FIRST_PER_HOST_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT host_name, user_name, index_name, seq FROM own WHERE host_name IS NOT NULL
    {sql.qualify_first_row("host_name")}
"""


def format_host_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the host report line for each of the account's hosts."""
    line = text.format_host_line("host_name", "user_name")
    return first_per_host(spark, data_dir).select("host_name", line.alias("line_text"))


FORMAT_HOST_LINE_SQL = f"""
    SELECT host_name, printf('{HOST_REPORT_LINE}', host_name, user_name) AS line_text
    FROM ({FIRST_PER_HOST_SQL})
"""


def write_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the host report for all stored indices, in the catalog or not, and return its lines."""
    hosts = first_per_host(spark, data_dir)
    return reports.write_host_report(
        hosts, DEFAULT_ACCOUNT, scratch_path(spark, "hosts")
    )


WRITE_HOST_REPORT_SQL = sql.host_report(f"({FIRST_PER_HOST_SQL})")


def first_per_host_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's first document per (host, action)."""
    return dedup.keep_first(_read_account_actions(spark, data_dir), HOST_ACTION_KEY)


FIRST_PER_HOST_ACTION_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.REPORT_COLUMNS}, seq FROM own_actions {sql.qualify_first_row("host_name, short_message")}
"""


def first_per_index_host_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's first document per (index, host, action)."""
    return dedup.keep_first(
        _read_account_actions(spark, data_dir), ["index_name", *HOST_ACTION_KEY]
    )


FIRST_PER_INDEX_HOST_ACTION_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.REPORT_COLUMNS}, seq FROM own_actions
    {sql.qualify_first_row("index_name, host_name, short_message")}
"""


def first_per_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's first complete document per action across all hosts, ignoring case."""
    complete_events = extract.extract_strict(
        _read_account_events(spark, data_dir), _REQUIRED_COLUMNS
    )
    return dedup.keep_first_per_action(complete_events.select(*REPORT_COLUMNS, "seq"))


FIRST_PER_ACTION_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.REPORT_COLUMNS}, seq
    FROM {sql.with_defaults("own WHERE host_name IS NOT NULL AND message IS NOT NULL")}
    {sql.qualify_first_row("action_key")}
"""


def get_first_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all the account's documents from the first index containing each (host, action)."""
    return dedup.keep_first_index_rows(_read_account_actions(spark, data_dir))


DEBUT_INDEX_ROWS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.REPORT_COLUMNS}, seq FROM own_actions
    QUALIFY rank() OVER (PARTITION BY host_name, short_message ORDER BY index_name) = 1
"""


def read_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (host, action) keys from the prior CSV report."""
    report = read_external_report(spark, Snapshot(spark, data_dir).restore_report())
    return select_report_keys(report).distinct()


READ_REPORT_KEYS_SQL = f"WITH {sql.KNOWN_KEYS_CTE} FROM known"


def exclude_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's documents whose (host, action) key is not in the prior report."""
    known_keys = select_report_keys(Snapshot(spark, data_dir).prior_report())
    return dedup.exclude_known(_read_account_actions(spark, data_dir), known_keys)


EXCLUDE_KNOWN_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.KNOWN_KEYS_CTE}
    SELECT {sql.REPORT_COLUMNS}, seq
    FROM own_actions ANTI JOIN known USING (host_name, short_message)
"""


def append_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all the account's documents to the prior CSV report and read it back."""
    prior_report_path = Snapshot(spark, data_dir).restore_report()
    report = Report(spark, scratch_path(spark, "report"), prior_report_path)
    report.append(_read_account_actions(spark, data_dir))
    return report.rows()


APPEND_CSV_REPORT_SQL = f"""
    WITH {sql.EVENTS_CTE} FROM prior_report UNION ALL SELECT {sql.REPORT_COLUMNS} FROM own_actions
"""
