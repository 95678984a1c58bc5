"""Input schemas and column groups shared across the library."""

DOCUMENTS_SCHEMA = """
    index_name string, seq bigint, ts timestamp_ntz, ingested_at timestamp_ntz,
    message string, outcome string, host struct<name: string>,
    winlog struct<
        event_id: int, record_id: bigint,
        event_data: struct<
            SubjectUserName: string, SubjectDomainName: string, WorkstationName: string>>
"""
LOG_LINES_SCHEMA = """
    seq bigint, ts timestamp_ntz, ingested_at timestamp_ntz, host_name string, user_name string,
    user_domain string, workstation string, event_id int, record_id bigint, outcome string,
    message string, raw_line string, index_name string, line_status string
"""
EXPORT_LINES_SCHEMA = "index_name string, seq bigint, raw_line string"
RESULT_PAGES_SCHEMA = "scan_id bigint, index_name string, page_no bigint, body string"
INDEX_CATALOG_SCHEMA = "index_name string, created_at timestamp_ntz"
LEDGER_LINES_SCHEMA = "line_no bigint, raw_line string"
SEARCH_CLAUSES_SCHEMA = (
    "search_id bigint, clause_kind string, field_path string, query_text string"
)
SEEN_KEYS_SCHEMA = "host_name string, short_message string"
REPORT_SCHEMA = """
    host_name string, user_name string, index_name string, short_message string, message string
"""

# Maps each flattened event column to its field path in the nested document.
EVENT_FIELDS = {
    "index_name": "index_name",
    "seq": "seq",
    "ts": "ts",
    "ingested_at": "ingested_at",
    "host_name": "host.name",
    "user_name": "winlog.event_data.SubjectUserName",
    "user_domain": "winlog.event_data.SubjectDomainName",
    "workstation": "winlog.event_data.WorkstationName",
    "event_id": "winlog.event_id",
    "record_id": "winlog.record_id",
    "outcome": "outcome",
    "message": "message",
}

REPORT_COLUMNS = ("host_name", "user_name", "index_name", "short_message", "message")

# Document key, which also defines arrival order. Rows with the same key are duplicates.
ARRIVAL_ORDER = ("index_name", "seq")

# Deduplication key for the action audit.
HOST_ACTION_KEY = ("host_name", "short_message")

# Grouping key for sessions, sign-in attempts and daily counts.
ACCOUNT_HOST_KEY = ("user_name", "host_name")
