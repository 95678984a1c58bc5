"""Shared CTEs and SQL fragments for the plans' DuckDB reference queries."""

from trailsift.functions.text import WHITE_SPACE
from trailsift.labels import (
    HOST_REPORT_LINE,
    HOST_REPORT_TITLE,
    HOST_REPORT_TOTAL,
    UNKNOWN,
)

WHITESPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
REPORT_COLUMNS = "host_name, user_name, index_name, short_message, message"


def first_sentence(column: str) -> str:
    return f"if(contains({column}, '.'), trim(split_part({column}, '.', 1), {WHITESPACE_SQL}), {column})"


def action_key(column: str) -> str:
    return f"trim(lower(string_split({column}, '.')[1]), {WHITESPACE_SQL})"


def machine(column: str) -> str:
    return f"nullif(nullif(string_split(lower({column}), '.')[1], ''), '-')"


def tokens(column: str) -> str:
    return rf"regexp_extract_all(lower({column}), '[\pL\pN_]+(?:[.''][\pL\pN_]+)*')"


def with_defaults(relation: str) -> str:
    """Build a subquery that fills null fields with defaults and adds ``short_message``."""
    message_expr = "coalesce(message, '')"
    return f"""(
        SELECT * REPLACE (
            coalesce(host_name, '{UNKNOWN}') AS host_name,
            coalesce(user_name, '{UNKNOWN}') AS user_name,
            {message_expr} AS message
        ), {first_sentence(message_expr)} AS short_message
        FROM {relation}
    )"""


def qualify_first_row(partition_by: str, order_by: str = "index_name, seq") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def host_report(hosts_relation: str) -> str:
    """Build a query for the numbered lines of the host report, given each host's first event."""
    return f"""
        SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
        FROM (
            SELECT list_concat(
                [printf('{HOST_REPORT_TITLE}', 'sa'), repeat('=', 50), ''],
                list(printf('{HOST_REPORT_LINE}', host_name, 'sa') ORDER BY index_name, seq),
                ['', repeat('=', 50), printf('{HOST_REPORT_TOTAL}', count(*))]
            ) AS lines
            FROM {hosts_relation}
        )
    """


EVENTS_CTE = f"""
    flat AS (
        SELECT index_name, seq, ts, ingested_at, message, outcome, host.name AS host_name,
            winlog.event_id AS event_id, winlog.record_id AS record_id,
            winlog.event_data.SubjectUserName AS user_name,
            winlog.event_data.SubjectDomainName AS user_domain,
            winlog.event_data.WorkstationName AS workstation,
            {machine("host.name")} AS machine, {action_key("message")} AS action_key
        FROM winlog_docs
    ),
    own AS (SELECT * FROM flat WHERE user_name = 'sa'),
    own_actions AS {with_defaults("own")}
"""

LEDGER_CTE = f"""
    ledger AS (
        SELECT trim(raw_line, {WHITESPACE_SQL}) AS index_name FROM ledger_lines WHERE index_name <> ''
    ),
    pending AS (SELECT index_name FROM index_catalog EXCEPT SELECT index_name FROM ledger)
"""

KNOWN_KEYS_CTE = """
    known AS (
        SELECT DISTINCT coalesce(host_name, '') AS host_name,
            coalesce(short_message, '') AS short_message
        FROM prior_report
    )
"""

AUDIT_RUN_CTE = f"""
    {EVENTS_CTE}, {LEDGER_CTE}, {KNOWN_KEYS_CTE},
    run AS (SELECT * FROM own_actions SEMI JOIN pending USING (index_name)),
    unreported AS (SELECT * FROM run ANTI JOIN known USING (host_name, short_message))
"""

_PARSED_LINES_CTE = """
    parsed AS (SELECT *, if(json_valid(raw_line), raw_line, NULL)::JSON AS doc FROM dumped),
    lines AS (
        SELECT index_name, seq, doc,
            CASE
                WHEN trim(raw_line, ' ') = '' THEN 'blank'
                WHEN json_type(doc) = 'OBJECT'
                    AND coalesce(json_type(doc, '$.host'), 'NULL') IN ('OBJECT', 'NULL')
                    AND coalesce(json_type(doc, '$.winlog'), 'NULL') IN ('OBJECT', 'NULL')
                    AND coalesce(json_type(doc, '$.winlog.event_data'), 'NULL')
                        IN ('OBJECT', 'NULL')
                    THEN 'sound'
                ELSE 'corrupt'
            END AS status,
            doc ->> '$.host.name' AS host_name,
            doc ->> '$.winlog.event_data.SubjectUserName' AS user_name,
            doc ->> '$.winlog.event_data.SubjectDomainName' AS user_domain,
            doc ->> '$.outcome' AS outcome,
            doc ->> '$.message' AS message
        FROM parsed
    )
"""

NUMBERED_DUMP_CTE = f"dumped AS (FROM export_lines), {_PARSED_LINES_CTE}"

BARE_DUMP_CTE = f"""
    dumped AS (
        SELECT * REPLACE (translate(raw_line, chr(13) || chr(10), '  ') AS raw_line)
        FROM export_lines
    ),
    {_PARSED_LINES_CTE}
"""

DUMP_TIMESTAMP_SQL = """
    if(regexp_matches(doc ->> '$."@timestamp"', 'T.*(Z|[+-][0-9:]+)$'),
        make_timestamp(epoch_us(try_cast(doc ->> '$."@timestamp"' AS TIMESTAMPTZ))), NULL)
"""

PAGES_CTE = """
    bodies AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS page FROM result_pages),
    saved AS (
        SELECT scan_id, index_name, page_no,
            if(json_type(page, '$.hits.total.value') IN ('BIGINT', 'UBIGINT'),
                try_cast(page ->> '$.hits.total.value' AS BIGINT), NULL) AS total_hits,
            if(json_type(page, '$.hits.hits') = 'ARRAY', json_extract(page, '$.hits.hits[*]'), NULL)
                AS hit_list
        FROM bodies
    ),
    hits AS (
        SELECT scan_id, index_name, page_no, hit_no::INT AS hit_no, total_hits,
            hit ->> '$._source.host.name' AS host_name,
            hit ->> '$._source.winlog.event_data.SubjectUserName' AS user_name,
            hit ->> '$._source.winlog.event_data.SubjectDomainName' AS user_domain,
            hit ->> '$._source.outcome' AS outcome,
            hit ->> '$._source.message' AS message
        FROM (
            SELECT * EXCLUDE (hit_list),
                unnest(hit_list) AS hit, generate_subscripts(hit_list, 1) AS hit_no
            FROM saved
        )
    )
"""
