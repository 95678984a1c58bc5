"""Helpers for building test data and comparing results."""

import csv
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trailsift.operators.extract import flatten
from trailsift.sources.snapshot import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 4, 9)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_EVENT_DATA_FIELDS = dict.fromkeys(
    ["SubjectUserName", "SubjectDomainName", "WorkstationName"], _TEXT
)
_WINLOG_FIELDS = {
    "event_id": pa.int32(),
    "record_id": _LONG,
    "event_data": pa.struct(_EVENT_DATA_FIELDS),
}
TABLE_COLUMNS = {
    "winlog_docs": {
        "index_name": _TEXT,
        "seq": _LONG,
        "ts": _TIME,
        "ingested_at": _TIME,
        "message": _TEXT,
        "outcome": _TEXT,
        "host": pa.struct({"name": _TEXT}),
        "winlog": pa.struct(_WINLOG_FIELDS),
    },
    "export_lines": {"index_name": _TEXT, "seq": _LONG, "raw_line": _TEXT},
    "result_pages": {
        "scan_id": _LONG,
        "index_name": _TEXT,
        "page_no": _LONG,
        "body": _TEXT,
    },
    "prior_report": dict.fromkeys(
        ["host_name", "user_name", "index_name", "short_message", "message"], _TEXT
    ),
    "index_catalog": {"index_name": _TEXT, "created_at": _TIME},
    "ledger_lines": {"line_no": _LONG, "raw_line": _TEXT},
    "search_clauses": {
        "search_id": _LONG,
        "clause_kind": _TEXT,
        "field_path": _TEXT,
        "query_text": _TEXT,
    },
}

_seq_counter = count(1)


def at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def document(message="Signed in.", host="h1", user="sa", index="idx-a", **fields):
    """Build a nested winlog document. ``seq`` auto-increments unless it is passed explicitly."""
    event_data = {
        "SubjectUserName": user,
        "SubjectDomainName": fields.pop("domain", None),
        "WorkstationName": fields.pop("workstation", None),
    }
    winlog = {name: fields.pop(name, None) for name in ("event_id", "record_id")}
    return {
        "index_name": index,
        "seq": next(_seq_counter),
        "ts": START_TIME,
        "message": message,
        "outcome": "success",
        "host": {"name": host},
        "winlog": {**winlog, "event_data": event_data},
        **fields,
    }


def create_arrow_table(table, rows):
    columns = TABLE_COLUMNS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), TABLE_SCHEMAS[table])


def create_events_df(spark, documents):
    return flatten(create_df(spark, "winlog_docs", documents))


def create_catalog_df(spark, *index_names):
    return create_df(
        spark, "index_catalog", [(name, START_TIME) for name in index_names]
    )


def write_snapshot(folder, **tables):
    Path(folder).mkdir(exist_ok=True)
    for table in TABLE_COLUMNS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            f"{folder}/{table}.parquet",
        )
    return str(folder)


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Return a Counter of rows, for comparisons that ignore order but count duplicates."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(result_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def column(df, name):
    return sorted(row[name] for row in df.collect())


def list_part_files(folder):
    """Return the folder's part files in sorted order, skipping hidden (``_``-prefixed) paths."""
    part_files = Path(folder).rglob("part-*")
    return sorted(
        f
        for f in part_files
        if not any(p[0] == "_" for p in f.relative_to(folder).parts)
    )


def read_text(folder):
    return b"".join(file.read_bytes() for file in list_part_files(folder)).decode()


def read_csv(file):
    with open(file, encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))
