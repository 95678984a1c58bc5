"""Evaluation of many saved searches in a single scan of the events.

A search consists of the clause rows that share a ``search_id``. A document must match all of them.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    lower,
    when,
)

from trailsift.functions.search import all_of, has_any_token, term, tokens
from trailsift.operators.joins import join_lookup
from trailsift.schemas import EVENT_FIELDS

MAX_INLINE_CLAUSES = 300

_MAX_INLINE_TEXT = 400
_CLAUSE_KINDS = ("term", "match")
_TEXT_COLUMNS = (
    "message",
    "outcome",
    "host_name",
    "user_name",
    "user_domain",
    "workstation",
)
_COLUMN_BY_PATH = {EVENT_FIELDS[name]: name for name in _TEXT_COLUMNS}
_DOCUMENT_COLUMNS = ("index_name", "seq", "host_name")


def run_searches(
    events: DataFrame, clauses: DataFrame, max_inline: int = MAX_INLINE_CLAUSES
) -> DataFrame:
    """Return one row per search and matching document.

    Up to ``max_inline`` short clauses are inlined as scan predicates, so only the results are
    shuffled. Otherwise, the clauses are joined to the documents' values and tokens. Both plans
    tokenize the clauses with the same expression, so they match the same documents.
    """
    tokenized = clauses.withColumn("tokens", array_distinct(tokens("query_text")))
    clause_rows = tokenized.take(max_inline + 1)
    max_text_length = max(
        (len(clause.query_text or "") for clause in clause_rows), default=0
    )
    if len(clause_rows) <= max_inline and max_text_length <= _MAX_INLINE_TEXT:
        matches = _search_by_predicates(events, clause_rows)
    else:
        matches = _search_by_join(events, clauses)
    return matches.select("search_id", *_DOCUMENT_COLUMNS).distinct()


def _build_predicate(clause: Row) -> Column:
    column = _COLUMN_BY_PATH.get(clause.field_path)
    if (
        clause.clause_kind not in _CLAUSE_KINDS
        or column is None
        or clause.query_text is None
    ):
        return lit(False)
    if clause.clause_kind == "term":
        return term(column, clause.query_text)
    return has_any_token(col(f"lowered_{column}"), clause.tokens)


def _search_by_predicates(events: DataFrame, clauses: list[Row]) -> DataFrame:
    searches = defaultdict(list)
    # Evaluate short fields first, so most documents short-circuit before the message is searched.
    for clause in sorted(clauses, key=lambda clause: clause.field_path == "message"):
        searches[clause.search_id].append(_build_predicate(clause))
    hits = array(
        *(
            when(all_of(predicates), search_id)
            for search_id, predicates in searches.items()
        )
    )
    lowercased = events.withColumns(
        {f"lowered_{name}": lower(name) for name in _TEXT_COLUMNS}
    )
    return lowercased.withColumn(
        "search_id", explode(array_compact(hits.cast("array<bigint>")))
    )


def _search_by_join(events: DataFrame, clauses: DataFrame) -> DataFrame:
    def explode_join_keys(text_col: str) -> Column:
        kind = col("clause_kind")
        match_tokens = when(kind == "match", array_distinct(tokens(text_col)))
        return explode(match_tokens.when(kind == "term", array(text_col)))

    clause_cols = ["clause_kind", "field_path", "query_text"]
    clauses = clauses.distinct()
    clause_counts = clauses.groupBy("search_id").agg(count("*").alias("required"))
    clause_keys = join_lookup(clauses, clause_counts, ["search_id"]).withColumn(
        "key", explode_join_keys("query_text")
    )

    fields = create_map(
        *(c for p, name in _COLUMN_BY_PATH.items() for c in (lit(p), name))
    )
    document_keys = (
        events.select(*_DOCUMENT_COLUMNS, explode(fields).alias("field_path", "text"))
        .filter("text IS NOT NULL")
        .withColumn("clause_kind", explode(lit([*_CLAUSE_KINDS])))
        .select(
            *_DOCUMENT_COLUMNS,
            "clause_kind",
            "field_path",
            explode_join_keys("text").alias("key"),
        )
    )
    matches = join_lookup(
        document_keys, clause_keys, ["clause_kind", "field_path", "key"]
    )
    grouped = matches.groupBy("search_id", "required", *_DOCUMENT_COLUMNS)
    return grouped.agg(count_distinct(*clause_cols).alias("met")).filter(
        "met = required"
    )
