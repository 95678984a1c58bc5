"""Consistent pseudonymization of names and IP addresses in fields and message text.

The set of names is derived from the whole log and grows with the fleet, so it is joined to each
line's candidate words, and the line is rewritten using only its own matches. Words never span a
line feed, so each distinct line is processed once, however many messages contain it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    get,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    when,
)

from trailsift.operators.joins import join_lookup, screen
from trailsift.schemas import ARRIVAL_ORDER

NAME_FIELDS = ("host_name", "user_name", "user_domain", "workstation")

# Index names share a prefix, so sorting is much faster with the document number first.
DOCUMENT_KEY = [*reversed(ARRIVAL_ORDER)]

# Count and length limits for names that are pseudonymized once and broadcast.
# All other names are pseudonymized row by row.
_COMMON_NAMES, _COMMON_NAME_BYTES = 150_000, 48

_LETTER = r"\p{L}\p{N}_"
_ADDRESS = r"[0-9]++(?:\.[0-9]++){3}"
_WORD = rf"{_ADDRESS}|[{_LETTER}]++(?:-[{_LETTER}]++)*+"
_WORD_OR_GAP = rf"{_WORD}|[^{_LETTER}]++"

# Captures the account name after the English or Russian "Login" label in the message details.
_AFTER_LOGIN = rf"\t(?:Login|Логин):(?=\t({_WORD}))"


def _tokenize(text: Column | str) -> Column:
    """Split text into words, preserving case. IPv4 addresses and hyphenated words stay whole."""
    return regexp_extract_all(text, lit(_WORD), 0)


def pseudonymize_word(word: Column, secret: str) -> Column:
    """Return the pseudonym of a lowercase word. Hashing with a secret prevents dictionary attacks."""
    return concat(lit("x"), left(sha2(concat(lit(f"{secret}:"), word), 256), lit(16)))


def _is_account_word(word: Column, account: str) -> Column:
    return array_contains(_tokenize(lower(lit(account))), word)


def _replace_sensitive_words(
    text: str, is_sensitive: Callable[[Column], Column], secret: str
) -> Column:
    def replace_token(token: Column) -> Column:
        return when(
            is_sensitive(token), pseudonymize_word(lower(token), secret)
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(_WORD_OR_GAP), 0)
    return array_join(transform(tokens, replace_token), "")


def _pseudonymize_name(field: str, account: str, secret: str) -> Column:
    def is_name(token: Column) -> Column:
        return token.rlike(f"^[{_LETTER}]") & ~_is_account_word(lower(token), account)

    return _replace_sensitive_words(field, is_name, secret)


def _message_lines() -> Column:
    return split("message", "\n")


def distinct_lines(events: DataFrame) -> DataFrame:
    """Return each distinct message ``line`` with a ``line_id``, stable only once materialized."""
    lines = events.select(explode(_message_lines()).alias("line")).distinct()
    return lines.withColumn("line_id", monotonically_increasing_id())


def field_values(events: DataFrame) -> DataFrame:
    """Return each distinct ``name`` in the name fields with its ``count``."""
    return (
        events.select(explode(array(*NAME_FIELDS)).alias("name"))
        .groupBy("name")
        .count()
    )


def common_names(values: DataFrame, account: str, secret: str) -> DataFrame:
    """Build a lookup table from ``name`` to ``aliased`` for the most frequent field values."""
    candidates = values.filter(
        (col("count") > 1) & (octet_length("name") <= _COMMON_NAME_BYTES)
    )
    top_names = candidates.orderBy(desc("count"), "name").limit(_COMMON_NAMES)
    return top_names.select(
        "name", _pseudonymize_name("name", account, secret).alias("aliased")
    )


def extract_known_names(values: DataFrame, lines: DataFrame, account: str) -> DataFrame:
    """Return each lowercase ``word`` in a name field or login, excluding the account's own words."""
    logins = lines.select(explode(regexp_extract_all("line", lit(_AFTER_LOGIN), 1)))
    names = values.select("name").union(logins)
    words = names.distinct().select(explode(_tokenize("name")).alias("word"))
    words = words.select(lower("word").alias("word")).distinct()
    return words.filter(~_is_account_word(col("word"), account))


def find_sensitive_words(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Return each ``line`` containing IP addresses or ``names``, with the matches in ``says``.

    Both inputs must be materialized. Words are keyed by the ``line_id`` of ``lines`` to avoid
    shuffling a long line with each of its words.
    """
    words = lines.select("line_id", explode(_tokenize("line")).alias("word"))
    is_address = col("word").contains(".")
    screened = screen(words.withColumn("word", lower("word")), names, "may_be_name")
    candidates = screened.filter(col("may_be_name") | is_address)
    flagged = join_lookup(
        candidates, names.withColumn("is_name", lit(True)), ["word"], "left"
    )
    matches = flagged.filter(col("is_name") | is_address)
    matches_by_line = matches.groupBy("line_id").agg(collect_set("word").alias("says"))
    return lines.join(matches_by_line, "line_id").drop("line_id")


def pseudonymize_lines(sensitive_lines: DataFrame, secret: str) -> DataFrame:
    """Add ``aliased``: the ``line`` with each word in ``says`` replaced by its pseudonym."""
    aliased = _replace_sensitive_words(
        "line", lambda token: array_contains("says", lower(token)), secret
    )
    return sensitive_lines.withColumn("aliased", aliased)


def build_message_edits(events: DataFrame, aliased_lines: DataFrame) -> DataFrame:
    """Return ``line_nos`` and ``new_lines`` for each event matching the materialized ``aliased_lines``."""
    lines = events.select(
        *DOCUMENT_KEY, posexplode(_message_lines()).alias("line_no", "line")
    )
    candidates = screen(lines, aliased_lines.select("line"), "may_change").filter(
        "may_change"
    )
    changed = join_lookup(candidates, aliased_lines.select("line", "aliased"), ["line"])
    # Repartition first: partial aggregation before the shuffle would only sort the lines twice.
    by_document = changed.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    edits = by_document.agg(collect_list(struct("line_no", "aliased")).alias("edit"))
    return edits.selectExpr(
        *DOCUMENT_KEY, "edit.line_no AS line_nos", "edit.aliased AS new_lines"
    )


def pseudonymize_events(
    events: DataFrame, name_lookup: DataFrame, account: str, secret: str
) -> DataFrame:
    """Pseudonymize the name fields and apply ``new_lines`` to the message, preserving other text."""

    def apply_edit(line: Column, line_no: Column) -> Column:
        edit_index = array_position("line_nos", line_no).cast("int") - 1
        return coalesce(get("new_lines", edit_index), line)

    for field in NAME_FIELDS:
        joined = events.join(
            broadcast(name_lookup.toDF(field, "_aliased")), field, "left"
        )
        aliased = coalesce("_aliased", _pseudonymize_name(field, account, secret))
        events = joined.withColumn(field, aliased).drop("_aliased")
    return events.withColumn(
        "message", array_join(transform(_message_lines(), apply_edit), "\n")
    )
