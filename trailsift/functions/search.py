"""Predicates that mirror the semantics of a search server's query clauses."""

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, col, lit, lower, regexp_extract_all

_WORD_CHARS = r"\p{L}\p{N}_"
_TOKEN_PATTERN = rf"[{_WORD_CHARS}]++(?:[.'][{_WORD_CHARS}]++)*+"
_TOKEN_START_PATTERN = rf"(?:^[.']?|[^{_WORD_CHARS}.']|[^{_WORD_CHARS}][.'])"
_TOKEN_END_PATTERN = rf"(?![.']?[{_WORD_CHARS}])"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, numbers and '_'.

    A single dot or apostrophe between these characters does not split a token.
    """
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def term(field: str, value: str) -> Column:
    """Check that the field equals the value exactly. The filter is pushed down to the file scan."""
    return col(field) == lit(value)


def match(field: str, text: str) -> Column:
    """Check whether the field and the text have at least one token in common."""
    return arrays_overlap(tokens(field), tokens(lit(text)))


def has_any_token(lowercase_text: Column, query_tokens: Sequence[str]) -> Column:
    """Apply ``match`` semantics to long lowercase text and a query already split by ``tokens``.

    The text is not tokenized. A substring prefilter eliminates most rows, and a regex checks
    token boundaries in the rest.
    """
    pattern = f"{_TOKEN_START_PATTERN}(?:{'|'.join(map(re.escape, query_tokens))}){_TOKEN_END_PATTERN}"
    return any_of(map(lowercase_text.contains, query_tokens)) & lowercase_text.rlike(
        pattern
    )


def all_of(clauses: Iterable[Column]) -> Column:
    """Combine the clauses with AND. An empty iterable matches every document."""
    return reduce(operator.and_, clauses, lit(True))


def any_of(clauses: Iterable[Column]) -> Column:
    return reduce(operator.or_, clauses, lit(False))


def is_account(account: str, by_word: bool = False) -> Column:
    """Match the account's events by exact user name, or by token if ``by_word`` is set."""
    return (match if by_word else term)("user_name", account)


def is_failure() -> Column:
    return term("outcome", "failure")


def is_success() -> Column:
    return term("outcome", "success")
