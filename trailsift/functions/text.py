"""Column expressions that extract actions from messages and normalize host names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    contains,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    when,
)

from trailsift.labels import HOST_REPORT_LINE

# The Unicode whitespace characters that Python's ``str.strip`` removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Group quantifiers are possessive to avoid a stack overflow in the regex engine on long text.
_NUMBER_PATTERN = r"0x[0-9A-Fa-f]++|[0-9]++(?:\.[0-9]++)*+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = (
    rf"(?<![0-9.])\.*+({_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})\.*+(?![0-9])"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def first_sentence(message: Column | str) -> Column:
    """Return the stripped text before the first dot, or the unchanged message if it has no dot."""
    prefix = substring_index(message, ".", 1)
    return when(contains(message, lit(".")), strip(prefix)).otherwise(prefix)


def extract_action(message: Column | str) -> Column:
    """Return the message's first sentence as its action, or '' if the message is null."""
    return coalesce(first_sentence(message), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and strip the text, preserving internal whitespace."""
    return strip(lower(text))


def action_key(message: Column | str) -> Column:
    """Return the action as a key that ignores case and surrounding whitespace."""
    return normalize_text(substring_index(message, ".", 1))


def machine_of(host_name: Column | str) -> Column:
    """Return the lowercase host name without its domain, or null for '' and '-'."""
    short_name = substring_index(lower(host_name), ".", 1)
    return when(~short_name.isin("", "-"), short_name)


def mask_numbers(text: Column | str) -> Column:
    """Replace hexadecimal numbers, decimal numbers and dotted addresses with '#'."""
    return regexp_replace(text, _NUMBER_PATTERN, "#")


def extract_distinct_words(text: Column | str) -> Column:
    """Return a sorted array of the distinct words (runs of letters) in the text."""
    return sort_array(array_distinct(regexp_extract_all(text, lit(r"\p{L}++"), 0)))


def network_addresses(text: Column | str) -> Column:
    """Extract distinct IPv4 addresses verbatim, skipping any inside a longer dotted number."""
    return array_distinct(regexp_extract_all(text, lit(_IPV4_PATTERN), 1))


def format_host_line(host_name: Column | str, user_name: Column | str) -> Column:
    return format_string(HOST_REPORT_LINE, host_name, user_name)
