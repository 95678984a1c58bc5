"""Saved search server responses, with one JSON body per page of a paginated scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    json_tuple,
    posexplode,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from trailsift import schemas
from trailsift.functions.json_values import (
    json_integer,
    json_text,
    once,
    parse_leniently,
    parse_object,
)

HIT_ORDER = ("index_name", "scan_id", "page_no", "hit_no")

# Parse hits as strings first, so that one malformed hit cannot make the whole page unreadable.
_PAGE_FIELDS = "hits: struct<total: string, hits: array<string>>"
_HIT_FIELDS = """
    _source: struct<
        message: string, outcome: string, host: struct<name: string>,
        winlog: struct<event_data: struct<SubjectUserName: string, SubjectDomainName: string>>>
"""

# Matches the opening quote of a string whose decoded value would look like the start of an object.
_QUOTE_BEFORE_BRACE = r'"(?=(?: |\\[ntr]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB]))'


def read_pages(
    spark: SparkSession, path: str, source_format: str = "parquet"
) -> DataFrame:
    return (
        spark.read.format(source_format).schema(schemas.RESULT_PAGES_SCHEMA).load(path)
    )


def _nullify_string_hits(hits: Column, body: Column) -> Column:
    """Replace each hit that is a JSON string containing a serialized object with null.

    Parsed as text, such a hit looks like a real object. The rare body that may contain one is
    reparsed with a letter prefixed to those strings, so that only real objects start with a brace.
    """
    reparsed = parse_object(
        regexp_replace(body, _QUOTE_BEFORE_BRACE, '"x'), _PAGE_FIELDS
    )
    objects = zip_with(
        hits, reparsed.hits.hits, lambda hit, s: when(s.startswith("{"), hit)
    )
    return when(body.rlike(_QUOTE_BEFORE_BRACE), objects).otherwise(hits)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body into ``total_hits`` and ``hits``, which is null for an unreadable page.

    A page is readable if its body is a JSON object with an array at ``hits.hits``.
    """
    parsed_df = pages.withColumn("page", once(parse_object(col("body"), _PAGE_FIELDS)))
    return parsed_df.withColumn("total", json_tuple("page.hits.total", "value")).select(
        "scan_id",
        "index_name",
        "page_no",
        json_integer(col("total")).alias("total_hits"),
        once(_nullify_string_hits(col("page.hits.hits"), col("body"))).alias("hits"),
    )


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("hits").isNull()).select(
        "scan_id", "index_name", "page_no"
    )


def explode_hits(parsed_df: DataFrame) -> DataFrame:
    """Explode hits into flat events, numbered from 1 within each page. Missing fields are null."""
    page_cols = ("scan_id", "index_name", "page_no")
    hits = parsed_df.select(
        *page_cols, "total_hits", posexplode("hits").alias("place", "text")
    )
    return hits.withColumn(
        "hit", once(parse_leniently(col("text"), _HIT_FIELDS))
    ).select(
        *page_cols,
        (col("place") + 1).alias("hit_no"),
        "total_hits",
        *(
            json_text(col(f"hit._source.{schemas.EVENT_FIELDS[name]}")).alias(name)
            for name in ("host_name", "user_name", "user_domain", "outcome", "message")
        ),
    )


def summarize_page_errors(parsed_df: DataFrame) -> DataFrame:
    """Return a ``fault`` message per affected index: its unreadable page count and first one."""
    first_page = F.min(struct("scan_id", "page_no"))
    details = (
        count_distinct("scan_id", "page_no"),
        first_page["page_no"],
        first_page["scan_id"],
    )
    error_message = format_string(
        "unreadable pages: %d; the first is page %d of scan %d", *details
    )
    return (
        unreadable_pages(parsed_df)
        .groupBy("index_name")
        .agg(error_message.alias("fault"))
    )
