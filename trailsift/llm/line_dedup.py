"""Deduplicate identical or similar lines using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trailsift.functions.json_values import once
from trailsift.llm.similar_lines import (
    LineSimilarityConfig,
    find_line_components,
    with_component,
)
from trailsift.llm.texts import WORD_PATTERN
from trailsift.operators.joins import broadcast_if_small
from trailsift.stores.scratch import materialize


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 64-bit hash of the line as ``line_id``."""
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("row_key"))
    indexed_lines = posexplode(split("text", "\n")).alias("place", "line")
    has_words = (F.ascii("line") > ord(" ")) | col("line").rlike(WORD_PATTERN)
    lines = keyed_docs.select("doc_id", "row_key", indexed_lines).filter(has_words)
    return lines.withColumn("line_id", xxhash64("line"))


def _find_duplicate_line_positions(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each row's duplicate line positions (``places``), excluding each component's first."""
    labelled = with_component(occurrences, broadcast_if_small(components))
    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "row_key", "place")
    component_stats = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    first_occurrences = broadcast_if_small(
        materialize(component_stats.filter("n > 1").drop("n"), "firsts")
    )
    duplicates = labelled.join(first_occurrences, "component").filter(
        sort_key != col("first")
    )
    return duplicates.groupBy("row_key").agg(collect_set("place").alias("places"))


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. For each component of similar lines, only the first occurrence
    in the smallest ``doc_id`` is kept. Blank lines are always kept.

    Null text stays null and has zero lines. Text with all lines removed becomes empty, and long
    texts and lines are compared without truncation. Rows with the same id and text count as one
    document and get the same result. Other rows that share an id are ordered by hash, and null
    ids sort last. Other columns pass through; existing ``n_lines`` and ``n_removed`` are replaced.
    """
    lines = _explode_lines(docs)
    occurrences = materialize(lines.drop("line"), "occurrences")
    components = find_line_components(lines.select("line_id", "line"), similarity)
    duplicates = broadcast_if_small(
        materialize(_find_duplicate_line_positions(occurrences, components), "later")
    )

    # Store intermediate values in the two output columns to avoid collisions with input columns.
    duplicates = duplicates.select(struct("row_key", "places").alias("n_lines"))
    join_condition = _row_key() == col("n_lines.row_key")
    joined = docs.drop("n_lines", "n_removed").join(duplicates, join_condition, "left")
    line_array = col("n_removed")
    duplicate_positions = col("n_lines.places")
    retained_positions = array_except(
        sequence(lit(0), size(line_array) - 1), duplicate_positions
    )
    deduped_text = array_join(
        transform(retained_positions, lambda pos: line_array[pos]), "\n"
    )
    return joined.withColumn("n_removed", once(split("text", "\n"))).withColumns(
        {
            "text": when(duplicate_positions.isNull(), col("text")).otherwise(
                deduped_text
            ),
            "n_lines": coalesce(array_size(line_array), lit(0)),
            "n_removed": coalesce(array_size(duplicate_positions), lit(0)),
        }
    )
