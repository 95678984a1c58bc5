"""Log template mining from word frequencies alone, without rules for the variable fields.

Distinct lines are grouped by whitespace layout. Each line's words are sorted by descending
frequency, which makes the line a path in a prefix tree (Zhang et al., 2017). The shared prefix is
constant text; once the tree fans out, the remaining words are variable slots. A message's template
concatenates the templates of its lines, and filling in the slots reconstructs the message.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    flatten,
    floor,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import BROADCAST_BYTES, join_lookup, join_salted
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.scratch import materialize, release

SLOT = "<*>"

_WORD = r"\S++"

# A line includes its line break and any empty lines that follow it.
_LINE = r"[^\n]++[\r\n]*+|[\r\n]++|^\z"

# Memory overhead per line, excluding its text, and the target bytes aggregated per task.
_LINE_BYTES = 128
_TASK_BYTES = 64 << 20


def _tokenize_line(line: str) -> Column:
    return regexp_extract_all(line, lit(_WORD), 0)


def _find_slots(lines: DataFrame, min_values: int) -> DataFrame:
    """Return the word depths (``steps``) and ``first_slot`` depth for each ``line_id`` with words."""
    layout = xxhash64(regexp_replace("line", _WORD, "w"))
    words = lines.withColumn("layout", layout).select(
        "line_id", "layout", posexplode(_tokenize_line("line")).alias("place", "word")
    )
    words = materialize(words, "line-words")
    word_key = ["layout", "place", "word"]
    counts = words.groupBy(*word_key).agg(count("*").alias("lines"))
    counts = materialize(counts.withColumn("support", col("lines")), "word-counts")

    path_window = Window.partitionBy("line_id").orderBy(desc("support"), "place")
    prefix_hash = bit_xor(xxhash64(*word_key)).over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    nodes = join_salted(words, counts, word_key, "lines")
    nodes = nodes.withColumns(
        {"trunk": prefix_hash, "step": row_number().over(path_window)}
    )
    nodes = materialize(nodes.drop("layout", "support"), "line-paths")
    release(words, counts)
    # A line's most frequent word has no prefix and is always treated as constant text.
    branch_key = ["trunk", "place"]
    fans_out = count_distinct("word") >= min_values
    branches = (
        nodes.filter(isnotnull("trunk"))
        .groupBy(*branch_key)
        .agg(fans_out.alias("fans_out"))
    )
    nodes = join_lookup(
        nodes, materialize(branches.filter("fans_out"), "forks"), branch_key, "left"
    )
    return nodes.groupBy("line_id").agg(
        sort_array(collect_list(struct("place", "step")))["step"].alias("steps"),
        F.min(when(col("fans_out"), col("step"))).alias("first_slot"),
    )


def learn_line_templates(lines: DataFrame, min_values: int) -> DataFrame:
    """Add the ``pattern`` and slot ``values`` to a DataFrame with one row per distinct ``line``."""

    def is_slot(word: Column, depth: Column) -> Column:
        # A word containing the slot placeholder must be a slot, or the template would be ambiguous.
        return (depth >= col("first_slot")) | word.contains(SLOT)

    keyed = materialize(
        lines.withColumn("line_id", monotonically_increasing_id()), "lines"
    )
    with_slots = keyed.join(_find_slots(keyed, min_values), "line_id", "left")
    template_words = zip_with(
        "words", "steps", lambda w, n: when(is_slot(w, n), SLOT).otherwise(w)
    )
    slot_values = zip_with("words", "steps", lambda w, n: when(is_slot(w, n), w))
    segments = zip_with(
        split("line", _WORD), template_words, lambda sep, word: concat_ws("", sep, word)
    )
    return with_slots.withColumn("words", _tokenize_line("line")).select(
        *lines.columns,
        coalesce(array_join(segments, ""), "line").alias("pattern"),
        coalesce(array_compact(slot_values), array()).alias("values"),
    )


def _explode_lines(messages: DataFrame) -> DataFrame:
    numbered_lines = posexplode(regexp_extract_all("message", lit(_LINE), 0))
    return messages.select("doc", numbered_lines.alias("line_no", "line"))


def _estimate_join_sizing(patterns: DataFrame) -> tuple[int, int]:
    """Estimate the minimum ``count`` for a line to be broadcast and the message partition count."""
    row_bytes = octet_length("line") * 2 + size("values") * 16 + _LINE_BYTES
    by_frequency = patterns.groupBy(floor(8 * log2("count")).alias("band"))
    buckets = by_frequency.agg(
        F.max("count"), F.sum(row_bytes), F.sum(row_bytes * col("count"))
    ).collect()
    min_broadcast_count = 1
    remaining_bytes = BROADCAST_BYTES
    for _, max_count, bucket_bytes, _ in sorted(buckets, reverse=True):
        if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
            min_broadcast_count = max_count + 1
            break
    return min_broadcast_count, sum(bucket[-1] for bucket in buckets) // _TASK_BYTES


def _lookup_line_templates(messages: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each ``doc`` with its line templates as an unordered ``parts`` array.

    Each message is shuffled once as a whole, and its common lines are resolved with a broadcast
    join. Only the rare lines go through a shuffle join.
    """
    min_broadcast_count, num_partitions = _estimate_join_sizing(patterns)
    num_partitions = max(
        num_partitions, messages.sparkSession.sparkContext.defaultParallelism
    )
    is_common = col("count") >= min_broadcast_count
    common_patterns = broadcast(patterns.filter(is_common).drop("count"))

    def collect_parts(lines: DataFrame, output_col: str) -> DataFrame:
        part = when(isnotnull("pattern"), struct("line_no", "pattern", "values"))
        # The aggregation sorts the lines, which is much faster on a leading numeric key than a struct.
        grouped = lines.groupBy(xxhash64("doc").alias("hash"), "doc")
        return grouped.agg(collect_list(part).alias(output_col)).drop("hash")

    lines = _explode_lines(messages.repartition(num_partitions, "doc").distinct())
    documents = collect_parts(lines.join(common_patterns, "line", "left"), "parts")
    if min_broadcast_count == 1:
        return documents
    rare_lines = _explode_lines(messages).join(common_patterns, "line", "left_anti")
    rare_lines = join_salted(rare_lines, patterns.filter(~is_common), ["line"], "count")
    rare_lines = collect_parts(
        rare_lines.repartition(num_partitions, "doc").distinct(), "rare"
    )
    parts = coalesce(concat("parts", "rare"), "parts")
    return documents.join(rare_lines, "doc", "left").select("doc", parts.alias("parts"))


def learned_message_templates(events: DataFrame, min_values: int = 5) -> DataFrame:
    """Return the ``template_text`` and ordered ``slot_values`` of each document with a message.

    A position becomes a slot once ``min_values`` distinct words have followed the same prefix.
    """
    messages = filter_not_null(events, "message").select(
        struct(*ARRIVAL_ORDER).alias("doc"), "message"
    )
    distinct_lines = _explode_lines(messages).groupBy("line").count()
    patterns = materialize(
        learn_line_templates(distinct_lines, min_values), "line-templates"
    )
    documents = _lookup_line_templates(messages, patterns).withColumn(
        "parts", sort_array("parts")
    )
    template = array_join("parts.pattern", "")
    return documents.select(
        "doc.*",
        xxhash64(template).alias("template_id"),
        template.alias("template_text"),
        flatten("parts.values").alias("slot_values"),
    )
