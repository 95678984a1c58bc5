"""Exact set similarity join, using signatures made of several rare items.

Sets are passed as ``members``, distinct rows of ``(set_id, item)``. Only a dozen or so items are
ever collected into one row, so sets can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import running_sum, with_running_aggregates
from trailsift.stores.scratch import materialize, release

_BITMAP_WORDS = 4
_OVERLAP_PER_CLASS = 8
_MAX_WORDS = 6
_BUCKET_KEYS = ("signature", "other_size", "other_rest", "other_group")
_ROWS_PER_BUCKET_PART = 500


def jaccard(overlap: Column, size_col: str, other_size_col: str) -> Column:
    return overlap / (col(size_col) + col(other_size_col) - overlap)


def size_and_bitmap() -> list[Column]:
    """Return aggregate expressions for a set's ``size`` and ``bitmap``.

    Each item flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bit = f"pmod(xxhash64(item), {64 * _BITMAP_WORDS})"
    words = [
        expr(f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0L))")
        for word in range(_BITMAP_WORDS)
    ]
    return [count("*").alias("size"), array(*words).alias("bitmap")]


def _signatures(
    sets: DataFrame, members: DataFrame, threshold: float, words: int
) -> DataFrame:
    """Generate ``signature`` values for each set, such that similar sets share at least one.

    Items are hash-partitioned into classes. By the pigeonhole principle, two sets that share more
    than ``num_classes * (words - 1)`` items share ``words`` items of one class (Wang et al.,
    2016). A signature is such a combination of a set's rarest items. Larger sets use more classes,
    so the signature count is linear in set size, and a set also uses the classes of any larger
    potential match. ``rest`` is an upper bound on the overlap with a set whose first shared
    signature is this one.
    """
    members = join_lookup(members, sets.select("set_id", "size"), ["set_id"])
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    shared_items = join_lookup(members, frequencies.filter("frequency > 1"), ["item"])
    order_by = [desc("frequency"), "item"]
    ranked = with_running_aggregates(
        shared_items, ["set_id"], order_by, rest=running_sum(lit(1))
    )

    def get_level(overlap: Column) -> Column:
        return floor(log2(greatest(overlap / _OVERLAP_PER_CLASS, lit(1)))).cast("int")

    size = col("size")
    levels = explode(sequence(get_level(size * threshold), get_level(size + 0.5)))
    num_classes = expr("shiftleft(1, level)")
    max_overlap = (col("rest") + num_classes * (words - 1)).alias("rest")
    prefix_items = ranked.withColumn("level", levels).filter(
        max_overlap / size >= threshold
    )
    item_hash = xxhash64("item").alias("item")
    grouped = prefix_items.groupBy(
        "set_id", "size", "level", pmod(item_hash, num_classes)
    )
    combinations = grouped.agg(
        sort_array(collect_list(struct(max_overlap, item_hash)), asc=False).alias(
            "left"
        )
    )
    combinations = combinations.withColumn("signature", col("level").cast("long"))
    for _ in range(words):
        combinations = combinations.drop("at", "word").select(
            "*", posexplode("left").alias("at", "word")
        )
        combinations = combinations.withColumns(
            {
                "signature": xxhash64("signature", "word.item"),
                "left": F.slice("left", col("at") + 2, F.size("left")),
            }
        )
    return combinations.select(
        "set_id", "signature", least("word.rest", "size").alias("rest")
    )


def with_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact ``similarity`` for overlapping ``(set_id, size, other_id, other_size)`` pairs."""
    items = join_lookup(pairs.distinct(), members, ["set_id"])
    other_members = members.withColumnRenamed("set_id", "other_id")
    shared_items = join_lookup(items, other_members, ["other_id", "item"], "left_semi")
    similarity = jaccard(count("*"), "size", "other_size").alias("similarity")
    return (
        shared_items.groupBy(*pairs.columns)
        .agg(similarity)
        .select("set_id", "other_id", "similarity")
    )


def _build_buckets_and_probes(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the bucketed postings, and each query posting paired with the buckets it probes.

    Postings are bucketed by signature, size, ``rest`` and group. A set probes only the buckets
    that can meet its ``wanted`` similarity (Xiao et al., 2008). Large buckets are salted.
    """
    other_postings = postings.select(
        "signature",
        col("set_id").alias("other_id"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("size", "rest", "group", "bitmap")
        ),
    )
    bucket_sizes = other_postings.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("on_shelf")
    )
    num_salts = ceil(col("on_shelf") / _ROWS_PER_BUCKET_PART)
    bucketed = join_lookup(other_postings, bucket_sizes, _BUCKET_KEYS)
    bucketed = bucketed.withColumn("part", pmod(xxhash64("other_id"), num_salts)).drop(
        "on_shelf"
    )

    query_postings = postings.filter(col("rest") / col("size") >= col("wanted"))
    probes = (
        join_lookup(query_postings, bucket_sizes, ["signature"])
        .filter(_can_reach_threshold(least("rest", "other_rest")))
        .filter("(`group` = other_group) IS NOT TRUE")
        .withColumn("part", explode(sequence(lit(0), num_salts - 1)))
    )
    return bucketed, probes


def _join_postings(postings: DataFrame) -> DataFrame:
    bucketed, probes = _build_buckets_and_probes(postings)
    return join_lookup(probes, bucketed, [*_BUCKET_KEYS, "part"]).filter(
        "set_id <> other_id"
    )


def _find_skewed_signatures(postings: DataFrame, max_partners: int) -> DataFrame:
    """Return the signatures that average more than ``max_partners`` candidates per set."""
    _, probes = _build_buckets_and_probes(postings)
    pair_counts = (
        probes.filter("part = 0").groupBy("signature", "listed").sum("on_shelf")
    )
    skewed = pair_counts.filter(col("sum(on_shelf)") > max_partners * col("listed"))
    return materialize(
        skewed.select("signature", lit(True).alias("is_crowded")), "crowded"
    )


def generate_candidate_pairs(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    words: int,
    max_partners: int = 64,
) -> DataFrame:
    """Return both sets' columns for each shared signature under which they could meet ``wanted``.

    Skewed posting lists are not joined. Their sets are searched recursively with one more item per
    signature. A pair that could only have been found in such a list is guaranteed to share a
    longer signature, unless both sets are tiny, so tiny sets are still joined.
    """
    if "group" not in sets.columns:
        sets = sets.withColumn("group", lit(None).cast("string"))
    signatures = materialize(_signatures(sets, members, threshold, words), "signatures")
    signature_counts = signatures.groupBy("signature").agg(count("*").alias("listed"))
    postings = join_lookup(
        signatures, signature_counts.filter("listed > 1"), ["signature"]
    )
    postings = materialize(join_lookup(postings, sets, ["set_id"]), "postings")
    release(signatures)
    frequent_postings = postings.filter(col("listed") > max_partners)
    if words >= _MAX_WORDS or frequent_postings.isEmpty():
        return _join_postings(postings)
    if (skewed := _find_skewed_signatures(frequent_postings, max_partners)).isEmpty():
        return _join_postings(postings)

    flagged = join_lookup(postings, skewed, ["signature"], "left")
    joinable = flagged.filter(isnull("is_crowded") | (words / col("size") >= threshold))
    deferred_sets = materialize(
        flagged.filter("is_crowded").select(*sets.columns).distinct(), "sets"
    )
    deferred_pairs = generate_candidate_pairs(
        deferred_sets, members, threshold, words + 1, max_partners
    )
    return _join_postings(joinable.drop("is_crowded")).unionByName(deferred_pairs)


def _can_reach_threshold(max_overlap: Column) -> Column:
    return jaccard(max_overlap, "size", "other_size") >= col("wanted")


def find_exact_matches(
    sets: DataFrame, members: DataFrame, threshold: float, words: int
) -> DataFrame:
    """Return every pair that meets its first set's ``wanted`` similarity (at least ``threshold``).

    ``sets`` has the columns from ``size_and_bitmap``, ``wanted``, and an optional ``group``. Sets
    in the same group are not compared. A pair must share at least ``words`` items to be found.
    The bitmap filter prunes nearly all false positives inside the join.
    """
    hamming_distance = sum(
        expr(f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = (col("size") + col("other_size") - hamming_distance) / 2
    candidates = generate_candidate_pairs(sets, members, threshold, words).filter(
        _can_reach_threshold(max_overlap)
    )
    pairs = candidates.select("set_id", "size", "other_id", "other_size")
    return with_similarity(pairs, members).filter(col("similarity") >= threshold)
