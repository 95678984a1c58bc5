"""Find connected components of similar lines with MinHash LSH, using only DataFrame operations.

Lines whose signatures match in a band share a bucket. Each line is compared with its bucket's
leader, which connects large clusters of near-duplicates in linear time. Buckets that still span
several components get an exact search among all lines with the same leader, so no link within a
bucket is missed. Only outliers, the lines outside the largest component, probe for matches:
pairwise on parity bitmaps if there are few, otherwise by a prefix-filter join on each line's
symmetric difference with the leader.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from trailsift.functions.search import all_of
from trailsift.operators.graph import connected_components
from trailsift.operators.joins import broadcast_if_small, join_lookup, screen
from trailsift.session import session_setting
from trailsift.stores.scratch import materialize, release

# UTF-16 code units are two bytes each, so a shingle can be sliced by offset without scanning the line.
_CHARACTER_BYTES = 2

# Bins are encoded as consecutive characters from this code point, so a list of bins is a string.
_FIRST_NAME = ord("0")

# Up to this many outliers per leader, comparing a line's parity bitmap with each is cheaper than
# shuffling its shingles. Bitmaps filter long lines poorly, so those have a much lower limit.
_PAIRED_LINES, _PAIRED_LONG_LINES = 1_024, 16
_PARITY_WORDS = 16
_LONG_LINE = 2 * 64 * _PARITY_WORDS

_TWO_LEVEL_AGGREGATION = "spark.sql.codegen.aggregate.map.twolevel.enabled"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings for linking lines whose shingle sets have a Jaccard similarity of at least ``percent``.

    A line shorter than ``characters`` is one shingle, and a character beyond U+FFFF counts as
    two. A pair with similarity J shares a bucket with probability at least
    ``1 - (1 - J ** rows) ** bands``: by default 99.5% at the threshold and 99.998% at 0.9. The
    probability is closer to 1 for pairs with fewer shingles.
    """

    characters: int = 8
    percent: int = 80
    bands: int = 10
    rows: int = 4

    def starts(self, encoded: Column | str) -> Column:
        last_start = length(encoded) - (self.characters * _CHARACTER_BYTES - 1)
        return sequence(lit(1), greatest(last_start, lit(1)), lit(_CHARACTER_BYTES))

    def shingle(self, encoded: Column | str, start: Column) -> Column:
        return substring(encoded, start, self.characters * _CHARACTER_BYTES)

    def hashes(self, line_col: str, mark: int = 0) -> Column:
        """Return the 63-bit hashes of a line's shingles, with ``mark`` appended as the lowest bit."""

        def hash_shingles(encoded: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return shiftleft(xxhash64(self.shingle(encoded, start)), 1).bitwiseOR(
                    mark
                )

            return transform(self.starts(encoded), hash_shingle)

        # Bind the bytes to a lambda variable. As a column, they would be copied for every shingle.
        return transform(array(_encode_utf16(line_col)), hash_shingles)[0]


def _encode_utf16(line_col: str) -> Column:
    return encode(make_valid_utf8(line_col), "UTF-16LE")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_id").agg(
        first("line").alias("line"), count("*").alias("copies")
    )


def _explode_distinct_hashes(df: DataFrame, hashes: Column) -> DataFrame:
    """Explode an array to one row per distinct ``shingle``, with the next smaller as ``previous``.

    Unlike Spark's array set functions, this does not build a hash table per row.
    """
    # An outer generator stops the optimizer from recomputing the array for an emptiness check.
    elements = posexplode_outer("sorted").alias("at", "shingle")
    exploded = df.withColumn("sorted", sort_array(hashes)).select("*", elements)
    with_previous = exploded.withColumn("previous", get("sorted", col("at") - 1))
    return with_previous.filter("previous IS DISTINCT FROM shingle")


def _signatures(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Compute each distinct line's ``minima`` by one-permutation hashing (Li, Owen and Zhang, 2012).

    Each shingle is hashed once and updates the minimum of one bin, all within a single
    code-generated loop. Empty bins are null.
    """
    num_bins = similarity.bands * similarity.rows
    encoded = _deduplicate_lines(lines).select(
        "line_id", _encode_utf16("line").alias("encoded")
    )
    shingles = encoded.withColumn("at", explode(similarity.starts("encoded")))
    hashed = shingles.withColumn(
        "hash", F.hash(similarity.shingle("encoded", col("at")))
    )
    binned = hashed.withColumn(
        "bin", shiftright(col("hash").bitwiseAND(0xFFFF) * num_bins, 16)
    )
    minima = array(
        *(expr(f"min(hash) FILTER (WHERE bin = {i})") for i in range(num_bins))
    )
    return binned.groupBy("line_id").agg(minima.alias("minima"))


def _bin_permutations(
    spark: SparkSession, similarity: LineSimilarityConfig
) -> list[str]:
    """Return a pseudorandom permutation of all bins for each (bin, band row), encoded as a string."""
    num_bins = similarity.bands * similarity.rows
    num_rows = similarity.rows
    sort_key = f"hash(int(draw DIV {num_rows}), source, draw % {num_rows})"
    order_sql = f"sort_array(transform(sequence(0, {num_bins - 1}), source -> struct({sort_key}, source)))"
    result = spark.sql(
        f"SELECT transform(sequence(0, {num_bins * num_rows - 1}), draw -> {order_sql})"
    ).first()
    return [
        "".join(chr(_FIRST_NAME + source) for _, source in permutation)
        for permutation in result[0]
    ]


def band_keys(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return a (``line_id``, ``bucket``) row for each LSH band of each distinct line.

    A band is ``rows`` adjacent bins. If any of them is empty, the band is densified: each row takes
    the first non-empty bin in its own permutation, so bands stay independent however few shingles
    a line has. Few shingles also give a noisy sample, so each empty bin adds a densified band.
    """
    rows = range(similarity.rows)
    bin_index = col("bin")
    band_minima = [get("minima", bin_index + row) for row in rows]
    is_full = all_of(map(isnotnull, band_minima))
    permutations = _bin_permutations(lines.sparkSession, similarity)
    # An array filter would be interpreted once per bin, whereas these expressions use codegen.
    bin_chars = enumerate(sorted(permutations[0]))
    empty_bins = (when(isnull(get("minima", i)), char) for i, char in bin_chars)
    signatures = _signatures(lines, similarity).withColumn(
        "empty", concat_ws("", *empty_bins)
    )
    bins = signatures.select("*", posexplode_outer("minima").alias("bin", "own"))
    bands = bins.filter((bin_index % len(rows) == 0) | isnull("own"))

    permutation_array = split(lit(" ".join(permutations)), " ")
    trimmed = (
        ltrim(get(permutation_array, bin_index * len(rows) + row), col("empty"))
        for row in rows
    )
    densified = (get("minima", F.ascii(chars) - _FIRST_NAME) for chars in trimmed)
    bucket = when(is_full, xxhash64(bin_index, *band_minima))
    return bands.select(
        "line_id",
        bucket.otherwise(xxhash64(-1 - bin_index, *densified)).alias("bucket"),
    )


def _find_shared_buckets(
    lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``line_id``, ``bucket`` and bucket ``size`` for buckets with more than one line."""
    postings = materialize(band_keys(lines, similarity), "bands")
    sizes = postings.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    # Most buckets are unique, so the small first-level hash map fills quickly and then only adds probes.
    with session_setting(lines.sparkSession, _TWO_LEVEL_AGGREGATION, "false"):
        sizes = materialize(sizes, "buckets")
    prefiltered = (
        screen(postings, sizes.select("bucket"), "likely")
        .filter("likely")
        .drop("likely")
    )
    members = materialize(prefiltered.join(sizes, "bucket"), "members")
    release(postings, sizes)
    return members


def _with_bucket_leaders(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than two lines, adding the bucket's ``leader``.

    The leader is the most representative line, ranked by total bucket size and then by copy count.
    """
    total_sizes = members.groupBy("line_id").agg(F.sum("size").alias("reach"))
    members = members.filter("size > 2")
    scored = members.join(total_sizes, "line_id").join(texts, "line_id")
    leader_id = F.max(struct("reach", "copies", "line_id"))["line_id"]
    return join_lookup(
        members, scored.groupBy("bucket").agg(leader_id.alias("leader")), ["bucket"]
    )


def _to_canonical_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate two-column undirected edges, with the smaller ID as ``src`` and the larger as ``dst``."""
    ordered = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS src", "greatest(a, b) AS dst"
    )
    return ordered.distinct()


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the pairs, materialized, with a ``similar`` flag based on exact Jaccard similarity."""
    for side in ("src", "dst"):
        pairs = join_lookup(
            pairs, texts.select("line_id", "line").toDF(side, f"{side}_line"), [side]
        )
    tagged_hashes = concat(
        similarity.hashes("src_line"), similarity.hashes("dst_line", mark=1)
    )
    shingles = _explode_distinct_hashes(pairs, tagged_hashes)
    intersection_size = count_if(expr("previous ^ shingle = 1"))
    is_similar = 100 * intersection_size >= similarity.percent * (
        count("*") - intersection_size
    )
    return materialize(
        shingles.groupBy("src", "dst").agg(is_similar.alias("similar")), "verified"
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``line_id`` if the line has no links."""
    joined = df.join(components.withColumnRenamed("node", "line_id"), "line_id", "left")
    return joined.withColumn("component", coalesce("component", "line_id"))


def _find_unresolved_lines(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the lines of buckets that span several components and may contain uncompared pairs.

    ``leaders`` lists the leaders of those buckets, at most one per band of the line.
    """
    labelled = with_component(members, broadcast_if_small(components))
    is_split = F.min("component") < F.max("component")
    bucket_flags = labelled.groupBy("bucket").agg(is_split.alias("split"))
    unresolved = join_lookup(
        labelled, bucket_flags.filter("split"), ["bucket"], "left_semi"
    )
    return unresolved.groupBy("line_id", "component").agg(
        collect_set("leader").alias("leaders")
    )


def _flag_skewed_leaders(lines: DataFrame) -> DataFrame:
    """Group each line's ``leaders`` by whether they are too skewed (``crowded``) to compare pairwise.

    Each entry holds the ``leader``, its number of ``lines`` and their largest component, ``main``.
    """
    is_long = (length("line") > _LONG_LINE).alias("is_long")
    line_leaders = lines.select(
        "line_id", "component", is_long, explode("leaders").alias("leader")
    )
    component_stats = line_leaders.groupBy("leader", "component").agg(
        count("*").alias("members"), count_if("is_long").alias("long")
    )
    num_outliers = F.sum("members") - F.max("members")
    leader_stats = component_stats.groupBy("leader").agg(
        F.sum("members").alias("lines"),
        F.max(struct("members", "component"))["component"].alias("main"),
        ((num_outliers > _PAIRED_LINES) | (F.sum("long") > _PAIRED_LONG_LINES)).alias(
            "crowded"
        ),
    )
    grouped = join_lookup(line_leaders, leader_stats, ["leader"]).groupBy(
        "line_id", "crowded"
    )
    flagged = grouped.agg(
        collect_list(struct("leader", "lines", "main")).alias("leaders")
    )
    return flagged.join(lines.drop("leaders"), "line_id")


def _can_be_similar(distance: Column, similarity: LineSimilarityConfig) -> Column:
    """Check if lines ``a`` and ``b`` can meet the threshold when they differ in ``distance`` shingles."""
    size_sum = expr("a.size + b.size")
    return (100 + similarity.percent) * distance <= (
        100 - similarity.percent
    ) * size_sum


def _aggregate_parity_bitmap(
    shingles: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``extra_aggs`` and a parity bitmap in which each distinct ``shingle`` flips one bit."""
    with_bits = shingles.selectExpr(
        "*",
        f"shiftright(shingle, 1) & {_PARITY_WORDS - 1} AS word",
        "shiftleft(1L, int(shiftright(shingle, 58))) AS bit",
    )
    words = range(_PARITY_WORDS)
    parity_aggs = (
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0) AS p{i}")
        for i in words
    )
    return with_bits.groupBy(*keys).agg(*extra_aggs, *parity_aggs)


def _parity_hamming_distance() -> Column:
    """Return the Hamming distance of bitmaps ``a`` and ``b``, a lower bound on differing shingles."""
    return expr(" + ".join(f"bit_count(a.p{i} ^ b.p{i})" for i in range(_PARITY_WORDS)))


def _pairs_by_parity(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return candidates covering all similar pairs with the same leader and different components.

    Only parity bitmaps are shuffled. The join is salted: a leader's lines are hashed into tiles and
    its outliers are replicated to every tile, so the number of comparisons per line and per tile
    does not grow with the main component.
    """
    shingles = _explode_distinct_hashes(
        lines.repartition("line_id"), similarity.hashes("line")
    )
    bitmaps = _aggregate_parity_bitmap(shingles, ["line_id"], count("*").alias("size"))
    line_leaders = lines.select("line_id", "component", inline("leaders"))
    with_bitmaps = line_leaders.join(materialize(bitmaps, "parities"), "line_id")
    last_tile = expr(f"lines DIV {_PAIRED_LINES + 1}")
    salted = with_bitmaps.withColumn("tile", pmod(xxhash64("line_id"), last_tile + 1))
    all_tiles = explode(sequence(lit(0), last_tile))
    outliers = with_bitmaps.filter("component <> main").withColumn("tile", all_tiles)
    join_condition = expr("""a.leader = b.leader AND a.tile = b.tile
        AND (b.component = b.main OR a.component < b.component)""")
    min_distance = greatest(_parity_hamming_distance(), expr("abs(a.size - b.size)"))
    join_condition &= _can_be_similar(min_distance, similarity)
    candidates = outliers.alias("a").join(salted.alias("b"), join_condition)
    return _to_canonical_pairs(candidates.select("a.line_id", "b.line_id"))


def _diff_against_leaders(
    lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Compute ``departures``, the symmetric difference of the shingles of each line and leader.

    ``size`` is the line's shingle count, ``growth`` is that count minus the leader's, and
    ``linked`` indicates whether the two are in the same component.
    """
    line_leaders = lines.select(
        "line_id", "component", "line", explode("leaders.leader").alias("leader")
    )
    leaders = (
        line_leaders.filter("line_id = leader")
        .drop("leader")
        .toDF("leader", "centre", "model")
    )
    line_leaders = join_lookup(line_leaders, leaders, ["leader"]).repartition("line_id")
    hashed = line_leaders.withColumns(
        {"a": similarity.hashes("line"), "b": similarity.hashes("model")}
    )
    diffs = hashed.selectExpr(
        "*", "array_except(a, b) AS added", "array_except(b, a) AS lost"
    )
    return diffs.selectExpr(
        "line_id",
        "leader",
        "component",
        "component = centre AS linked",
        "bigint(size(array_distinct(a))) AS size",
        "bigint(size(added) - size(lost)) AS growth",
        "concat(added, lost) AS departures",
    )


def _prefix_postings(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Index each line by those of its rarest ``departures`` that could be a new link's first match.

    Two lines differ in exactly the departures they do not share. ``unshared`` counts those found in
    no other component, and the parity bitmap covers the rest. Lines whose first match is at a given
    departure differ in all earlier ones (``passed``) and share at most the remainder (``ahead``).

    A line outside the leader's component is not similar to the leader. It can only be similar to a
    line inside that is closer to it than the leader is, which requires sharing about half of that
    line's departures.
    """
    percent = similarity.percent
    keys = ["leader", "shingle"]
    with_totals = lines.withColumn("total", size("departures").cast("long"))
    shingles = with_totals.withColumn("shingle", explode("departures")).drop(
        "departures"
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    frequencies = shingles.groupBy(*keys).agg(count("*").alias("holders"), is_shared)
    frequencies = materialize(
        frequencies.filter("is_shared").drop("is_shared"), "holders"
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    line_columns = with_totals.drop("departures").columns
    shared_shingles = join_lookup(shingles, broadcast_if_small(frequencies), keys)
    ranked = _aggregate_parity_bitmap(
        shared_shingles, line_columns, rarest_first.alias("shared")
    )
    ranked = ranked.withColumn("unshared", col("total") - size("shared"))
    postings = ranked.select("*", posexplode("shared").alias("at", "shingle"))
    position = col("unshared") + col("at")
    postings = postings.withColumns(
        {"passed": position, "ahead": col("total") - position}
    )
    in_prefix = postings.filter(f"{percent} * passed <= {100 - percent} * size").filter(
        f"NOT linked OR {100 + percent} * (passed - ahead) < {100 - percent} * growth"
    )
    return in_prefix.drop("linked", "growth", "total", "shared", "at")


def _pairs_by_prefix(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return candidates covering all similar pairs with the same leader and different components.

    Within a posting list, lines of the largest component are joined only with lines outside it.
    """
    keys = ["leader", "shingle"]
    diffs = materialize(_diff_against_leaders(lines, similarity), "departures")
    postings = materialize(_prefix_postings(diffs, similarity), "prefixes")
    slack = expr(
        f"{100 - similarity.percent} * size - {100 + similarity.percent} * passed"
    )
    component_stats = postings.groupBy(*keys, "component").agg(
        count("*").alias("lines"), F.max(slack).alias("most_slack")
    )
    list_stats = component_stats.groupBy(*keys).agg(
        F.max(struct("lines", "component"))["component"].alias("main"),
        F.max("most_slack").alias("most_slack"),
        count("*").alias("components"),
    )
    eligible = join_lookup(postings, list_stats.filter("components > 1"), keys)
    eligible = materialize(eligible.filter(slack + col("most_slack") >= 0), "lists")
    release(diffs, postings)
    join_condition = expr("""a.leader = b.leader AND a.shingle = b.shingle
        AND (b.component = b.main OR a.component < b.component)""")
    join_condition &= _can_be_similar(
        expr("a.passed + b.passed + abs(a.ahead - b.ahead)"), similarity
    )
    join_condition &= _can_be_similar(
        expr("a.unshared + b.unshared") + _parity_hamming_distance(), similarity
    )
    candidates = (
        eligible.filter("component <> main")
        .alias("a")
        .join(eligible.alias("b"), join_condition)
    )
    return _to_canonical_pairs(candidates.select("a.line_id", "b.line_id"))


def find_line_components(
    lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return a materialized table mapping each linked ``line_id``, as ``node``, to its ``component``.

    ``lines`` must have ``line_id`` and ``line`` columns and may contain duplicates.
    """
    members = _find_shared_buckets(lines, similarity)
    line_ids = broadcast_if_small(
        materialize(members.select("line_id").distinct(), "ids")
    )
    texts = materialize(
        _deduplicate_lines(lines.join(line_ids, "line_id", "left_semi")), "texts"
    )
    bucket_pairs = (
        members.filter("size = 2")
        .groupBy("bucket")
        .agg(F.min("line_id"), F.max("line_id"))
    )
    members = materialize(_with_bucket_leaders(members, texts), "members")
    leader_pairs = members.filter("line_id <> leader").select("line_id", "leader")
    first_pass = _verify(
        _to_canonical_pairs(leader_pairs.union(bucket_pairs.drop("bucket"))),
        texts,
        similarity,
    )
    components = materialize(
        connected_components(first_pass.filter("similar")), "components"
    )

    unresolved = materialize(
        _find_unresolved_lines(members, components).join(texts, "line_id"), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    flagged = materialize(_flag_skewed_leaders(unresolved), "unsettled")
    release(unresolved)
    pairs = _pairs_by_parity(flagged.filter("NOT crowded"), similarity)
    if not (skewed := flagged.filter("crowded")).isEmpty():
        pairs = pairs.union(_pairs_by_prefix(skewed, similarity)).distinct()
    second_pass = _verify(
        pairs.join(first_pass, ["src", "dst"], "left_anti"), texts, similarity
    )
    edges = second_pass.filter("similar").drop("similar").union(components)
    return materialize(connected_components(edges), "components")
