"""Resample sources to target weights with entropy balancing, using only DataFrame operations.

Among all per-document sampling rates that meet each source's target word count, entropy
balancing (Hainmueller, 2012) selects those closest to one copy per document. The rates have the
form ``min(max_copies, exp(tilt * size))``, where each source's tilt minimises a convex dual.

Documents with the same source and size form a stratum and share a rate, so every step but the
last works on per-stratum counts. The number of strata in a source is bounded by the word count
of its longest document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trailsift.llm.texts import WORD_PATTERN, column_named
from trailsift.operators.joins import broadcast_if_small, join_lookup
from trailsift.operators.ordered import with_global_row_number
from trailsift.stores.scratch import materialize, release

_TOLERANCE = 1e-6
_ROWS_PER_BUCKET = 500


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def compute_source_targets(
    strata: DataFrame, weights: Sequence[float], total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over the ``max_copies`` cap."""
    size = col("size")
    words = col("size") * col("documents")
    sources = strata.groupBy("source").agg(
        F.sum(words).alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(F.sum(words * size.cast("double")), F.sum(words)).alias("typical"),
    )
    sources = with_global_row_number(
        sources.withColumn("last", isnull("source")), ["last", "source"]
    )
    weight = lit([float(w) for w in weights])[(col("position") - 1) % len(weights)]
    sources = materialize(
        sources.withColumn("weight", weight).drop("last", "position"), "sources"
    )

    max_words = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = (total_share * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    rate = when(exponent < math.log(max_copies), exp(exponent)).otherwise(
        float(max_copies)
    )
    return when((col("size") > 0) & (col("target") > 0), rate).otherwise(0.0)


def solve_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's tilt by applying Newton's method to the dual.

    Each iteration computes the gradient and Hessian in one aggregation. Sources share no
    documents, so the Hessian is diagonal. The cap makes the gradient non-smooth, so a step that
    would leave the bracket around the root falls back to bisection.
    """
    tilt, target = col("tilt"), col("target")
    log_ratio = coalesce(log(try_divide(target, col("source_size"))), lit(0.0))
    bounds = [
        try_divide(log_ratio, col(size_col)) for size_col in ("shortest", "longest")
    ]
    initial_tilt = when(target >= col("source_size") * max_copies, float(max_copies))
    initial_tilt = initial_tilt.otherwise(try_divide(log_ratio, col("typical")))
    initial_state = {
        "tilt": initial_tilt,
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    state = materialize(targets.withColumns(initial_state), "tilt")

    expected_words = col("documents") * col("size") * _sampling_rate(max_copies)
    curvature = when(
        _sampling_rate(max_copies) < max_copies, expected_words * col("size")
    )
    gradient = F.sum(expected_words) - target
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, F.sum(curvature))
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    needs_update = (F.abs(gradient) > _TOLERANCE * target) & (next_tilt != tilt)
    while True:
        joined = join_lookup(strata, state, ["source"])
        updated = joined.groupBy(
            "source", "source_size", "target", "tilt", "low", "high"
        ).agg(
            struct(
                when(needs_update, next_tilt).otherwise(tilt).alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                needs_update.alias("is_open"),
            ).alias("next")
        )
        prev_state = state
        state = materialize(
            updated.select("source", "source_size", "target", "next.*"), "tilt"
        )
        release(prev_state)
        if state.filter("is_open").isEmpty():
            return state.select("source", "source_size", "target", "tilt")


def _round_classes(rated_strata: DataFrame) -> DataFrame:
    """Add ``rounded_up``, the number of documents per stratum whose rate is rounded up.

    Systematic rounding in size order preserves the length distribution. If it misses the target,
    a correction pass flips the rounding of the shortest eligible documents until the target is
    crossed. A second pass reduces the overshoot as far as it can.
    """
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    size = col("size")
    doc_count = col("documents")
    rounded_up = col("rounded_up")
    expected_count = doc_count * (col("rate") - floor("rate"))
    running_total = F.sum(expected_count).over(cumulative_window)
    systematic_count = floor(running_total + 0.5) - floor(
        running_total - expected_count + 0.5
    )
    rounded = rated_strata.withColumn("rounded_up", systematic_count)

    residual = col("target") - F.sum(
        size * (doc_count * floor("rate") + rounded_up)
    ).over(source_window)
    capacity = (
        when(col("missing") < 0, rounded_up)
        .when(expected_count > 0, doc_count - rounded_up)
        .otherwise(0)
    )
    docs_needed = try_divide(
        F.abs("missing")
        - (F.sum(capacity * size).over(cumulative_window) - capacity * size),
        size,
    )
    for flip_count in (ceil(docs_needed), floor(docs_needed + 0.5)):
        adjustment = greatest(least(flip_count, capacity), lit(0)) * signum(
            "missing"
        ).cast("long")
        rounded = rounded.withColumn("missing", residual).withColumn(
            "rounded_up", rounded_up + adjustment
        )
    return rounded.drop("missing")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and integer ``copies`` to every row.

    ``weights`` are assigned cyclically to sources in code point order, with null last. The word
    budget is ``total_share`` times the total word count. ``copies`` is ``rate`` rounded up or
    down so that each source misses its target by at most half its longest document. Ties between
    documents of equal size are broken by a hash of ``doc_id``, the text and ``seed``, so the
    result is deterministic.

    Null or blank text has size 0 and no copies. Duplicate rows count as separate documents, and
    ids may be null. Other columns pass through; any with one of the five output names is replaced.
    """
    if not weights or min(weights) < 0 or total_share < 0 or max_copies < 1:
        raise ValueError(
            "weights and share must not be negative, and max_copies is 1 at least"
        )
    alias_to_name = {f"carried_{i}": name for i, name in enumerate(docs.columns)}
    sized_docs = docs.select(
        *(column_named(name).alias(alias) for alias, name in alias_to_name.items()),
        "source",
        word_count("text").alias("size"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    )
    draws = materialize(sized_docs.drop(*alias_to_name), "draws")
    strata = draws.groupBy("source", "size").agg(count("*").alias("documents"))
    strata = materialize(strata, "classes")
    targets = compute_source_targets(strata, weights, total_share, max_copies)
    tilted_strata = join_lookup(
        strata, solve_tilts(strata, targets, max_copies), ["source"]
    )
    rounded_strata = materialize(
        _round_classes(tilted_strata.withColumn("rate", _sampling_rate(max_copies))),
        "rounded",
    )

    added_cols = ["size", "source_size", "target", "rate", "copies"]
    passthrough_cols = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in added_cols
    )
    return _assign_copies(sized_docs, draws, rounded_strata).select(
        *passthrough_cols, *added_cols
    )


def _assign_copies(
    sized_docs: DataFrame, draws: DataFrame, rounded_strata: DataFrame
) -> DataFrame:
    """Add ``copies``, rounding the rate up for the first ``rounded_up`` documents of each stratum.

    Large strata are split into hash buckets (``lot``) and numbered bucket by bucket.
    """
    rounded_strata = broadcast_if_small(rounded_strata)
    bucket_keys = ["source", "size", "lot"]

    def with_bucket(df: DataFrame) -> DataFrame:
        num_buckets = ceil(col("documents") / _ROWS_PER_BUCKET)
        return join_lookup(df, rounded_strata, bucket_keys[:2]).withColumn(
            "lot", pmod("draw", num_buckets)
        )

    offset = F.sum("count").over(
        Window.partitionBy(*bucket_keys[:2]).orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        with_bucket(draws)
        .groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("ahead"))
    )
    bucket_offsets = broadcast_if_small(materialize(bucket_offsets, "lots"))
    stratum_rank = col("ahead") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    )
    copies = floor("rate").cast("int") + (stratum_rank <= col("rounded_up")).cast("int")
    return join_lookup(with_bucket(sized_docs), bucket_offsets, bucket_keys).withColumn(
        "copies", copies
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a zero-based ``copy`` index."""
    sampled = plan.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def number_copies(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of identical rows.

    Other columns pass through; an existing ``copy`` column is replaced.
    """
    rows = docs.drop("copy").select(struct("*").alias("row"))
    row_counts = rows.groupBy("row").agg(count("*").alias("copies"))
    return explode_copies(row_counts).select("row.*", "copy")
