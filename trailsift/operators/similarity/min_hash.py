"""Banded MinHash LSH, which finds nearly all similar pairs with bounded comparisons per set."""

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    size,
)

from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import with_global_row_number
from trailsift.operators.similarity.search import with_similarity
from trailsift.stores.scratch import materialize

BANDS = 32

_ROWS_PER_BAND = 2
_REFINING_ROWS = 6
_NUM_MIN_HASHES = BANDS * _ROWS_PER_BAND


def min_hashes() -> Column:
    """Return an aggregate expression that computes a set's MinHash signature from its members."""
    min_exprs = (f"min(hash({seed}, item))" for seed in range(_NUM_MIN_HASHES))
    return expr(f"array({', '.join(min_exprs)})").alias("min_hashes")


def _sort_key(band: int) -> str:
    """Build the SQL sort key: the bucket (band number and rows), then tie-breaking min-hashes."""
    band_rows = range(band * _ROWS_PER_BAND, (band + 1) * _ROWS_PER_BAND)
    other_rows = [row for row in range(_NUM_MIN_HASHES) if row not in band_rows]
    key_rows = [*band_rows, *random.Random(band).sample(other_rows, _REFINING_ROWS)]
    return f"array({band}, {', '.join(f'min_hashes[{row}]' for row in key_rows)})"


def find_band_neighbours(sets: DataFrame, bands: int, neighbours: int) -> DataFrame:
    """Return pairs ``(set_id, other_id)`` at most ``neighbours`` positions apart in some bucket.

    Each bucket is sorted by additional min-hashes, which puts each set next to those sharing its
    longest prefix (Bawa, Condie and Ganesan, 2005). Even in a very large bucket, every set is
    included and the number of pairs grows linearly with the number of sets.
    """
    sort_keys = expr(
        f"explode(array({', '.join(map(_sort_key, range(bands)))}))"
    ).alias("key")
    ranked = with_global_row_number(sets.select("set_id", sort_keys), ["key", "set_id"])
    ranked = ranked.select(
        "set_id", "position", F.slice("key", 1, 1 + _ROWS_PER_BAND).alias("bucket")
    )
    next_positions = explode(
        sequence(col("position") + 1, col("position") + neighbours)
    )
    shifted = ranked.withColumn("position", next_positions).withColumnRenamed(
        "set_id", "other_id"
    )
    pairs = ranked.join(shifted, ["position", "bucket"])
    canonical_pairs = pairs.select(
        least("set_id", "other_id"), greatest("set_id", "other_id")
    )
    return canonical_pairs.toDF("set_id", "other_id").distinct()


def likely_matches(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    bands: int = BANDS,
    neighbours: int = 3,
) -> DataFrame:
    """Return the LSH candidate pairs whose exact ``similarity`` is at least ``threshold``.

    ``sets`` must have ``size`` and ``min_hashes``. A pair is dropped before exact verification if
    its number of matching min-hashes is more than three standard deviations below the number
    expected at the threshold.
    """
    sets = materialize(sets.select("set_id", "size", "min_hashes"), "signatures")
    pairs = join_lookup(find_band_neighbours(sets, bands, neighbours), sets, ["set_id"])
    pairs = join_lookup(
        pairs, sets.toDF("other_id", "other_size", "other_hashes"), ["other_id"]
    )
    min_shared_hashes = _NUM_MIN_HASHES * threshold - 3 * math.sqrt(
        _NUM_MIN_HASHES * threshold * (1 - threshold)
    )
    candidates = pairs.filter(
        size(array_intersect("min_hashes", "other_hashes")) >= min_shared_hashes
    )
    candidates = candidates.select("set_id", "size", "other_id", "other_size")
    return with_similarity(candidates, members).filter(col("similarity") >= threshold)
