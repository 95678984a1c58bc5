"""Join helpers for data with skewed keys."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trailsift.functions.times import time_bucket
from trailsift.stores.scratch import materialize

ROWS_PER_SALT = 5_000
BROADCAST_BYTES = 24 << 20

# Used to estimate hash table size: the overhead per row, and the variable-length data types.
_ENTRY_BYTES = 64
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType)

_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000
_PREFILTER_WORDS = 1 << 18


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of skewed rows to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise
    splits skewed partitions across tasks. It can only split a join that has its own shuffles, and
    a plain equi-join shares its shuffle with an adjacent aggregation on the same keys. A null-safe
    join does not, so it remains eligible for skew join optimization.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _iter_leaf_fields(
    column: Column, dtype: DataType
) -> Iterator[tuple[Column, DataType]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(column[field.name], field.dataType)
    else:
        yield column, dtype


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether a materialized DataFrame would fit in a hash table of ``max_bytes``."""
    leaf_fields = [*_iter_leaf_fields(struct("*"), df.schema)]
    remaining_bytes = max_bytes - df.count() * (_ENTRY_BYTES + 8 * len(leaf_fields))
    lengths = [
        octet_length(c.cast("string"))
        for c, dtype in leaf_fields
        if isinstance(dtype, _VARIABLE_LENGTH_TYPES)
    ]
    if remaining_bytes >= 0 and lengths:
        remaining_bytes -= sum(
            length or 0 for length in df.agg(*map(F.sum, lengths)).first()
        )
    return remaining_bytes >= 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``max_bytes``."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def screen(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` column that is true for rows matching ``keys``, with some false positives.

    Each key sets two bits in a fixed-size broadcast Bloom filter. About 98% of unmatched rows can
    then skip the shuffle in a join with a million keys, and about half with ten million.
    """
    hashes = [xxhash64(lit(seed), *keys.columns) for seed in range(3)]
    slot = pmod(hashes[0], lit(_PREFILTER_WORDS))
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, (h % 64).cast("int")) for h in hashes[1:]
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    probed = rows.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn(flag, might_contain).drop("_slot", "_bits")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_count: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join raw rows back to their aggregate, using its ``row_count`` column to find hot keys.

    Rows of the hottest keys are salted, and their lookup rows are replicated once per salt. Any
    unsalted key is either small or holds less than 0.01% of the rows. Pass a materialized lookup:
    it is read twice, and a small one can then be broadcast to avoid shuffling ``rows``.
    """
    key_hash = xxhash64(*keys)
    num_salts = least(ceil(F.max(row_count) / rows_per_salt), lit(_MAX_SALTS))
    hot_keys = lookup.filter(col(row_count) > rows_per_salt)
    hot_keys = hot_keys.groupBy(key_hash.alias("_hash")).agg(num_salts.alias("_salts"))
    top_hot_keys = broadcast(
        hot_keys.orderBy(desc("_salts"), "_hash").limit(_MAX_SALTED_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", key_hash)
        return hashed.join(top_hot_keys, "_hash", "left").fillna({"_salts": 1})

    # Hashing the input partition ID spreads exact duplicates across salts. Unlike a random salt,
    # this one is deterministic across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), "_salts")
    salted = with_salt_count(rows).withColumn(
        "_salt", when(col("_salts") > 1, salt).otherwise(0)
    )
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(expr("sequence(0L, _salts - 1)"))
    )
    join_inputs = (
        df.drop("_hash", "_salts") for df in (salted, replicated.drop(row_count))
    )
    return join_lookup(*join_inputs, [*keys, "_salt"]).drop("_salt")


def prefilter_by_time_range(
    rows: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Keep the rows whose ``ts`` is in the time range around an anchor with the same keys.

    Only time buckets are compared, so some rows just outside the range are kept too. Use this to
    reduce the input to a more expensive exact step.
    """
    width = max(before + after, timedelta(seconds=1))
    ts = col("ts")
    buckets = sequence(
        time_bucket(ts - lit(before), width), time_bucket(ts + lit(after), width)
    )
    anchor_buckets = materialize(
        anchors.select(*keys, explode(buckets).alias("_cell")).distinct(), "cells"
    )
    bucketed = rows.withColumn("_cell", time_bucket(ts, width))
    return join_lookup(
        bucketed, anchor_buckets, anchor_buckets.columns, "left_semi"
    ).drop("_cell")
