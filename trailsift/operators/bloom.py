"""A Bloom filter stored as a table of 512-bit blocks, so it can scale beyond a single machine.

A key sets one bit in each word of one block. Building is one aggregation and probing is one join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from trailsift.functions.search import all_of

BLOOM_FILTER_SCHEMA = "block_no bigint, words array<bigint>, blocks bigint"

# Together these give a false positive rate of about 1 in 500.
_BITS_PER_KEY = 14
_WORDS_PER_BLOCK = 8


def _block_index(keys: Sequence[str], num_blocks: Column) -> Column:
    return pmod(xxhash64(*keys), num_blocks)


def _bit_in_word(keys: Sequence[str], word_index: int) -> Column:
    return (
        shiftright(xxhash64(lit("bits"), *keys), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter over the keys: ``block_no``, its ``words``, and the number of ``blocks``."""
    num_keys = keys_df.agg(approx_count_distinct(xxhash64(*keys_df.columns))).first()[0]
    num_blocks = lit(
        max(1, math.ceil(num_keys * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)))
    )
    words = (
        bit_or(
            call_function(
                "shiftleft", expr("1L"), _bit_in_word(keys_df.columns, word_index)
            )
        )
        for word_index in range(_WORDS_PER_BLOCK)
    )
    return keys_df.groupBy(
        _block_index(keys_df.columns, num_blocks).alias("block_no")
    ).agg(array(*words).alias("words"), num_blocks.cast("bigint").alias("blocks"))


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_known`` to rows with distinct keys. False means the key is definitely new."""
    with_block = df.withColumn(
        "block_no", _block_index(keys, bloom_filter.agg(F.max("blocks")).scalar())
    )
    all_bits_set = all_of(
        getbit(col("words")[word_index], _bit_in_word(keys, word_index)).eqNullSafe(1)
        for word_index in range(_WORDS_PER_BLOCK)
    )
    joined = with_block.join(
        bloom_filter.select("block_no", "words"), "block_no", "left"
    )
    return joined.select(*df.columns, all_bits_set.alias("maybe_known"))
