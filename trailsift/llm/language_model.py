"""Score documents with a hierarchical Pitman-Yor language model of the corpus (Teh, 2006).

In Chinese restaurant process terms, each context is a restaurant and each word that follows it is
a dish. Each table contributes one customer to the parent restaurant, whose context is one word
shorter; the root's base distribution is uniform over the vocabulary plus one unknown word. A Gibbs
sweep resamples all table counts in parallel, conditioned on the previous sweep's totals, and
predictions are averaged over the final sweeps.

The model is fully distributed. Each corpus block holds only its own n-grams and gets their global
counts and totals through a key exchange. Sampling is seeded by the n-gram key, so all blocks that
contain an n-gram sample the same table count, and only the owning block reports it. All block
DataFrames use the same bucketing, so only requests and responses are shuffled, never the blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    derive_keys,
    distinct,
    mix64,
    lengths_to_offsets,
    range_indices,
    reduce_ranges,
)
from trailsift.llm.blocks import (
    BLOCK_SCHEMA,
    Arrays,
    decode_responses,
    make_block_row,
    choose_num_buckets,
    get_doc_ids,
    exchange_keys,
    choose_fan_out,
    make_blocks,
    map_blocks,
    downcast_unsigned,
    compact_keys,
    store_blocks,
    summed,
    summed_and_numbered,
    total_size,
)
from trailsift.llm.seating import MAX_TABULATED_CUSTOMERS, sample_table_counts
from trailsift.llm.texts import TextBuffer, text_bytes, hash_words
from trailsift.stores.scratch import release

# Sentinel word hashes for the start and end of a text.
_START, _END = 0, 1

# Columns of an n-gram's totals: customers as a dish, then customers and tables as a context.
_SENT, _SEATED, _TABLES = range(3)

# Sampling and prediction allocate about a dozen temporary arrays, so n-grams are processed in
# chunks of this size.
_GRAMS_AT_ONCE = 1 << 17

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class Grams(NamedTuple):
    """A block's n-grams by length (empty, unigrams, bigrams and so on), split at ``bounds``.

    ``context`` indexes each n-gram without its last word, and ``parent`` without its first word.
    """

    words: np.ndarray
    context: np.ndarray
    parent: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: Arrays, order: int) -> tuple["Grams", list[np.ndarray]]:
        """Return a block's n-grams and, for each n, the id of the n-gram ending at each token."""
        roots = np.zeros(len(block["words"]) + 1, np.int32)
        context = [roots]
        parent = [roots]
        bounds = [1, len(roots)]
        ngram_ids = [block["tokens"] + 1]
        for _ in range(order - 1):
            bits = bounds[-1].bit_length()
            pairs, pair_ids = distinct(
                np.roll(ngram_ids[-1], 1).astype(np.int64) << bits | ngram_ids[-1]
            )
            context.append((pairs >> bits).astype(np.int32))
            parent.append((pairs & ((1 << bits) - 1)).astype(np.int32))
            ngram_ids.append(pair_ids + bounds[-1])
            bounds.append(bounds[-1] + len(pairs))
        links = np.concatenate(context), np.concatenate(parent)
        return cls(block["words"], *links, np.array(bounds)), ngram_ids

    @property
    def levels(self) -> list[slice]:
        return [slice(*pair) for pair in pairwise(self.bounds)]

    @property
    def restaurants(self) -> int:
        """The number of n-grams short enough to be contexts. These are stored first."""
        return self.bounds[-2]

    def parts(self, first_level: int = 0) -> Iterator[slice]:
        """Yield bounded-size chunks of each level, in level order."""
        for level in self.levels[first_level:]:
            for start in range(level.start, level.stop, _GRAMS_AT_ONCE):
                yield slice(start, min(start + _GRAMS_AT_ONCE, level.stop))

    def keys(self) -> np.ndarray:
        keys = np.zeros(self.bounds[-1], np.uint64)
        keys[self.levels[0]] = mix64(self.words)
        for chunk in self.parts(first_level=1):
            keys[chunk] = mix64(
                keys[self.context[chunk]] * GOLDEN_GAMMA + keys[self.parent[chunk]]
            )
        return keys

    def totals(self, counts: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Compute this block's partial totals from the counts and tables of the n-grams it owns."""
        num_contexts = self.restaurants
        higher_order = slice(self.bounds[1], None)
        child_tables = np.bincount(
            self.parent[higher_order], tables[higher_order], num_contexts
        )
        customers = np.concatenate([child_tables, counts[num_contexts:]])
        customer_sums, table_sums = (
            np.bincount(self.context[1:], v[1:], num_contexts)
            for v in (customers, tables)
        )
        return np.stack([child_tables, customer_sums, table_sums], axis=1).astype(
            np.int64
        )


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model order, priors, and the number of burn-in and averaged sweeps.

    Table counts for dishes with more than ``exact_up_to`` customers are sampled with a saddle-point
    approximation. With ``math.inf`` all sampling is exact, at a cost quadratic in the largest count.
    """

    order: int = 2
    discount: float = 0.8
    strength: float = 50.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    exact_up_to: float = MAX_TABULATED_CUSTOMERS

    def __post_init__(self):
        if (
            self.order < 2
            or not 0 < self.discount < 1
            or min(self.strength, self.samples) <= 0
        ):
            raise ValueError(
                "need order >= 2, 0 < discount < 1, and positive strength and samples"
            )

    def predict(
        self,
        ngrams: Grams,
        counts: np.ndarray,
        tables: np.ndarray,
        totals: tuple[np.ndarray, np.ndarray],
        probs: np.ndarray,
        chunk: slice,
    ) -> np.ndarray:
        """Compute a chunk's probabilities from its ``tables`` and its parents' ``probs``.

        ``totals`` holds the totals before and after the sweep that sampled ``tables``.
        """
        before, after = totals
        context = ngrams.context[chunk]
        backoff_mass = self.strength + self.discount * after[:, _TABLES][context]
        discounted_counts = (
            _customer_counts(ngrams, counts, before, chunk) - self.discount * tables
        )
        denominator = float(self.strength) + before[:, _SEATED][context]
        return (
            discounted_counts + backoff_mass * probs[ngrams.parent[chunk]]
        ) / denominator

    def seatings(
        self,
        ngrams: Grams,
        keys: np.ndarray,
        counts: np.ndarray,
        before: np.ndarray,
        sweep: "Sweep",
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Run one Gibbs sweep from the root down, yielding each chunk and its table counts."""
        salt = derive_keys(self.seed, sweep.number + 1)[-1]
        probs = np.full(ngrams.restaurants, sweep.base)
        backoff_mass = self.strength + self.discount * before[:, _TABLES]
        for chunk in ngrams.parts():
            weights = backoff_mass[ngrams.context[chunk]] * probs[ngrams.parent[chunk]]
            customers = _customer_counts(ngrams, counts, before, chunk)
            salted_keys = keys[chunk] ^ salt
            tables = sample_table_counts(
                customers, weights, self.discount, salted_keys, self.exact_up_to
            )
            if chunk.stop <= ngrams.restaurants:
                probs[chunk] = self.predict(
                    ngrams, counts, tables, (before, before), probs, chunk
                )
            yield chunk, tables

    def reseat(
        self,
        ngrams: Grams,
        keys: np.ndarray,
        counts: np.ndarray,
        before: np.ndarray,
        sweep: "Sweep",
    ) -> np.ndarray:
        """Return the table counts of all n-grams in a block after one sweep."""
        tables = np.zeros(len(keys), np.int64)
        for chunk, sampled_tables in self.seatings(ngrams, keys, counts, before, sweep):
            tables[chunk] = sampled_tables
        return tables

    def log_chances(
        self,
        ngrams: Grams,
        keys: np.ndarray,
        counts: np.ndarray,
        chain: list,
        base: float,
    ) -> np.ndarray:
        """Return the log10 of each n-gram's mean probability over the post-burn-in sweeps.

        ``chain`` holds the totals before and after each of those sweeps.
        """
        mean_probs = np.zeros(len(keys))
        for sweep_number, totals in enumerate(pairwise(chain), self.burn_in + 1):
            probs = np.full(ngrams.restaurants, base)
            for chunk, tables in self.seatings(
                ngrams, keys, counts, totals[0], Sweep(sweep_number, base)
            ):
                predicted = self.predict(ngrams, counts, tables, totals, probs, chunk)
                if chunk.stop <= ngrams.restaurants:
                    probs[chunk] = predicted
                else:
                    mean_probs[chunk] += predicted
            mean_probs[: ngrams.restaurants] += probs
        mean_probs /= self.samples
        return np.log10(mean_probs, out=mean_probs)


class Sweep(NamedTuple):
    """A Gibbs sweep's number and the probability of a word under the uniform base distribution."""

    number: int
    base: float


def _customer_counts(
    ngrams: Grams, counts: np.ndarray, totals: np.ndarray, chunk: slice
) -> np.ndarray:
    """Return occurrence counts for highest-order n-grams, and child table counts for the rest."""
    customers = (
        counts[chunk] if chunk.stop > ngrams.restaurants else totals[chunk, _SENT]
    )
    return customers.astype(np.int64, copy=False)


def _pop_responses(keys: np.ndarray, encoded: Arrays) -> np.ndarray:
    """Like ``decode_responses``, but clear ``encoded`` so that only one copy stays in memory."""
    responses = decode_responses(keys, encoded)
    encoded.clear()
    return responses


def _tokenize(rows: pa.Table, order: int) -> tuple[int, Arrays]:
    """Encode each text as ``order - 1`` start tokens, its words and an end token."""
    hashes, offsets = hash_words(TextBuffer.of(rows["text"]))
    lengths = np.diff(offsets) + order
    bounds = lengths_to_offsets(lengths)
    tokens = np.full(bounds[-1], _START, np.uint64)
    tokens[range_indices(bounds[:-1] + order - 1, np.diff(offsets))] = hashes
    tokens[bounds[1:] - 1] = _END
    encoded = pa.array(tokens).dictionary_encode()
    return len(tokens), {
        "words": encoded.dictionary.to_numpy(),
        "tokens": encoded.indices.to_numpy(),
        "lengths": lengths,
        "held_out": rows["held_out"].to_numpy(),
    }


def _is_token(block: Arrays) -> np.ndarray:
    return (block["words"] != _START)[block["tokens"]]


def _count_ngrams(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """Return the global training count and an ownership flag for each block's n-grams."""

    def build_requests(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
        ngrams, ngram_ids = Grams.of(block, order)
        is_train = _is_token(block) & ~block["held_out"].repeat(block["lengths"])
        counts = sum(
            np.bincount(ids[is_train], minlength=ngrams.bounds[-1]) for ids in ngram_ids
        )
        counts[0] = is_train.sum()
        return ngrams.keys(), counts[:, None]

    def build_responses(
        group_ids: np.ndarray, first_rows: np.ndarray, counts: np.ndarray, _
    ) -> np.ndarray:
        is_owner = np.zeros_like(counts, np.uint8)
        is_owner[first_rows] = 1
        return np.hstack([summed(group_ids, first_rows, counts), is_owner])

    expected_keys = total_size(blocks) * (order - 1)
    fan_out = choose_fan_out(expected_keys // max(blocks.count(), 1))
    options = {"expected_keys": expected_keys, "fan_out": fan_out, "buckets": buckets}
    return exchange_keys(
        [blocks], build_requests, build_responses, columns=(1, 2), **options
    )


def _build_sampler_blocks(
    blocks: DataFrame, counts_df: DataFrame, order: int, buckets: int
) -> DataFrame:
    """Reduce each block to what the sampler needs: its contexts and the n-grams it owns."""

    def build_sampler_block(block_id: int, block: Arrays, responses: Arrays) -> dict:
        responses["answers"] = downcast_unsigned(
            np.multiply(*responses["answers"].T)[:, None]
        )
        ngrams = Grams.of(block, order)[0]
        counts = _pop_responses(ngrams.keys(), responses)[:, 0]
        keep_mask = counts > 0
        vocab_size = np.count_nonzero(keep_mask[ngrams.levels[0]])
        keep_mask[: ngrams.restaurants] = True
        bounds = np.append(ngrams.bounds[:-1], keep_mask.sum())
        owned_ngrams = Grams(
            ngrams.words, ngrams.context[keep_mask], ngrams.parent[keep_mask], bounds
        )
        counts = counts[keep_mask].astype(np.int64)
        row = make_block_row(
            block_id, ngrams.restaurants, owned_ngrams._asdict() | {"counts": counts}
        )
        return row | {"vocabulary": [vocab_size]}

    schema = f"{BLOCK_SCHEMA}, vocabulary long"
    return store_blocks(
        map_blocks([blocks, counts_df], build_sampler_block, schema), "menus", buckets
    )


def _sample_totals(
    sampler_blocks: DataFrame, model: PitmanYorConfig, base: float, buckets: int
) -> list[DataFrame]:
    """Run the Gibbs chain and return the totals before and after each post-burn-in sweep.

    The chain starts with one table per dish. The first exchange assigns an integer id to each
    context, and the sweeps shuffle those ids instead of the hashes.
    """

    def initialize_totals(sampler_block: Arrays) -> tuple:
        counts = sampler_block.pop("counts")
        ngrams = Grams(**sampler_block)
        return ngrams.keys()[: ngrams.restaurants], ngrams.totals(
            counts, np.minimum(counts, 1)
        )

    options = {"expected_keys": total_size(sampler_blocks), "buckets": buckets}
    initial_df = exchange_keys(
        [sampler_blocks],
        initialize_totals,
        summed_and_numbered,
        columns=(3, 4),
        **options,
    )
    chain = []
    for sweep_number in range(1, model.burn_in + model.samples + 1):

        def run_sweep(
            sampler_block: Arrays, *responses: Arrays, sweep=Sweep(sweep_number, base)
        ) -> tuple:
            counts = sampler_block.pop("counts")
            ngrams = Grams(**sampler_block)
            keys = ngrams.keys()
            before = decode_responses(keys[: ngrams.restaurants], responses[-1])
            tables = np.minimum(counts, 1) * model.reseat(
                ngrams, keys, counts, before, sweep
            )
            return compact_keys(
                keys[: ngrams.restaurants], responses[0]
            ), ngrams.totals(counts, tables)

        inputs = [sampler_blocks, initial_df, *chain[-1:]]
        chain.append(
            exchange_keys(
                inputs, run_sweep, summed, columns=(3, 3), key_type=np.uint32, **options
            )
        )
        if 1 < sweep_number <= model.burn_in:
            release(chain.pop(0))
    if not model.burn_in:
        return [initial_df, *chain]
    release(initial_df)
    return chain


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    block_bytes: int = 10 << 20,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row.

    Tokens are the words of a text, with A-Z lowercased, plus an end token. Words and n-grams are
    identified by 64-bit hashes. The output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-one
    unigram model), ``score`` (log10 probability under this model) and ``perplexity``.

    Null or empty text consists of the end token only, and long texts are not truncated. Duplicate
    rows are kept in both training and output. Ids may be null, and a null ``held_out`` is treated
    as false. With no training rows every score is 0, and empty input yields no rows. Other columns
    are ignored.
    """
    order = model.order
    input_df = docs.select(
        "doc_id", text_bytes(), coalesce(held_out, lit(False)).alias("held_out")
    )
    buckets = choose_num_buckets(input_df, block_bytes)
    blocks = make_blocks(
        input_df, lambda table: _tokenize(table, order), block_bytes, buckets
    )
    counts_df = _count_ngrams(blocks, order, buckets)
    sampler_blocks = _build_sampler_blocks(blocks, counts_df, order, buckets)
    vocab_size = sampler_blocks.agg(F.sum("vocabulary")).first()[0] or 0
    base = 1 / (vocab_size + 1)
    chain = _sample_totals(sampler_blocks, model, base, buckets)
    release(sampler_blocks)

    def score_block(
        _: int, block: Arrays, count_responses: Arrays, *samples: Arrays
    ) -> dict:
        count_responses["answers"] = count_responses["answers"][:, :1]
        for responses in (count_responses, *samples):
            responses["answers"] = downcast_unsigned(responses["answers"])
        ngrams, ngram_ids = Grams.of(block, order)
        keys = ngrams.keys()
        counts = _pop_responses(keys, count_responses)[:, 0]
        totals = [
            _pop_responses(keys[: ngrams.restaurants], sample) for sample in samples
        ]
        log_probs = model.log_chances(ngrams, keys, counts, totals, base)
        unigram_counts = counts[: ngrams.bounds[1]].astype(np.int64)
        del ngrams, keys, counts, totals

        is_token = _is_token(block)
        lengths = block["lengths"] - (order - 1)
        word_ids = ngram_ids[0][is_token]
        offsets = lengths_to_offsets(lengths)
        unigram_log_probs = np.log10(
            (unigram_counts + 1) / (unigram_counts[0] + vocab_size + 1)
        )
        return {
            "doc_id": get_doc_ids(block),
            "held_out": block["held_out"],
            "n_tokens": lengths,
            "n_known": reduce_ranges(np.add, (unigram_counts > 0)[word_ids], offsets),
            "train_tokens": np.full(len(lengths), unigram_counts[0]),
            "base_score": reduce_ranges(
                np.add, unigram_log_probs[word_ids], offsets, float
            ),
            "score": reduce_ranges(
                np.add, log_probs[ngram_ids[-1][is_token]], offsets, float
            ),
        }

    scores_df = map_blocks([blocks, counts_df, *chain], score_block, _SCORE_SCHEMA)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
