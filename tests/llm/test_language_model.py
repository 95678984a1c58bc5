import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset
from trailsift.llm import blocks, language_model, queries
from trailsift.llm.language_model import PitmanYorConfig, score_documents
from trailsift.llm.routing import FAN_OUT, RoutingTopology
from trailsift.llm.seating import sample_table_counts, log_stirling_numbers

SHORT_CHAIN_PARAMS = {"burn_in": 1, "samples": 2}


def drawn(customers, weight, discount, num_samples=20_000, **options):
    keys = np.arange(num_samples, dtype=np.uint64)
    return sample_table_counts(
        np.full(num_samples, customers),
        np.full(num_samples, weight),
        discount,
        keys,
        **options,
    )


class ReferencePitmanYor:
    """Reference Pitman-Yor model: a Chinese restaurant franchise seating one customer at a time."""

    def __init__(self, config, vocabulary):
        self.model = config
        self.base = 1 / (vocabulary + 1)
        self.rng = random.Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))

    def weights(self, context, word):
        """Return the seating weights for the word's existing tables, followed by a new table's."""
        num_tables = sum(map(len, self.tables[context].values()))
        parent_prob = self.chance(context[1:], word) if context else self.base
        existing_weights = [
            size - self.model.discount for size in self.tables[context][word]
        ]
        return [
            *existing_weights,
            (self.model.strength + self.model.discount * num_tables) * parent_prob,
        ]

    def chance(self, context, word):
        num_customers = sum(map(sum, self.tables[context].values()))
        return sum(self.weights(context, word)) / (self.model.strength + num_customers)

    def move(self, context, word, delta):
        """Add or remove a customer, updating the parent context if the table count changes."""
        old_sizes = self.tables[context][word]
        weights = self.weights(context, word) if delta > 0 else old_sizes
        (table,) = self.rng.choices(range(len(weights)), weights)
        new_sizes = [*old_sizes, 0]
        new_sizes[table] += delta
        self.tables[context][word] = [*filter(None, new_sizes)]
        if context and len(self.tables[context][word]) != len(old_sizes):
            self.move(context[1:], word, delta)


def test_table_count_distribution_matches_sequential_gibbs_sampling():
    rng, tables, histogram = random.Random(0), [6], Counter()
    for _ in range(60_000):
        tables[rng.choices(range(len(tables)), tables)[0]] -= 1
        tables = [*filter(None, tables), 0]
        tables[
            rng.choices(range(len(tables)), [n - 0.6 if n else 1.5 for n in tables])[0]
        ] += 1
        histogram[np.count_nonzero(tables)] += 1
    frequencies = np.bincount(drawn(6, 1.5, 0.6)) / 20_000
    assert frequencies == pytest.approx(
        [histogram[t] / 60_000 for t in range(7)], abs=0.02
    )


@pytest.mark.parametrize("customers", [2, 64, 65, 800])
@pytest.mark.parametrize("weight", [0.01, 3.0, 60.0, 1e4, 1e12])
@pytest.mark.parametrize("discount", [0.3, 0.8, 0.95])
def test_table_count_moments_match_stirling_distribution(customers, weight, discount):
    counts = np.arange(1, customers + 1)
    log_weights = log_stirling_numbers(discount, customers)[
        customers, 1:
    ] + counts * math.log(weight)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(counts, weights=weights)
    std = np.average((counts - mean) ** 2, weights=weights) ** 0.5
    samples = drawn(customers, weight, discount)
    assert samples.mean() == pytest.approx(mean, abs=0.02 + 0.15 * std)
    assert samples.std() == pytest.approx(std, abs=0.1 + 0.2 * std)


def test_large_customer_counts_are_sampled_exactly_when_configured():
    log_weights = log_stirling_numbers(0.8, 200)[200] + np.arange(201) * math.log(3.0)
    weights = np.exp(log_weights - log_weights.max())
    frequencies = (
        np.bincount(drawn(200, 3.0, 0.8, exact_up_to=math.inf), minlength=201) / 20_000
    )
    assert frequencies.cumsum() == pytest.approx(
        weights.cumsum() / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_sequential_reference_model(spark, order):
    config = PitmanYorConfig(
        order, 0.6, 2.0, burn_in=2, samples=6, exact_up_to=math.inf
    )
    texts = [
        generate_text(seed, 30, vocabulary=25).replace("lo ", "lo mi ")
        for seed in range(40)
    ]
    padded = [["start"] * (order - 1) + [*text.split(), "end"] for text in texts]
    windows = (zip(*(tokens[n:] for n in range(order))) for tokens in padded)
    ngrams = [
        [(ngram[:-1], ngram[-1]) for ngram in doc_windows] for doc_windows in windows
    ]
    train_ngrams = sum(ngrams[:30], [])
    reference = ReferencePitmanYor(config, len({word for _, word in train_ngrams}))
    for ngram in train_ngrams:
        reference.move(*ngram, 1)
    probs = Counter()
    for sweep in range(40):
        for ngram, delta in product(train_ngrams, (-1, 1)):
            reference.move(*ngram, delta)
        if sweep >= 10:
            probs.update(
                {ngram: reference.chance(*ngram) / 30 for ngram in sum(ngrams, [])}
            )

    scores = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") >= 30, config
    )
    actual = [row.score for row in sorted(scores.collect())]
    expected = [
        sum(math.log10(probs[ngram]) for ngram in doc_ngrams) for doc_ngrams in ngrams
    ]
    assert actual == pytest.approx(expected, rel=0.02)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.003)


def test_counts_and_base_scores_are_exact_and_results_are_independent_of_partitioning(
    spark,
):
    texts = [
        *(generate_text(seed, 300) for seed in range(20)),
        generate_text(99, 60_000).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "No Id")]
    tokenized = [
        (i, i is not None and i % 3 == 0, [*split_words(text), "end"])
        for i, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    expected = []
    for i, held_out, tokens in tokenized:
        base_score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        num_known = sum(token in counts for token in tokens)
        expected.append(
            (i, held_out, len(tokens), num_known, total, round(base_score, 4))
        )

    def collect_scores(num_partitions, block_bytes):
        docs = with_conflicting_columns(documents(spark, rows, num_partitions))
        held_out = col("doc_id") % 3 == 0
        config = PitmanYorConfig(**SHORT_CHAIN_PARAMS)
        return score_documents(docs, held_out, config, block_bytes).collect()

    scores = collect_scores(3, 4_000)
    assert to_multiset(
        (*row[:5], round(row.base_score, 4)) for row in scores
    ) == to_multiset(expected)
    assert all(-math.inf < row.score < 0 < row.perplexity for row in scores)
    assert to_multiset(collect_scores(1, 1 << 20)) == to_multiset(scores)


@pytest.mark.parametrize("order", [2, 3])
def test_text_probabilities_sum_to_one(spark, order):
    """With a one-word vocabulary, texts of up to nine words cover almost all probability mass."""
    train_rows = [(-1, text) for text in ["", "", "a"] * 200 + ["a a"] * 3]
    bit_strings = [format(n, "b")[1:] for n in range(1, 2**10)]
    held_out_rows = [
        (1, " ".join(bits).replace("0", "a").replace("1", "unknown"))
        for bits in bit_strings
    ]
    config = PitmanYorConfig(order, discount=0.5, strength=1.0, **SHORT_CHAIN_PARAMS)
    scores = score_documents(
        documents(spark, train_rows + held_out_rows), col("doc_id") > 0, config
    )
    total = sum(10**row.score for row in scores.filter("held_out").collect())
    assert 0.9999 < total <= 1 + 1e-9


def test_empty_training_set_and_empty_input(spark):
    config = PitmanYorConfig(burn_in=0, samples=1)
    untrained_scores = score_documents(
        documents(spark, [(1, "a b")]), lit(True), config
    )
    assert untrained_scores.collect() == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), lit(False), config).collect() == []


def test_held_out_perplexity_is_well_below_unigram_baseline(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert 10 ** held_out_df.agg(gain).first()[0] > 2


def test_blocks_join_totals_without_shuffle(spark, configure, monkeypatch, capsys):
    docs = documents(spark, [(seed, generate_text(seed, 300)) for seed in range(12)])
    held_out = col("doc_id") > 9
    config = PitmanYorConfig(burn_in=1, samples=1)
    expected = to_multiset(score_documents(docs, held_out, config))
    tables_before = spark.catalog.listTables()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(blocks, "SLICE_BYTES", 10_000)
    monkeypatch.setattr(blocks, "KEYS_PER_SHARD", 300)
    scores = score_documents(docs, held_out, config, block_bytes=4_000)
    scores.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        to_multiset(scores) == expected and spark.catalog.listTables() == tables_before
    )


def test_block_scoring_peak_memory_per_token_is_bounded(spark, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)

    def traced_map_blocks(tables, compute, schema):
        def traced_compute(*args):
            tracemalloc.start()
            columns = compute(*args)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return columns

        return blocks.map_blocks(tables, traced_compute, schema)

    monkeypatch.setattr(language_model, "map_blocks", traced_map_blocks)
    words = np.random.default_rng(0).integers(5_000, size=(1_000, 1_000)).astype(str)
    docs = documents(spark, enumerate(map(" ".join, words)), 1)
    scores = score_documents(
        docs, col("doc_id") < 100, PitmanYorConfig(burn_in=0, samples=2)
    )
    peak_bytes.value = 0
    assert sum(row.n_tokens for row in scores.collect()) == words.size + len(words)
    assert 0 < peak_bytes.value < 64 * words.size


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_are_independent_of_batch_size(monkeypatch, order):
    tokens = np.random.default_rng(0).zipf(1.5, 3_000).clip(max=50).astype(np.int32) - 1
    block = {"words": np.arange(50, dtype=np.uint64), "tokens": tokens}
    ngrams, ngram_ids = language_model.Grams.of(block, order)
    counts = np.bincount(np.concatenate(ngram_ids))
    chain = [
        ngrams.totals(counts, np.minimum(counts, num_tables))
        for num_tables in (1, 2, 3, 2)
    ]
    unbatched = PitmanYorConfig(order).log_chances(
        ngrams, ngrams.keys(), counts, chain, 1 / 51
    )
    monkeypatch.setattr(language_model, "_GRAMS_AT_ONCE", 17)
    batched = PitmanYorConfig(order).log_chances(
        ngrams, ngrams.keys(), counts, chain, 1 / 51
    )
    assert batched.tolist() == unbatched.tolist()


def test_only_small_packets_use_multi_hop_routing():
    assert RoutingTopology(4_000, blocks.choose_fan_out(1_000_000)).hops == 1
    assert RoutingTopology(400_000, blocks.choose_fan_out(1_000_000)).hops == 2
    assert blocks.choose_fan_out(1_000) == FAN_OUT
