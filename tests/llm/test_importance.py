import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.checksums import ChecksumCombiner, compute_checksums
from trailsift.llm.hashed_ngrams import HeadVocabulary, fit_head_vocabulary
from trailsift.llm.importance import fit_importance, rank_gumbel_top_k, resample
from trailsift.llm.texts import TextBuffer


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngram_buckets(text):
    words = split_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def brute_force_scores(rows, target_texts, percent=5):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in ngram_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in ngram_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log((target_counts[b] + 1) * corpus_total / ((n + 1) * target_total))
        )
        for b, n in corpus_counts.items()
    }
    scored, eligible = [], []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in ngram_buckets(text))
        scored.append([doc_id, len(ngram_buckets(text)), weight, weight + noise, None])
        if len(split_words(text)) >= 20:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return scored


def test_combined_checksums_match_crc32_of_concatenated_bytes():
    rng = random.Random(0)
    lengths = [*range(70), 1023, 1024, 40_000, 3_000_000]
    prefixes = [rng.randbytes(n % 9) for n in lengths]
    suffixes = [*map(rng.randbytes, lengths)]
    checksums = (compute_checksums(pa.array(chunks)) for chunks in (prefixes, suffixes))
    combined = ChecksumCombiner().join(*checksums, np.array(lengths))
    assert combined.tolist() == [zlib.crc32(a + b) for a, b in zip(prefixes, suffixes)]


@pytest.mark.parametrize(
    "entries", [[], [b"lo"], [b"lo", b"mi lo", b"a b", b"never seen"]]
)
def test_buckets_are_independent_of_head_vocabulary(entries):
    texts = [
        generate_text(1, 900),
        "It's 3.5 O'Clock; [É]_é`x@y{z}",
        *EDGE_CASE_TEXTS[1:],
    ]
    head = HeadVocabulary.of(pa.array(entries, pa.binary()), 10_000)
    hashed, offsets = head.hash_ngrams(TextBuffer.of(pa.array(texts)), 3)
    for text, buckets in zip(texts, np.split(hashed, offsets[1:-1], axis=1)):
        assert buckets[buckets < 10_000].tolist() == ngram_buckets(text)


def test_head_vocabulary_is_bounded_and_contains_frequent_words_and_bigrams(spark):
    docs = documents(
        spark, [(n, f"{generate_text(n, 100)} {'Of the ' * 10}") for n in range(60)]
    )
    head = fit_head_vocabulary(docs, 10_000, max_entries=50)
    assert {b"of", b"the", b"lo"} <= {*head.words.to_pylist()}
    assert (
        zlib.crc32(b"of the") in head.pair_states
        and len(head.words) + len(head.pairs) <= 50
    )


def test_edge_case_weights_and_ranks_match_brute_force(spark, many_partitions):
    texts = [
        *(generate_text(seed, 10 + seed) for seed in range(80)),
        generate_text(99, 400_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), *[(30, texts[30])] * 40, (None, texts[31])]
    target_texts = [generate_text(30, 200), None, ""]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "row_no", "position", "score"
    )
    model = fit_importance(docs, documents(spark, enumerate(target_texts)))
    ranked_df = rank_gumbel_top_k(model.weigh(docs), percent=30)
    actual = ranked_df.select("doc_id", "n_features", "weight", "score", "rank")
    assert to_multiset(actual) == to_multiset(
        brute_force_scores(rows, target_texts, percent=30)
    )
    passthrough_df = ranked_df.select("text", "row", "row_no", "position", "`odd.name`")
    assert to_multiset(passthrough_df) == to_multiset(
        (text, *["extra"] * 4) for _, text in rows
    )


def test_score_ties_are_broken_by_smaller_id(spark):
    ids_df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "doc_id long")
    noise_df = rank_gumbel_top_k(
        ids_df.selectExpr("doc_id", "20 AS n_words", "0L AS weight")
    )
    tied_df = rank_gumbel_top_k(
        noise_df.withColumn("weight", -noise_df.score), percent=75
    )
    assert dict(tied_df.select("doc_id", "rank").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        None: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 30))]])
def test_empty_corpora_and_targets(spark, rows):
    docs = documents(spark, rows)
    ranked_df = rank_gumbel_top_k(
        fit_importance(docs, documents(spark, [])).weigh(docs)
    )
    actual = ranked_df.select("doc_id", "n_features", "weight", "score", "rank")
    assert to_multiset(actual) == to_multiset(brute_force_scores(rows, []))


def test_resample_selects_documents_similar_to_target(spark):
    def generate_foreign_text(seed, num_words):
        return generate_text(seed, num_words).replace("o", "y").replace("i", "e")

    rows = [
        (n, generate_foreign_text(n, 60) if n % 20 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    target_df = documents(spark, [(0, generate_foreign_text(999, 20_000))])
    sampled_df = resample(documents(spark, rows), target_df).select("doc_id", "text")
    assert to_multiset(sampled_df) == to_multiset(rows[::20])


def test_importance_draws_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    target_texts = [text for (text,) in read_rows(sample_dir, "benchmark", "text")]
    assert to_multiset(queries.importance_draws(spark, sample_dir)) == to_multiset(
        brute_force_scores(rows, target_texts)
    )
