import random
from collections import defaultdict
from itertools import combinations
from string import ascii_letters

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset
from trailsift.llm import similar_lines
from trailsift.llm.line_dedup import dedup_lines
from trailsift.llm.similar_lines import (
    LineSimilarityConfig,
    band_keys,
    find_line_components,
)


def shingles_of(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force_dedup(rows):
    doc_lines = [
        (doc_id, [] if text is None else text.split("\n"))
        for doc_id, text in sorted(rows)
    ]
    shingle_sets = {
        line: shingles_of(line)
        for _, lines in doc_lines
        for line in lines
        if split_words(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = reference_components(shingle_sets, edges)
    first_seen = {}
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if line not in components
            or first_seen.setdefault(components[line], (doc_id, i)) == (doc_id, i)
        ]
        yield doc_id, "\n".join(retained_lines) if lines else None, len(lines), len(
            lines
        ) - len(retained_lines)


def test_keeps_one_line_per_component(spark, capsys):
    chain = [generate_text(1, 60)]
    for seed in range(20):
        chain.append(replace_random_words(chain[-1], seed, 2))
    lines = [
        *chain,
        *(
            replace_random_words(generate_text(2, 40), seed, seed % 4)
            for seed in range(120)
        ),
        *(
            replace_random_words(generate_text(2, 40), seed // 2, 3) + "!" * (seed % 2)
            for seed in range(200, 230)
        ),
        *(generate_text(seed, 12) for seed in range(300, 360)),
        *(
            generate_text(3, 20_000),
            replace_random_words(generate_text(3, 20_000), 0, 50),
        ),
        *("short", "short", "Short", "", " ", ""),
        *["A common footer of every page."] * 100,
    ]
    random.Random(0).shuffle(lines)
    rows = [
        *enumerate(
            [*("\n".join(lines[n::70]) for n in range(70)), *EDGE_CASE_TEXTS * 2]
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_removed")
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns[:-1], "n_lines", "n_removed"]
    assert to_multiset(
        result.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(brute_force_dedup(rows))
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_prefix_join_matches_brute_force_in_large_buckets(spark):
    variants = [
        replace_random_words(generate_text(2, 40), seed, seed % 5)
        for seed in range(200)
    ]
    texts = sorted(
        {*variants, *(replace_random_words(text, 1, 1) for text in variants[::3])}
    )
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    lines_df = spark.createDataFrame(enumerate(texts), "line_id long, line string")
    actual = dict(find_line_components(lines_df, LineSimilarityConfig()).collect())
    assert {n: actual.get(n, n) for n in shingle_sets} == reference_components(
        shingle_sets, edges
    )


@pytest.mark.parametrize(
    "limits", [{}, {"_PAIRED_LINES": 0}, {"_PAIRED_LINES": 40}, {"_LONG_LINE": 10}]
)
def test_only_oversized_buckets_shuffle_shingles_and_components_are_exact(
    spark, monkeypatch, limits
):
    line_counts = []
    original_postings = similar_lines._prefix_postings

    def spy_postings(lines_df, config):
        line_counts.append(lines_df.count())
        return original_postings(lines_df, config)

    for name, value in {"_prefix_postings": spy_postings, **limits}.items():
        monkeypatch.setattr(similar_lines, name, value)
    variants = [
        replace_random_words(generate_text(2, 40), seed, 3) for seed in range(90)
    ]
    texts = sorted({*variants, *(text + "!" for text in variants[::2])})
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    lines_df = spark.createDataFrame(enumerate(texts), "line_id long, line string")
    single_bucket_df = lines_df.selectExpr("line_id", "0L AS bucket")
    monkeypatch.setattr(similar_lines, "band_keys", lambda *_: single_bucket_df)
    actual = dict(find_line_components(lines_df, LineSimilarityConfig()).collect())
    assert {n: actual.get(n, n) for n in shingle_sets} == reference_components(
        shingle_sets, edges
    )
    assert line_counts == ([len(texts)] if limits else [])


def make_near_duplicates_with_outliers():
    """Return near-duplicates of one line mixed with outliers, along with the original line.

    Outliers fall below the similarity threshold to the original, but some match a near-duplicate.
    """
    original = generate_text(4, 80, vocabulary=10**6)
    near_duplicates = [
        replace_random_words(original, seed, 1 + seed % 3) for seed in range(200)
    ]
    edited_twice = [
        replace_random_words(text, 500 + seed, 3)
        for seed, text in enumerate(near_duplicates[2:45:3])
    ]
    truncated = [text[:-40] for text in near_duplicates[47:75:3]]
    outliers = [replace_random_words(original, seed, 5) for seed in range(300, 315)]
    return (
        sorted({original, *near_duplicates, *edited_twice, *truncated, *outliers}),
        original,
    )


def assert_components_match_brute_force(spark, monkeypatch, texts, leader):
    """Assert that components match brute force when all texts share a bucket led by ``leader``."""
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    rows = [*enumerate(texts), (texts.index(leader), leader)]
    lines_df = spark.createDataFrame(rows, "line_id long, line string")
    single_bucket_df = lines_df.selectExpr("line_id", "0L AS bucket").distinct()
    monkeypatch.setattr(similar_lines, "band_keys", lambda *_: single_bucket_df)
    actual = dict(find_line_components(lines_df, LineSimilarityConfig()).collect())
    expected = reference_components(shingle_sets, edges)
    assert expected != reference_components(
        shingle_sets, [edge for edge in edges if texts.index(leader) in edge]
    )
    assert {n: actual.get(n, n) for n in shingle_sets} == expected


def test_few_outliers_do_not_trigger_shingle_shuffle(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "_PAIRED_LINES", 50)
    monkeypatch.setattr(
        similar_lines, "_prefix_postings", lambda *_: pytest.fail("shuffled")
    )
    assert_components_match_brute_force(
        spark, monkeypatch, *make_near_duplicates_with_outliers()
    )


def test_many_outliers_are_not_compared_with_every_near_duplicate(spark, monkeypatch):
    pair_counts = []
    original_verify = similar_lines._verify

    def spy_verify(*args):
        pair_counts.append((pairs_df := original_verify(*args)).count())
        return pairs_df

    monkeypatch.setattr(similar_lines, "_verify", spy_verify)
    monkeypatch.setattr(similar_lines, "_PAIRED_LINES", 0)
    texts, leader = make_near_duplicates_with_outliers()
    assert_components_match_brute_force(spark, monkeypatch, texts, leader)
    assert sum(pair_counts) < 2 * len(texts)


def test_prefix_join_finds_pairs_exactly_at_threshold(spark, monkeypatch):
    # Synthetic lines of random letters, each with exactly 80% of the next line's shingles.
    letters = "".join(random.Random(0).choices(ascii_letters, k=632))
    texts = [letters[: num_shingles + 7] for num_shingles in (256, 320, 400, 500, 625)]
    monkeypatch.setattr(similar_lines, "_PAIRED_LINES", 0)
    assert_components_match_brute_force(spark, monkeypatch, texts, texts[2])


def test_bands_with_empty_bins_use_first_filled_bin_of_each_permutation(spark):
    config = LineSimilarityConfig()
    expected = defaultdict(set)
    actual = defaultdict(set)
    texts = [generate_text(1, 80)[:length] for length in range(1, 300, 3)]
    lines_df = spark.createDataFrame(enumerate(texts), "line_id long, line string")
    permutations = similar_lines._bin_permutations(spark, config)
    for line_id, signature in similar_lines._signatures(lines_df, config).collect():
        filled_bins = {
            name: m
            for name, m in zip(sorted(permutations[0]), signature)
            if m is not None
        }
        for start in (
            i for i, minhash in enumerate(signature) if i % 4 == 0 or minhash is None
        ):
            band = signature[start : start + 4]
            if None in band:
                band_perms = permutations[4 * start : 4 * start + 4]
                band = [
                    "drawn",
                    *(
                        filled_bins[min(filled_bins, key=perm.index)]
                        for perm in band_perms
                    ),
                ]
            expected[start, *band].add(line_id)
    for line_id, bucket in band_keys(lines_df, config).collect():
        actual[bucket].add(line_id)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_banding_plan_has_no_interpreted_lambda_functions(spark, capsys):
    lines_df = spark.createDataFrame(
        [(1, generate_text(1, 20))], "line_id long, line string"
    )
    band_keys(lines_df, LineSimilarityConfig()).explain("formatted")
    plan = capsys.readouterr().out
    assert "AS empty" in plan and "lambdafunction" not in plan


@pytest.mark.parametrize("pairs", [1, 900])
def test_finds_all_similar_pairs_among_lines_with_few_shingles(spark, pairs):
    # Pairs of short or repetitive synthetic lines, exactly at the similarity threshold.
    rng, texts = random.Random(0), []
    for n in range(pairs):
        suffix_length = rng.choice([1, 1, 1, 2, 3, 10])
        letters = "".join(rng.sample(ascii_letters, 4 * suffix_length + 7))
        line = letters if n % 3 else letters[7:] * 30
        texts += [line, line + "0123456789"[:suffix_length]]
        assert jaccard(*map(shingles_of, texts[-2:])) == 0.8
    lines_df = spark.createDataFrame(enumerate(texts), "line_id long, line string")
    components = dict(find_line_components(lines_df, LineSimilarityConfig()).collect())
    num_matched = sum(
        components.get(n, n) == components.get(n + 1) for n in range(0, len(texts), 2)
    )
    assert num_matched == pairs


def count_colliding_pairs(lines_df):
    """Count the lines with an even id that share an LSH bucket with the next line."""
    keys = {*band_keys(lines_df, LineSimilarityConfig()).collect()}
    return len({n for n, bucket in keys if n % 2 == 0 and (n + 1, bucket) in keys})


def test_banding_has_high_recall_near_threshold(spark):
    originals = [generate_text(seed, 50, vocabulary=10**6) for seed in range(900)]
    pairs = [
        (line, replace_random_words(line, seed, 2))
        for seed, line in enumerate(originals)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles_of, pair)) <= 0.86
    ]
    lines_df = spark.createDataFrame(
        enumerate(sum(borderline_pairs, ())), "line_id long, line string"
    )
    assert len(borderline_pairs) > 300 and count_colliding_pairs(
        lines_df
    ) >= 0.99 * len(borderline_pairs)


@pytest.mark.parametrize("characters", [12, 16, 21, 60, 200])
def test_banding_has_high_recall_across_line_lengths(spark, characters):
    # Synthetic lines of random letters, each paired with its shortest prefix meeting the threshold.
    rng = random.Random(0)
    prefix_length = characters - (characters - 7) // 5
    texts = ["".join(rng.choices(ascii_letters, k=characters)) for _ in range(4_000)]
    paired_lines = (line for text in texts for line in (text, text[:prefix_length]))
    lines_df = spark.createDataFrame(
        enumerate(paired_lines), "line_id long, line string"
    )
    assert count_colliding_pairs(lines_df) >= 0.99 * len(texts)


def test_small_vocabulary_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = similar_lines._verify

    def spy_verify(*args):
        pair_counts.append((pairs_df := original_verify(*args)).count())
        return pairs_df

    monkeypatch.setattr(similar_lines, "_verify", spy_verify)
    rng = random.Random(0)
    words = [generate_text(seed, 1, 10**6) + str(seed) for seed in range(12)]
    texts = {" ".join(rng.choices(words, k=8)) for _ in range(8_000)}
    find_line_components(
        spark.createDataFrame(enumerate(texts), ["line_id", "line"]),
        LineSimilarityConfig(),
    )
    assert sum(pair_counts) < 15 * len(texts)


@pytest.mark.parametrize(
    ("rows", "texts"),
    [
        ([], []),
        ([(None, "a\nb"), (2, "a\na"), (2, "a\na"), (3, "a")], ["b", "a", "a", ""]),
    ],
)
def test_empty_input_null_ids_and_duplicate_rows(spark, rows, texts):
    result = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert to_multiset(result) == to_multiset(
        (doc_id, text) for (doc_id, _), text in zip(rows, texts)
    )
