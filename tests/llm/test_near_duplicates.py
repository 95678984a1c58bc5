import random
from itertools import combinations, pairwise

import pyarrow as pa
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
from trailsift.llm import collision_join, near_duplicates
from trailsift.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from trailsift.llm.rare_shingles import find_hubs_by_rare_shingles
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.texts import TextBuffer


def make_shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(rows, similarity):
    shingles = {doc_id: make_shingles(text, similarity.words) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_components(shingles, edges)
    return [(i, len(shingles[i]), roots[i], i == roots[i]) for i, _ in rows]


def test_signature_collision_rate_approximates_jaccard_similarity():
    texts = [generate_text(0, 300), replace_random_words(generate_text(0, 300), 1, 12)]
    similarity = SimilarityConfig(words=3, coordinates=4_000)
    first, second = similarity.signatures(
        similarity.sets(TextBuffer.of(pa.array(texts)))
    )
    a, b = (make_shingles(text, 3) for text in texts)
    assert (first == second).mean() == pytest.approx(len(a & b) / len(a | b), abs=0.02)


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(3, 85), {"block_bytes": 20_000, "tile_weight": 12_000}),
    ],
)
def test_components_match_brute_force(spark, similarity, sizes):
    chain = [generate_text(1, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    numbers = [str(n) for n in range(22)]
    texts = [
        *chain,
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 7)
            for seed in range(120)
        ),
        *(
            replace_random_words(
                replace_random_words(generate_text(2, 150), seed // 2, 6), seed, 1
            )
            for seed in range(200, 230)
        ),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, seed % 15)}"
            for seed in range(300, 340)
        ),
        *(" ".join(numbers[:length]) for length in (22, 19, 15)),
        *(
            generate_text(4, 40_000),
            replace_random_words(generate_text(4, 40_000), 0, 300)
            .replace(" ", "\n")
            .replace("k", "K"),
        ),
        *("Two words", "two  WORDS", "words two", *EDGE_CASE_TEXTS * 2),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(
        near_duplicate_components(docs, similarity, **sizes)
    ) == to_multiset(brute_force_components(rows, similarity))


def test_near_duplicate_cluster_needs_one_comparison_per_document(monkeypatch):
    compared = []
    original_confirmed = collision_join.TileIndex.confirmed

    def spy_confirmed(tile, doc, candidates):
        compared.extend(candidates)
        return original_confirmed(tile, doc, candidates)

    monkeypatch.setattr(collision_join.TileIndex, "confirmed", spy_confirmed)
    texts = [
        replace_random_words(generate_text(0, 400), seed, 1) for seed in range(300)
    ]
    shared_prefix_columns = {
        "component": range(300),
        "side": [0] * 300,
        "prefix": [[7]] * 300,
    }
    rows = pa.table({"text": texts, **shared_prefix_columns})
    edges = collision_join.find_spanning_links(
        rows, SimilarityConfig(), SimilarityConfig().min_matches
    )
    assert edges["dst"].to_pylist() == [0] * 299 and len(compared) == 299


def make_template_pages(count):
    """Return pages that share 83% of their shingles, plus a near duplicate of every tenth page."""
    unique_suffixes = [
        " ".join(f"p{page}w{word}" for word in range(10)) for page in range(count)
    ]
    pages = [f"{generate_text(0, 102)} {suffix}" for suffix in unique_suffixes]
    return [*enumerate([*pages, *(f"{page} again" for page in pages[::10])])]


def test_shuffle_size_scales_linearly_for_cluster_just_below_threshold(
    spark, monkeypatch
):
    shuffled_counts = []
    original_join_tiles = near_duplicates._join_tiles
    similarity = SimilarityConfig(3, 85)

    def spy_join_tiles(tiles, *args):
        shuffled_counts[-1] += tiles.count()
        return original_join_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_join_tiles", spy_join_tiles)
    for count in (150, 300, 600):
        shuffled_counts.append(0)
        rows = make_template_pages(count)
        components_df = near_duplicate_components(
            documents(spark, rows), similarity, tile_weight=20_000
        )
        assert to_multiset(components_df) == to_multiset(
            brute_force_components(rows, similarity)
        )
        assert components_df.filter("kept").count() == count
    assert all(larger < 2.5 * smaller for smaller, larger in pairwise(shuffled_counts))


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_similar_pairs_across_components_share_a_hub(spark, percent):
    rng = random.Random(percent)
    word_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(200)
    ]
    rows = [
        (i, i, i % 40, " ".join(words).encode()) for i, words in enumerate(word_sets)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, row_key long, component long, text binary"
    )
    hubs = [set() for _ in word_sets]
    for row_key, hub in find_hubs_by_rare_shingles(
        docs, SimilarityConfig(1, percent)
    ).collect():
        hubs[row_key].add(hub)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(word_sets)), 2)
        if (a - b) % 40
        and 100 * len(word_sets[a] & word_sets[b])
        >= percent * len(word_sets[a] | word_sets[b])
    ]
    assert similar_pairs and all(hubs[a] & hubs[b] for a, b in similar_pairs)
    assert all(hub in hubs[hub] for doc_hubs in hubs for hub in doc_hubs)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (7, other_text),
        (7, other_text),
        (None, text),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], rows[2], *rows[4:]]
    )


def test_empty_input_has_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
