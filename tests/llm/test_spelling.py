"""All words and misspellings in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm.spelling import (
    group_spellings,
    build_inverted_index,
    extract_words,
    near_words,
)
from trailsift.llm.variable_grams import GramDictionary, build_dictionary

ALPHABET = "abé🔒\x02\x03"


def is_spelling_variant(a, b):
    prefix_length = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def brute_force_corrections(words, min_length=6, min_count=5):
    counts = Counter(
        word for word in words if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in counts.items() if n >= min_count}
    # One edit cannot change both ends of a word.
    candidates = (
        (a, [b for b in counts if a[:2] == b[:2] or a[-2:] == b[-2:]]) for a in counts
    )
    neighbors = {
        word: [other for other in others if is_spelling_variant(word, other)]
        for word, others in candidates
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def create_vocabulary_df(spark, words):
    return spark.createDataFrame([(word, 1) for word in words], "word string, n long")


@given(
    frequent=st.dictionaries(
        st.text(ALPHABET, min_size=1, max_size=4), st.integers(1, 3)
    ),
    front=st.text(ALPHABET, max_size=9),
    back=st.text(ALPHABET, max_size=9),
    old=st.sampled_from(ALPHABET),
    new=st.text(ALPHABET, max_size=1),
    shortest=st.integers(1, 3),
)
def test_words_one_edit_apart_share_a_posting_list_and_satisfy_overlap_bounds(
    frequent, front, back, old, new, shortest
):
    dictionary = GramDictionary(frequent, shortest, 4)
    a, b = (dictionary.decompose(front + middle + back) for middle in (old, new))
    posting_keys = [
        {p[:3] for p in word.postings if p.first <= len(front) <= p.last}
        for word in (a, b)
    ]
    assert posting_keys[0] & posting_keys[1]
    assert all(
        len({*a.grams} & {*b.grams}) >= len(word.grams) - word.affected
        for word in (a, b)
    )


def test_frequent_grams_are_extended_and_dictionary_size_is_bounded(spark):
    vocabulary_df = create_vocabulary_df(
        spark, [f"{a}tion{b}" for a, b in product("bcdfg", repeat=2)]
    )
    dictionary = build_dictionary(vocabulary_df, max_count=5)
    assert dictionary.counts == dict.fromkeys(
        ["ti", "io", "on", "tio", "ion", "tion"], 25
    )
    assert {"xy", "yt", "tionz"} <= {*dictionary.decompose("xytionz").grams}
    assert (
        build_dictionary(vocabulary_df, max_count=0, max_grams=10).counts
        == dictionary.counts
    )


@pytest.mark.parametrize(("max_count", "max_list"), [(2, 10**6), (10, 3), (10**6, 64)])
def test_pairs_are_independent_of_dictionary_and_posting_list_splits(
    spark, max_count, max_list
):
    rng = random.Random(0)
    words = {"".join(rng.choices("abé🔒", k=rng.randint(0, 7))) for _ in range(900)}
    vocabulary_df = create_vocabulary_df(spark, words)
    pairs_df = near_words(
        vocabulary_df, build_dictionary(vocabulary_df, max_count), max_list
    )
    actual = to_multiset(map(sorted, pairs_df.select("a.word", "b.word").collect()))
    assert actual == to_multiset(
        (a, b) for a in words for b in words if a < b and is_spelling_variant(a, b)
    )


def test_posting_lists_stay_bounded_when_words_share_prefix_and_suffix(spark):
    infixes = map("".join, product("abcdefghijkl", repeat=3))
    vocabulary_df = create_vocabulary_df(
        spark, [f"beginningofall{infix}endingofall" for infix in infixes]
    )
    list_sizes_df = (
        build_inverted_index(vocabulary_df, build_dictionary(vocabulary_df), 20)
        .groupBy("list")
        .count()
    )
    assert list_sizes_df.filter("count > 20").isEmpty()


def test_spelling_groups_match_brute_force(spark, many_partitions):
    word_counts = {
        "rootword": 3_125,
        "rootwords": 625,
        "rootwordsy": 125,
        "bootwordsy": 25,
    }
    word_counts |= {
        "bootwordy": 5,
        "tiedbx": 25,
        "tiedbé": 25,
        "tiedbz": 5,
        "almost": 24,
        "almosty": 5,
    }
    word_counts |= {
        "ab" * 5_000: 25,
        "ab" * 5_000 + "c": 5,
        "rareword": 4,
        "short": 9,
        "": 9,
        None: 9,
    }
    words = [
        *generate_text(1, 20_000, vocabulary=1_500).split(),
        *Counter(word_counts).elements(),
    ]
    words_df = spark.createDataFrame(zip(words), "word string")
    actual = group_spellings(
        with_conflicting_columns(words_df, "n", "form", "list")
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_corrections(words))
    assert ("bootwordy", "bootwordsy", "rootword", 5, 1, 25) in actual
    assert ("tiedbz", "tiedbx", "tiedbx", 5, 2, 25) in actual


def test_extract_words_handles_edge_case_texts(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ÀBc×d-Ā9İstanbul ÿes"]),
        (None, "No Id"),
        (None, "No Id"),
    ]
    expected = defaultdict(int)
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]{2,}", text or ""):
            expected[doc_id, word.encode().lower().decode()] += 1
    docs = with_conflicting_columns(documents(spark, rows), "word", "run")
    assert to_multiset(extract_words(docs, min_length=2)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "once")]])
def test_returns_no_rows_when_no_words_qualify(spark, rows):
    assert group_spellings(extract_words(documents(spark, rows))).collect() == []
