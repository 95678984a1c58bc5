import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.repeats import remove_repeats
from trailsift.llm.run_length_index import (
    RunLengthIndex,
    find_repeated_windows,
    build_suffix_array,
)
from trailsift.llm.texts import TextBuffer

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)


def find_repeated_window_starts(rows, width):
    """Return each row's start offsets of windows that also occur in a row with a smaller ID."""
    ranked = [(math.inf if i is None else i, (text or "").encode()) for i, text in rows]
    min_rank = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - width + 1):
            min_rank.setdefault(data[start : start + width], rank)
    return [
        [
            start
            for start in range(len(data) - width + 1)
            if min_rank[data[start : start + width]] < rank
        ]
        for rank, data in ranked
    ]


def brute_force_repeats(rows, width):
    for (doc_id, text), starts in zip(rows, find_repeated_window_starts(rows, width)):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in starts:
            mask[start : start + width] = b"x" * width
        retained = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        yield doc_id, len(data), retained, [
            run.span() for run in re.finditer(b"x+", mask)
        ]


@examples
@given(
    st.lists(st.integers(0, 2) | st.just(256), min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = symbols * repeats
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(np.array(text, np.int16)).tolist() == expected


@examples
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab\0", min_size=1, max_size=25)),
        min_size=1,
    )
)
def test_repeated_windows_match_brute_force(rows):
    ranks, texts = zip(*rows)
    passages = TextBuffer.of(pa.array(texts))
    masks = np.split(
        find_repeated_windows(passages, np.array(ranks), 4), passages.offsets[1:-1]
    )
    assert [
        np.flatnonzero(mask).tolist() for mask in masks
    ] == find_repeated_window_starts(rows, 4)


def test_repetitive_text_has_few_runs():
    passages = TextBuffer.of(
        pa.array(
            [
                replace_random_words(generate_text(0, 200), seed, 1)
                for seed in range(100)
            ]
        )
    )
    assert len(RunLengthIndex.of(passages).run_rows) < len(passages.data) / 20


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "block_bytes": 5_000, "shard_bytes": 4_000, "crowded": 5},
        {"min_bytes": 13, "block_bytes": 50_000, "shard_bytes": 50_000},
    ],
)
def test_remove_repeats_matches_brute_force(spark, options):
    passage = generate_text(1, 60)
    window = "".join(random.Random(1).choices("QWERTZ", k=50))
    texts = [
        *(replace_random_words(generate_text(2, 300), seed, 6) for seed in range(8)),
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 9)}"
            for seed in range(10, 30)
        ),
        *(
            window,
            f"<{window}>",
            f"[{window[:49]}]",
            window * 2,
            window[:25],
            window[25:],
        ),
        generate_text(3, 40) * 3,
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 0, 100),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(2).shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (None, passage),
        (None, generate_text(5, 30)),
        *[(99, generate_text(6, 30))] * 2,
    ]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), **options
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_repeats(rows, options["min_bytes"])
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_handles_input_without_repeats(spark, rows):
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
        brute_force_repeats(rows, 50)
    )


def test_sample_corpus_digests_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, retained, spans in brute_force_repeats(
            read_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )
