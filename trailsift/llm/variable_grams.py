"""Variable-length grams (VGRAM), extended while they remain frequent (Li, Wang and Yang, 2007).

A gram's length depends only on its own characters. An edit therefore affects only the grams that
overlap it, and two words that differ by that edit share all their other grams.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trailsift.stores.scratch import materialize, release

_NO_CANDIDATE = (inf, inf, 0, "")


def _pad_word(word: str) -> str:
    return f"\x02{word}\x03"


class Posting(NamedTuple):
    """A word's entry in a gram's posting list, covering edits at positions ``first`` to ``last``.

    ``anchor`` is the gram's offset from the start of the word or, if negative, from the end.
    ``length`` is the length of the longer word in a matching pair.
    """

    gram: str
    anchor: int
    length: int
    first: int
    last: int


class Decomposition(NamedTuple):
    """A word's distinct ``grams``, the maximum number ``affected`` by one edit, and its postings."""

    grams: list[str]
    affected: int
    postings: list[Posting]


@dataclass(frozen=True)
class GramDictionary:
    """The grams that are frequent enough to be extended, with their counts in the vocabulary."""

    counts: dict[str, int]
    shortest: int
    longest: int

    def spans(self, padded: str) -> list[tuple[int, int]]:
        """Return ``(start, end)`` for the first gram's prefixes and the gram at each position."""
        spans, size = [], len(padded)
        for start in range(size):
            end, limit = min(start + self.shortest, size), min(
                start + self.longest, size
            )
            while end < limit and padded[start:end] in self.counts:
                end += 1
            spans.append((start, end))
        return [*((0, end) for end in range(self.shortest, spans[0][1])), *spans]

    def decompose(self, word: str) -> Decomposition:
        """Decompose a word and, for each possible edit, index it under the rarest unaffected gram.

        The edited word has the same candidate grams, so both words select the same posting list.
        A few lists cover all edits, and the word's longer posting lists are never scanned.
        """
        padded = _pad_word(word)
        grams = set()
        coverage_deltas = [0] * (len(padded) + 1)
        ending_at = [_NO_CANDIDATE] * len(coverage_deltas)
        starting_at = [_NO_CANDIDATE] * len(coverage_deltas)
        for start, end in self.spans(padded):
            grams.add(gram := padded[start:end])
            count = self.counts.get(gram, 0) if len(gram) >= self.shortest else inf
            ending_at[end] = min(ending_at[end], (count, end, start, gram))
            starting_at[start] = (count, len(padded) - start, start - len(padded), gram)
            coverage_deltas[start] += 1
            coverage_deltas[end] -= 1
        prefix_min = [*accumulate(ending_at, min)]
        suffix_min = [*accumulate(reversed(starting_at), min)][::-1]

        # Handle deletions and substitutions, then insertions (where this is the shorter word).
        postings = []
        for length, shift in ((len(word), 2), (len(word) + 1, 1)):
            first = 0
            for rarest, edits in groupby(
                map(min, prefix_min[1 : length + 1], suffix_min[shift:])
            ):
                last = first + len([*edits]) - 1
                postings.append(Posting(rarest[3], rarest[2], length, first, last))
                first = last + 1
        return Decomposition(sorted(grams), max(accumulate(coverage_deltas)), postings)


def build_dictionary(
    words: DataFrame,
    max_count: int = 64,
    min_gram_length: int = 2,
    max_gram_length: int = 8,
    max_grams: int = 200_000,
) -> GramDictionary:
    """Count the grams of every ``word`` and keep those that occur more than ``max_count`` times.

    The threshold is raised until at most ``max_grams`` remain, which bounds the broadcast size.
    A smaller dictionary produces longer posting lists, but does not affect recall.
    """

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                padded[start : start + size]
                for padded in map(_pad_word, batch["word"].to_pylist())
                for size in range(min_gram_length, max_gram_length + 1)
                for start in range(len(padded) - size + 1)
            )
            columns = pa.array(counts, pa.string()), pa.array(
                counts.values(), pa.int64()
            )
            yield pa.record_batch([*columns], ["gram", "n"])

    counts = words.select("word").mapInArrow(count_grams, "gram string, n long")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = materialize(counts.filter(col("n") > max_count), "grams")
    while (retained := frequent.filter(col("n") > max_count)).count() > max_grams:
        max_count = 2 * max_count + 1
    columns = retained.toArrow().to_pydict()
    release(frequent)
    return GramDictionary(
        dict(zip(columns["gram"], columns["n"])), min_gram_length, max_gram_length
    )
