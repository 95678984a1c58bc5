"""Group rare spelling variants under much more frequent words at edit distance 1.

Candidate pairs come from an inverted index of variable-length grams. Two words can be at edit
distance 1 only if they share all grams except those affected by one edit, which gives each word
a lower bound on the overlap. Short posting lists are self-joined, the overlap is computed from
the grams stored with each posting, and candidates that meet the bound are verified.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    forall,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailsift.llm.texts import limit_arrow_batches
from trailsift.llm.variable_grams import GramDictionary, build_dictionary
from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize, release

# ASCII letters and the upper half of the Latin-1 supplement.
LETTERS = r"A-Za-zÀ-ÿ"

# Words are small but CPU-intensive to process, so tasks are sized by row count, not by bytes.
_WORDS_PER_TASK = 30_000

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DECOMPOSITION_SCHEMA = """
    word string, n long, grams array<string>, affected int,
    postings array<struct<gram: string, anchor: int, length: int, first: int, last: int>>
"""


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters.

    Only A-Z is lowercased. Null or empty texts produce no rows, long texts are not truncated,
    and duplicate rows produce duplicate words.
    """
    runs = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    run = col("run")
    lowercased = when(
        run.rlike("[A-Z]"), translate(run, _UPPER_CASE, _UPPER_CASE.lower())
    )
    exploded = docs.select("doc_id", explode(runs).alias("run"))
    return exploded.select("doc_id", lowercased.otherwise(run).alias("word"))


def _postings(vocabulary: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return one row per posting, with the word's grams and the minimum overlap for a match."""
    dictionary_bc = vocabulary.sparkSession.sparkContext.broadcast(dictionary)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_DECOMPOSITION_SCHEMA)))

    def decompose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = zip(batch["word"].to_pylist(), batch["n"].to_pylist())
            rows = [
                (word, n, *dictionary_bc.value.decompose(word))
                for word, n in word_counts
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    decomposed = vocabulary.select("word", "n").mapInArrow(
        decompose, _DECOMPOSITION_SCHEMA
    )
    hashed = decomposed.withColumn(
        "grams", transform("grams", lambda gram: F.hash(gram))
    )
    return hashed.select("*", inline("postings")).selectExpr(
        "xxhash64(gram, anchor, length) AS list",
        "length = char_length(word) AS is_longer",
        "size(grams) - affected AS bound",
        *("word", "n", "grams", "first", "last"),
    )


def build_inverted_index(
    vocabulary: DataFrame, dictionary: GramDictionary, max_list_size: int
) -> DataFrame:
    """Materialize the inverted index, splitting each ``list`` of over ``max_list_size`` words.

    Oversized posting lists are split by edit position and by the word with the edited character
    removed. Words at edit distance 1 match on both, so no pair is lost, and the size of each
    sublist is bounded by the alphabet size.
    """
    postings = materialize(_postings(vocabulary, dictionary), "postings")
    long_lists = postings.groupBy("list").count().where(col("count") > max_list_size)
    is_long = col("count").isNotNull()
    positions = sequence("first", when(is_long, col("last")).otherwise(col("first")))
    remainder = expr(
        "if(is_longer, overlay(word PLACING '' FROM place + 1 FOR 1), word)"
    )
    list_key = when(is_long, xxhash64("list", "place", remainder)).otherwise(
        col("list")
    )
    flagged = join_lookup(postings, long_lists, ["list"], "left")
    sublists = flagged.withColumn("place", explode(positions)).withColumn(
        "list", list_key
    )
    index = materialize(sublists.drop("count", "first", "last", "place"), "lists")
    release(postings)
    return index


def near_words(
    vocabulary: DataFrame, dictionary: GramDictionary, max_list_size: int = 64
) -> DataFrame:
    """Return the materialized pairs ``a`` and ``b`` at an edit distance of one code point.

    ``vocabulary`` must have one row per ``word``, with its count ``n``. Both sides of a pair are
    structs of these two columns. The result is independent of ``dictionary`` and ``max_list_size``.
    """
    index = build_inverted_index(vocabulary, dictionary, max_list_size)
    join_condition = expr(
        """a.list = b.list AND a.is_longer AND (NOT b.is_longer OR a.word < b.word)
        AND size(array_intersect(a.grams, b.grams)) >= greatest(a.bound, b.bound)
        AND levenshtein(a.word, b.word, 1) = 1"""
    )
    matches = index.alias("a").join(index.alias("b"), join_condition)
    pairs = matches.selectExpr("struct(a.word, a.n) AS a", "struct(b.word, b.n) AS b")
    pairs = materialize(pairs.distinct(), "near-words")
    release(index)
    return pairs


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``word`` to the ``root`` of its ``form`` chain using pointer jumping."""
    roots = materialize(
        forms.selectExpr("word", "form AS root", "true AS moved"), "roots"
    )
    while not roots.where("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        updated = join_lookup(roots, next_hops, ["root"], "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous_roots = roots
        roots = materialize(updated, "roots")
        release(previous_roots)
    return roots.drop("moved")


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its count, and ``n_near`` is the number of such words that differ from
    it by one inserted, deleted or substituted code point. ``form`` is the most frequent of these
    neighbours and ``form_n`` its count; both are null unless that count is at least ``ratio``
    times ``n``. Ties go to the smaller word in code point order. ``root`` is the last word in the
    ``form`` chain, or the word itself if it has no form.

    Every row of ``occurrences`` with a non-null word is counted. Long words are not truncated,
    empty input returns no rows, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, so ratio must exceed 1"
        )
    limit_arrow_batches(occurrences.sparkSession)
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # Use a single predicate so the length filter is not pushed down and run on every occurrence.
    margins = array(col("n") - min_count, length("word") - min_length)
    vocabulary = materialize(
        word_counts.where(forall(margins, lambda x: x >= 0)), "vocabulary"
    )
    repartitioned = vocabulary.repartition(
        vocabulary.count() // _WORDS_PER_TASK + 1, "word"
    )
    pairs = near_words(repartitioned, build_dictionary(repartitioned))

    edges = pairs.toDF("own", "other").union(pairs.select("b", "a"))
    best = F.min(struct((-col("other.n")).alias("deficit"), "other.word"))
    has_form = -best["deficit"] >= ratio * col("n")
    neighbour_stats = (
        edges.select("own.*", "other")
        .groupBy("word", "n")
        .agg(
            count("*").alias("n_near"),
            when(has_form, best["word"]).alias("form"),
            when(has_form, -best["deficit"]).alias("form_n"),
        )
    )
    words = materialize(
        vocabulary.join(neighbour_stats, ["word", "n"], "left"), "forms"
    )
    release(vocabulary, pairs)
    return words.join(
        _resolve_roots(words.where("form IS NOT NULL")), "word", "left"
    ).selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )
