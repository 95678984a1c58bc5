"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "block arrays rank route row_key line line_id place component hub weight prefix draw lot "
    "documents tilt count key cell norm label statistics held_out n_tokens carried_0 odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çödé 🔒 ▁mark\0nul\xa0nbsp",
    "a" * 300,
    "a b " * 200,
]


def generate_text(seed, num_words, vocabulary=3_000):
    """Generate text from random syllables, with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    syllables = "ka lo mi nu pe ra si to vu wé".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def _create_df(spark, schema, rows, num_partitions):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return _create_df(spark, DOCUMENTS_SCHEMA, rows, num_partitions)


def embeddings(spark, rows):
    return _create_df(spark, EMBEDDINGS_SCHEMA, rows, 3)


def with_conflicting_columns(df, *extra_names):
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ),
    )


def read_rows(data_dir, table_name, *columns):
    data = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*data.to_pydict().values()))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in parents}
