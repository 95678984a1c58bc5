"""All toxic words and surrounding text in these tests are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.noisy_or import InstanceBags
from trailsift.llm.sentences import Sentences, hash_word_features
from trailsift.llm.sums import tree_sum
from trailsift.llm.texts import TextBuffer
from trailsift.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXIC_WORDS = ["blarg", "zörp", "snivelly", "sniveller", "snivelling"]


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def generate_toxic_text(seed, toxic_words=(), num_sentences=12):
    """Return a generated text and the sentences into which the toxic words were injected."""
    sentences = [generate_text(1000 * seed + n, 8) for n in range(num_sentences)]
    toxic_indices = sorted(
        random.Random(seed).sample(range(num_sentences), len(toxic_words))
    )
    for index, word in zip(toxic_indices, toxic_words):
        sentences[index] += f" {word}"
    return ". ".join(sentences) + ".", [sentences[index] for index in toxic_indices]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with a few incorrect, missing, duplicate and conflicting labels."""
    rows = [
        (n, generate_toxic_text(n, [TOXIC_WORDS[n % 5]] * (n % 3 == 0))[0])
        for n in range(300)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 300), rows[3], (None, "blarg")]
    labels = [(n, int(n % 3 == 0 or n % 50 == 1)) for n in range(305)]
    labels += [(0, 1), (2, 1), (305, None), (306, 7), (None, 1), (999, 0)]
    docs = with_conflicting_columns(documents(spark, rows), "toxic", "cue")
    return fit_toxicity_model(docs, create_labels_df(spark, labels))


def test_gradient_matches_finite_differences():
    bag_features = [[[0, 1], [], [2, 2]], [], [[1]], [[0], [0, 2]]]
    labels = np.array([1, 1, 0, 0.5])
    parameters = np.array([0.5, 2.0, 1.0, -3.0, -2.0])

    def loss(p):
        prob_clean = [
            np.prod([sigmoid(-p[3] - p[instance].sum()) for instance in bag])
            for bag in bag_features
        ]
        prob_clean = sigmoid(-p[4]) * np.array(prob_clean)
        return -(
            labels * np.log(1 - prob_clean) + (1 - labels) * np.log(prob_clean)
        ).sum()

    pairs = [
        (n, feature)
        for n, instance in enumerate(sum(bag_features, []))
        for feature in instance
    ]
    bags = InstanceBags(np.array([*map(len, bag_features)]), *np.transpose(pairs))
    numerical_gradient = [
        (loss(parameters + d) - loss(parameters - d)) / 2e-6 for d in 1e-6 * np.eye(5)
    ]
    assert bags.gradient(parameters, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_tree_sum_is_independent_of_fan_in(spark):
    def count_and_sum(batches):
        return (
            np.array([len(batch), sum(batch["id"].to_pylist())]) for batch in batches
        )

    for fan_in in (2, 100):
        assert tree_sum(
            spark.range(5, numPartitions=9), count_and_sum, fan_in
        ).tolist() == [5, 10]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    weights = {"bah": 2.0, "ön": 3.0}
    _, feature_hashes = hash_word_features(
        Sentences.of(TextBuffer.of(pa.array([*weights]))).words
    )
    fixed_model = ToxicityModel(
        feature_hashes, np.array([*weights.values(), -4.0, -3.0])
    )
    texts = [
        "Bah! “ÖN”, bah? x.bah y\nön…ön. . ",
        "bahn bah🔒bah",
        generate_text(1, 50),
        *EDGE_CASE_TEXTS,
    ]

    def expected_score(text):
        sentences = (
            re.findall(r"[^\W_]+", s.lower())
            for s in re.split(r"\n|[.!?]\s", text or "")
        )
        logits = [
            -4 + sum(weights.get(word, 0) for word in words)
            for words in sentences
            if words
        ]
        return 1 - sigmoid(3) * np.prod(sigmoid(-np.array(logits)))

    for row in fixed_model.score(documents(spark, enumerate(texts))).collect():
        assert row.score == pytest.approx(expected_score(row.text), abs=1e-8)
        assert row.predicted == (row.score >= 0.7)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    cases = [
        generate_toxic_text(n, TOXIC_WORDS[n % 4 : n % 4 + n % 3])
        for n in range(400, 460)
    ]
    cases += [
        generate_toxic_text(500, ["Snivellers"]),
        generate_toxic_text(501, ["ZÖRP"]),
    ]
    # Length alone does not make a text toxic.
    cases += [
        (
            "\n".join(
                generate_toxic_text(n)[0]
                for n in range(3, 300)
                if n % 3 and n % 50 != 1
            ),
            [],
        )
    ]
    rows = [*enumerate(text for text, _ in cases)]
    for row in model.score(documents(spark, rows)).collect():
        toxic_sentences = cases[row.doc_id][1]
        assert row.predicted == bool(toxic_sentences)
        assert [span.sentence for span in row.offending] == toxic_sentences
        assert [
            row.text[span.start : span.end] for span in row.offending
        ] == toxic_sentences


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    long_text = "lo mi " * 500_000 + "\nblarg"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "blarg"),
        (1, "blarg"),
        (1, "blarg"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "offending")
    scored_df = model.score(docs)
    assert scored_df.columns == [*docs.columns, "predicted"]
    actual_df = scored_df.select(
        "doc_id", "text", "label", "predicted", size("offending")
    )
    assert to_multiset(actual_df) == to_multiset(
        (i, t, "extra", *[int("blarg" in (t or ""))] * 2) for i, t in rows
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'626C61726720E2') AS text")
    assert model.score(invalid_utf8_df).first().predicted == 1
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)]
)
def test_too_few_labels_give_the_mean_label_as_score(spark, marks, score):
    docs = documents(spark, [(1, None), (2, "some words")])
    scored = (
        fit_toxicity_model(docs, create_labels_df(spark, marks), passes=15)
        .score(docs)
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([score] * 2, abs=0.05)


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
