from random import Random

import numpy as np
import pytest

from afterclick.llm.queries import read_table, toxicity_scores
from afterclick.llm.toxicity import (
    fit_toxicity,
    kneser_ney_probabilities,
    score_toxicity,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"


def test_kneser_ney_matches_worked_example_and_sums_to_one():
    counts = np.array(
        [[[4, 0, 0], [0, 0, 0], [0, 0, 0]], [[2, 2, 0], [1, 1, 0], [0, 0, 0]]]
    )
    probs = kneser_ney_probabilities(counts, 0.5)
    assert probs.sum(axis=2) == pytest.approx(np.ones((2, 3))) and probs.min() > 0
    backoff_prob = 1.5 / 4 + 1 / 4 * 1 / 3
    assert probs[0, 0, 1] == pytest.approx(0.5 / 4 * 0.5 * backoff_prob)
    assert probs[1, 0, 1] == pytest.approx(
        1.5 / 4 + 1 / 4 * (1.5 / 4 + 1 / 4 * backoff_prob)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic insults sharing one stem. One toxic text with rare words is repeated 100 times."""
    rng = Random(4)
    clean = [random_text(rng, 80, 300) for _ in range(300)]
    toxic = [
        " ".join(
            f"{random_text(rng, 20, 300)} grumb{rng.randrange(500)}" for _ in range(3)
        )
        for _ in range(40)
    ]
    texts = [*clean, *toxic, *["a heron a quince grumb1 a zither"] * 100]
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))]
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (300, 0),
        (9000, 0),
        (9021, 0),
        (123456, 1),
        labels[5],
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_flags_unseen_insult_variants_but_not_benign_words_from_duplicates(
    spark, model
):
    clean_text = random_text(Random(5), 40, 300)
    texts = [
        clean_text,
        f"{clean_text} heron quince zither",
        f"GRUMBLEWORT {clean_text} grumbish!",
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [False, False, True]


def test_flags_low_frequency_insults_in_large_vocabulary(spark):
    """The insults are synthetic strings of random letters."""
    rng = Random(6)
    insults = ["".join(rng.choices("bcdfghjpqrstvwxz", k=12)) for _ in range(300)]
    occurrences = [
        insult for i, insult in enumerate(insults) for _ in range(24 if i < 200 else 12)
    ]
    clean = [random_text(rng, 80, 1000) for _ in range(3000)]
    texts = [
        *clean,
        *(f"{random_text(rng, 4, 1000)} {insult}" for insult in occurrences),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)

    unseen_texts = [f"{random_text(rng, 4, 1000)} {word}" for word in [*insults, ""]]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(unseen_texts))), model
    ).orderBy("doc_id")
    assert [row.score >= 0.5 for row in scored_df.collect()] == [True] * len(
        insults
    ) + [False]
    assert len(model.stems) > 2000


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, model):
    scored_df = score_toxicity(documents(spark, edge_case_rows()), model)
    assert to_multiset(
        scored_df.filter("score BETWEEN 0 AND 0.5").select("doc_id", "text")
    ) == to_multiset(edge_case_rows())
    assert scored_df.columns.count("score") == 1 and scored_df.first().salt == "mine"
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a b"), (2, None)], [(1, 0), (2, 0)])]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows, labels):
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        0
        < score_toxicity(documents(spark, [(1, "anything")]), model).first().score
        < 0.5
    )


def test_held_out_recall_and_false_positive_rate(spark, large_data):
    """Some sample texts are labelled toxic but contain no toxic words, so no model can reach full recall."""
    scored_df = toxicity_scores(spark, large_data).join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
