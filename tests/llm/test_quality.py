import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.attention import AttentionModel, forward, compute_gradients
from skyledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_passage_features,
    with_quality_score,
)
from skyledger.llm.queries import quality_scores
from skyledger.sources.tables import read_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int, n_words_before: int, n_words_after: int) -> str:
    """Return clean text containing one deliberately corrupted 64-word passage."""
    return " ".join(
        [
            random_text(seed, n_words_before),
            random_text(-seed, 64).upper().replace(" ", "!! "),
            random_text(seed + 999, n_words_after),
        ]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) / 2
        for name, w in AttentionModel.constant(3, True).weights.items()
    }
    features = rng.normal(size=(6, 3))
    offsets = np.array([0, 1, 4, 6])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probability = forward(
            weights | {name: weights[name] + delta}, features, offsets
        ).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in compute_gradients(weights, features, offsets, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(1, 200),
        random_text(1, 65),
        "",
    ]
    batch_features, offsets = extract_passage_features(pa.array(texts))
    assert np.diff(offsets).tolist() == [1] * len(EDGE_CASE_TEXTS) + [4, 2, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts]),
    )


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark):
    rows = [
        (
            i,
            (
                random_text(i, 384)
                if i % 2
                else make_corrupted_text(i, 64 * (i % 5), 320 - 64 * (i % 5))
            ),
        )
        for i in range(1, 121)
    ]
    labels = [(i, i % 2) for i, _ in rows] + [(1, 1), (3, None), (None, 0), (777, 0)]
    model = fit_quality_model(
        make_documents(spark, rows + rows[:3]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    eval_rows = [(1, random_text(500, 1280)), (2, make_corrupted_text(501, 1216, 0))]
    docs = make_documents(spark, eval_rows)
    assert drop_low_quality(docs, model).collect() == docs.where("doc_id = 1").collect()
    assert (
        model.apply(
            *extract_passage_features(pa.array([eval_rows[1][1]]))
        ).attention.argmax()
        == 19
    )

    edge_case_docs = make_documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, random_text(2, 100_000)]]
    ).withColumnRenamed("key", "score")
    scores = [row.score for row in with_quality_score(edge_case_docs, model).collect()]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] > 0.9
    )


@pytest.mark.parametrize(
    "labels, kept", [([], 2), ([(1, 1)], 2), ([(1, 0), (1, 1), (2, 0)], 0)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, kept):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert drop_low_quality(docs, model).count() == kept


def test_predicts_held_out_labels_without_leakage(spark, sample):
    docs, labels = read_tables(spark, sample, "documents", "labels")
    scores = {row.doc_id: row for row in quality_scores(spark, sample).collect()}
    is_correct = [
        scores[row.doc_id].predicted == row.quality
        for row in labels.collect()
        if scores[row.doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [
        (row.doc_id, row.quality ^ scores[row.doc_id].held_out)
        for row in labels.collect()
    ]
    rescored = quality_scores(
        spark,
        {
            "documents": docs.repartition(3),
            "labels": spark.createDataFrame(flipped_labels, LABEL_SCHEMA),
        },
    )
    assert rescored.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert all(
        row.score == pytest.approx(scores[row.doc_id].score)
        for row in rescored.collect()
    )
