import pickle
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from skyledger.llm.language_model import score_texts, train_language_model
from skyledger.llm.maxent import (
    NUM_SYMBOLS,
    BRANCHING_FACTOR,
    MaxEnt,
    _interleaved_batches,
)
from skyledger.llm.queries import language_model_scores
from tests.exports import read_export
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.sessions import new_session


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(text), None]


def expected_score_from_counts(text: str | None, counts: Counter) -> tuple:
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    tokens = tokenize(text)
    base_score = sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-10),
    )


def test_model_learns_skip_gram_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    sequences = rng.integers(8, size=(20_000, 4)).astype(np.uint16) * 100
    sequences[:, 3] = sequences[:, 0] + 1
    model = MaxEnt.untrained(
        np.bincount(sequences.ravel(), minlength=NUM_SYMBOLS) + 0.5, 4096
    )
    model.learn(sequences.ravel(), np.arange(0, 80_001, 4), rng)

    completions = np.array(
        [[300, 100, 700, last] for last in range(NUM_SYMBOLS)], np.uint16
    )
    probabilities = (
        10
        ** model.log10_probabilities(
            completions.ravel(), np.arange(0, 4 * NUM_SYMBOLS + 1, 4)
        )[3::4]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[301] > 0.9


@pytest.mark.parametrize("rows_per_template", [3, 1000, 1 << 15])
def test_copied_and_unpickled_weights_are_cache_line_aligned(rows_per_template):
    model = MaxEnt.untrained(np.ones(NUM_SYMBOLS), rows_per_template)
    model.weights[:] = np.random.default_rng(0).random(model.weights.shape)
    for clone in model.copy(), pickle.loads(pickle.dumps(model)):
        assert clone.weights.ctypes.data % clone.weights.strides[0] == 0
        assert np.array_equal(clone.weights, model.weights) and not np.shares_memory(
            clone.weights, model.weights
        )


@pytest.mark.parametrize(
    ("count", "batches"), [(0, 1), (1, 1), (2048, 1), (2049, 2), (10_001, 5)]
)
def test_each_position_is_in_exactly_one_batch(count, batches):
    positions = np.arange(count)
    actual_batches = list(
        _interleaved_batches(positions, np.array([positions, -positions]))
    )
    assert [indices.tolist() for indices, _ in actual_batches] == [
        list(range(start, count, batches)) for start in range(batches)
    ]
    assert all(
        np.array_equal(rows, [indices, -indices]) for indices, rows in actual_batches
    )


def test_precomputed_counts_and_deferred_updates_match_reference():
    symbols = np.random.default_rng(1).integers(
        1, NUM_SYMBOLS + BRANCHING_FACTOR, 40_000
    )
    offsets = np.array([0, 1, 3, 40_000])
    model = MaxEnt.untrained(np.bincount(symbols).astype(float), 1000, parents=[0])
    reference = model.copy()
    rng = np.random.default_rng(0)
    model.learn(symbols, offsets, np.random.default_rng(0))

    for _, *level in reference._levels(symbols, offsets, None):
        for batch in _interleaved_batches(*level):
            priors, rows, choices = reference._choices(*batch)
            cumulative_odds = (
                np.tri(BRANCHING_FACTOR, dtype=np.float32)
                @ reference._odds(priors, rows).T
            )
            sampled = (
                cumulative_odds
                < rng.random(len(choices), np.float32) * cumulative_odds[-1]
            ).sum(axis=0)
            np.add.at(reference.visits, rows, 1)
            step_sizes = 1 / np.sqrt(reference.visits[rows] + 100, dtype=np.float32)
            np.add.at(reference.weights, (rows, choices), step_sizes)
            np.add.at(reference.weights, (rows, sampled), -step_sizes)
    assert np.array_equal(model.weights, reference.weights) and np.array_equal(
        model.visits, reference.visits
    )


def test_weight_row_indices_are_not_materialized_for_all_symbols_at_once():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(np.ones(NUM_SYMBOLS), 1024)
    symbols = rng.integers(NUM_SYMBOLS, size=200_000)
    offsets = np.array([0, 200_000])

    def measure_peak_bytes_per_symbol(method, *args) -> float:
        tracemalloc.start()
        try:
            method(symbols, offsets, *args)
            return tracemalloc.get_traced_memory()[1] / len(symbols)
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes_per_symbol(model.learn, rng) < 145
    assert measure_peak_bytes_per_symbol(model.log10_probabilities) < 110


@pytest.mark.parametrize("lexicon_size", [0, 20, 100_000])
def test_counts_are_exact_for_any_lexicon_size(spark, lexicon_size):
    train_texts = [*EDGE_CASE_TEXTS, *[random_text(seed, 200) for seed in (1, 1, 2, 3)]]
    texts = [*train_texts, random_text(4, 100_000), "never SEEN before"]
    docs = make_documents(spark, [(None, text) for text in train_texts])
    model = train_language_model(
        docs, rounds=1, rows_per_template=1024, lexicon_size=lexicon_size
    )
    assert len(model.lexicon.ids) <= lexicon_size
    assert model.lexicon.masses.sum() == model.n_tokens + 0.5 * (model.n_distinct + 512)

    counts = Counter(token for text in train_texts for token in tokenize(text))
    scores = (
        score_texts(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:4] for row in scores] == [
        expected_score_from_counts(text, counts) for text in texts
    ]
    assert all(-np.inf < row.score < 0 for row in scores)


def test_distinguishes_rare_words_with_same_suffix(spark):
    common_text = " ".join(f"common{i}" for i in range(600))
    train_texts = [common_text] * 150 + [
        f"{i}asking {i}replying" for i in range(40)
    ] * 100
    model = train_language_model(make_documents(spark, enumerate(train_texts)))
    eval_texts = [
        "7asking 7replying",
        "7asking 8replying",
        "8asking 8replying",
        "8asking 7replying",
    ]
    scores = [
        row.score
        for row in score_texts(make_documents(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_distributed_training_is_independent_of_shuffle_partitions(spark, monkeypatch):
    df_class = type(spark.range(0))
    worker_counts = []
    results = []
    original_repartition = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, n, col: worker_counts.append(n) or original_repartition(df, n, col),
    )
    rows = [
        (i, f"{random_text(i % 5, 20)} {random_text(100 + i, 5)}") for i in range(220)
    ]
    for partitions in "1", "7":
        session = new_session(spark, {"spark.sql.shuffle.partitions": partitions})
        model = train_language_model(
            make_documents(session, rows[:200]), rounds=1, rows_per_template=1024
        )
        results.append(
            score_texts(make_documents(session, rows[200:]), model)
            .orderBy("doc_id")
            .collect()
        )
    assert worker_counts == [4, 4]
    assert results[0] == results[1]
    assert all(row.score - row.base_score > 0.5 * row.n_tokens for row in results[0])


def test_empty_tables(spark):
    model = train_language_model(
        make_documents(spark, []), rounds=1, rows_per_template=1024
    )
    assert score_texts(make_documents(spark, [(1, "two words")]), model).first()[
        1:
    ] == (
        3,
        0,
        pytest.approx(0),
        pytest.approx(-3 * log10(512)),
    )
    assert score_texts(make_documents(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_export(sample, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )

    rows = language_model_scores(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == expected_score_from_counts(texts[row.doc_id], counts)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.05 * sum(
        row.n_tokens for row in held_out_rows
    )
