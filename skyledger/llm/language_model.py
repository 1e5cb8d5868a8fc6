"""Train a word-level language model on a corpus and score texts with it.

A text is tokenized into words (A-Z lowercased) followed by an end-of-text token. A maximum-entropy model predicts
each token's symbol from the full ids of the preceding tokens. Every in-vocabulary token has its own symbol; all but
the most frequent are grouped under a suffix class based on their last two bytes. Out-of-vocabulary (OOV) tokens
share one extra symbol in that class and split its probability in proportion to their counts.

The token count table grows with the corpus, so only a bounded subset (the frequent tokens) is broadcast.
The remaining tokens are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.maxent import NUM_SYMBOLS, BRANCHING_FACTOR, MaxEnt
from skyledger.llm.words import TokenizedTexts, mix64
from skyledger.operators.joins import join_back
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import materialize

SMOOTHING = 0.5

# A token id is a 64-bit hash whose low bits encode the suffix bucket. Id 0 is the end-of-text token.
_SUFFIX_BUCKETS = 512
_MIN_WORKERS = 4
_TOKENS_PER_WORKER = 3_000_000
_ROWS_PER_BLOCK = 4096
_UPDATES_SCHEMA = "first_row long, visits binary, weights binary"
_SCORES_SCHEMA = "struct<n_tokens: long, n_known: long, log_counts: double, log_rest: double, others: array<long>>"


@dataclass(frozen=True)
class Vocabulary:
    """Sorted ids, counts and symbols of the frequent tokens, plus the smoothed count of each symbol.

    ``others`` maps each suffix bucket to its OOV symbol. See ``MaxEnt`` for ``parents``.
    """

    ids: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    others: np.ndarray
    parents: np.ndarray

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each token. OOV tokens have a count of 0."""
        symbols = self.others[ids % _SUFFIX_BUCKETS]
        counts = np.zeros(len(ids), np.int64)
        if len(self.ids):
            # Sort the ids first to improve CPU cache locality in the binary searches.
            order = np.argsort(ids)
            ids = ids[order]
            vocab_indices = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
            matches = np.flatnonzero(self.ids[vocab_indices] == ids)
            input_indices = order[matches]
            vocab_indices = vocab_indices[matches]
            symbols[input_indices], counts[input_indices] = (
                self.symbols[vocab_indices],
                self.counts[vocab_indices],
            )
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``rare_counts`` holds the ``token`` and ``count`` of every OOV training token."""

    lexicon: Vocabulary
    rare_counts: DataFrame
    predictor: MaxEnt
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame,
    rounds: int = 3,
    rows_per_template: int = 1 << 15,
    lexicon_size: int = 1 << 19,
) -> LanguageModel:
    """Count the tokens in the corpus, then train for one epoch.

    Documents are assigned to ``rounds`` rounds by a hash of id and text. In each round, workers start from the same
    weights and run gradient descent on their own partition, and the resulting weights are averaged.
    A round uses one worker per three million tokens, with a minimum of four, regardless of the session config.
    Duplicate rows are counted every time they occur. With an empty corpus, all tokens are unknown and equally likely.
    """
    spark = docs.sparkSession
    batches.add_package_to_worker_path(spark)
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token long, count long"
    )
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    lexicon, min_count, n_tokens, n_distinct = _build_vocabulary(
        token_counts, lexicon_size
    )

    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    hashed_docs = docs.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
    n_workers = max(_MIN_WORKERS, ceil(n_tokens / rounds / _TOKENS_PER_WORKER))
    predictor = MaxEnt.untrained(lexicon.masses, rows_per_template, lexicon.parents)
    for i in range(rounds):
        predictor = _train_round(
            hashed_docs.where(F.pmod("lot", rounds) == i),
            lexicon_bc,
            predictor,
            n_workers,
        )
    lexicon_bc.destroy()
    return LanguageModel(
        lexicon,
        token_counts.where(F.col("count") < min_count),
        predictor,
        n_tokens,
        n_distinct,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text under the model, and ``base_score`` under a smoothed unigram
    baseline. Both give unknown words a pseudocount of 0.5: the model has one unknown word per suffix bucket, the
    baseline one overall. A null or empty text has only the end-of-text token. Other columns are ignored.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast((model.lexicon, model.predictor))
    scores = batches.map_texts(
        spark, lambda texts: _score_batch(*model_bc.value, texts), _SCORES_SCHEMA
    ).alias("scores")
    row_id = F.monotonically_increasing_id().alias("row")
    scored_docs = materialize(
        docs.select("doc_id", scores).select("doc_id", row_id, "scores.*")
    )

    # The first pass scored every OOV token as unknown. Correct for those that were seen in training.
    correction = F.log10((F.col("count") + SMOOTHING) / SMOOTHING).cast(
        "decimal(20, 14)"
    )
    oov_tokens = scored_docs.select("row", F.explode("others").alias("token"))
    rare_token_stats = (
        # A token that is rare in training can still be a hot key in the texts being scored.
        join_back(
            oov_tokens,
            model.rare_counts,
            "token",
            hot=hot_key_condition(oov_tokens, ["token"]),
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"), F.sum(correction).cast("double").alias("gain")
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored_docs.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_rest")).alias("score"),
    )


def _build_vocabulary(
    token_counts: DataFrame, max_size: int
) -> tuple[Vocabulary, int, int, int]:
    """Return a vocabulary of at most ``max_size`` tokens, its count threshold, and total and distinct token counts.

    The threshold is a power of two chosen from a histogram, which avoids sorting the table.
    """
    histogram = (
        token_counts.groupBy(
            F.length(F.bin("count")) - 1, F.pmod("token", _SUFFIX_BUCKETS)
        )
        .agg(F.count("*"), F.sum("count"))
        .toArrow()
    )
    log2_counts, suffixes, n_distinct, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    min_count = 1 << next(
        power
        for power in range(64)
        if n_distinct[log2_counts >= power].sum() <= max_size
    )
    frequent_tokens = (
        token_counts.where(F.col("count") >= min_count).toArrow().sort_by("token")
    )
    ids = frequent_tokens["token"].to_numpy()
    counts = frequent_tokens["count"].to_numpy()

    suffix_masses = (
        np.bincount(suffixes, n_tokens + SMOOTHING * n_distinct, _SUFFIX_BUCKETS)
        + SMOOTHING
    )
    return (
        _assign_symbols(ids, counts, suffix_masses),
        min_count,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _assign_symbols(
    ids: np.ndarray, counts: np.ndarray, suffix_masses: np.ndarray
) -> Vocabulary:
    """Assign symbols using a heap-layout class tree per suffix bucket, with frequent tokens closer to the root."""
    head, tail = np.split(
        np.argsort(-counts, kind="stable"), [NUM_SYMBOLS - _SUFFIX_BUCKETS]
    )
    symbols = np.zeros(len(ids), np.int32)
    oov_symbols = np.arange(_SUFFIX_BUCKETS, dtype=np.int32)
    parents = []
    symbols[head] = _SUFFIX_BUCKETS + np.arange(len(head))
    suffixes = (ids[tail] % _SUFFIX_BUCKETS).astype(np.int16)
    for suffix in np.unique(suffixes):
        members = tail[suffixes == suffix]
        first_symbol = NUM_SYMBOLS + BRANCHING_FACTOR * len(parents)
        oov_symbols[suffix] = (
            first_symbol + ceil(len(members) / (BRANCHING_FACTOR - 1)) - 1
        )
        parents += [suffix, *range(first_symbol, oov_symbols[suffix])]
        symbols[members] = oov_symbols[suffix] + 1 + np.arange(len(members))

    masses = np.zeros(NUM_SYMBOLS + BRANCHING_FACTOR * len(parents))
    masses[symbols] = counts + SMOOTHING
    masses[oov_symbols] = suffix_masses - np.bincount(
        ids % _SUFFIX_BUCKETS, counts + SMOOTHING, _SUFFIX_BUCKETS
    )
    return Vocabulary(
        ids, counts, symbols, masses, oov_symbols, np.array(parents, np.int32)
    )


def _train_round(
    hashed_docs: DataFrame, lexicon: Broadcast, predictor: MaxEnt, n_workers: int
) -> MaxEnt:
    """Run one training round, averaging updates by row block so the driver collects only one copy of the weights."""
    predictor_bc = hashed_docs.sparkSession.sparkContext.broadcast(predictor)
    updates = (
        hashed_docs.repartitionById(n_workers, F.pmod(F.hash("lot"), n_workers))
        .sortWithinPartitions("lot")
        .mapInArrow(partial(_train_partition, lexicon, predictor_bc), _UPDATES_SCHEMA)
        .groupBy("first_row")
        .applyInArrow(_average_updates, _UPDATES_SCHEMA)
        .toArrow()
    )
    predictor_bc.destroy()
    predictor = predictor.copy()
    for first_row, visits, weights in _unpack_updates(updates.to_batches()):
        predictor.visits[first_row : first_row + len(visits)] += visits
        predictor.weights[first_row : first_row + len(visits)] += weights
    return predictor


def _train_partition(
    lexicon: Broadcast, shared: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    initial_model = shared.value
    local_model = shared.value.copy()
    rng = np.random.default_rng(0)
    for batch in rows:
        for ids, codes, offsets in map(
            _tokenize, batches.iter_text_slices(batch["text"])
        ):
            local_model.learn(
                lexicon.value.look_up(ids)[0].take(codes), offsets, rng, ids.take(codes)
            )
    visit_deltas = local_model.visits - initial_model.visits
    weight_deltas = local_model.weights - initial_model.weights
    for first_row in range(0, len(visit_deltas), _ROWS_PER_BLOCK):
        block = slice(first_row, first_row + _ROWS_PER_BLOCK)
        yield _pack_update(first_row, visit_deltas[block], weight_deltas[block])


def _average_updates(changes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the workers' updates, weighted by each worker's visit count for the row."""
    total_visits = weighted_sum = 0.0
    for first_row, visits, weights in _unpack_updates(changes):
        total_visits = total_visits + visits
        weighted_sum = weighted_sum + visits[:, None] * weights
    yield _pack_update(
        first_row, total_visits, weighted_sum / np.maximum(total_visits, 1)[:, None]
    )


def _pack_update(
    first_row: int, visits: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    weights = weights.astype(np.float16)
    return pa.record_batch(
        {
            "first_row": [first_row],
            "visits": [visits.tobytes()],
            "weights": [weights.tobytes()],
        }
    )


def _unpack_updates(
    changes: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in changes:
        for update in batch.to_pylist():
            weights = np.frombuffer(update["weights"], np.float16).reshape(
                -1, BRANCHING_FACTOR
            )
            yield update["first_row"], np.frombuffer(update["visits"]), weights


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token ids, each token's index into those ids, and the token offsets of each text."""
    words = TokenizedTexts.of(texts)
    data, bounds = batches.unpack_bytes(words.distinct)
    suffixes = data[bounds[1:] - 1] + (
        data[np.maximum(bounds[1:] - 2, bounds[:-1])].astype(np.uint64) << 8
    )
    ids = (
        words.hashes() // _SUFFIX_BUCKETS * _SUFFIX_BUCKETS
        + mix64(suffixes) % _SUFFIX_BUCKETS
    )
    codes = np.insert(words.codes, words.offsets[1:], len(ids))
    return (
        np.append(ids.view(np.int64), 0),
        codes,
        words.offsets + np.arange(len(texts) + 1),
    )


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        tokenized = map(_tokenize, batches.iter_text_slices(batch["text"]))
        counts = pa.concat_tables(
            pa.table({"token": ids, "seen": np.bincount(codes)})
            for ids, codes, _ in tokenized
        )
        totals = counts.group_by("token", use_threads=False).aggregate(
            [("seen", "sum")]
        )
        yield from totals.rename_columns({"seen_sum": "count"}).to_batches()


def _score_batch(lexicon: Vocabulary, predictor: MaxEnt, texts: pa.Array) -> pa.Array:
    """Score a batch, factoring each token's probability as smoothed count * (symbol probability / symbol mass)."""
    ids, codes, offsets = _tokenize(texts)
    symbols, counts = lexicon.look_up(ids)
    tokens = ids.take(codes)
    is_oov = (counts == 0).take(codes)
    starts = offsets[:-1]
    oov_offsets = batches.sizes_to_offsets(is_oov)[offsets]
    log_prob_per_count = predictor.log10_probabilities(
        symbols.take(codes), offsets, tokens
    )
    log_prob_per_count -= np.log10(lexicon.masses[symbols]).take(codes)
    return batches.pack_struct(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets - oov_offsets),
        log_counts=np.add.reduceat(np.log10(counts + SMOOTHING).take(codes), starts),
        log_rest=np.add.reduceat(log_prob_per_count, starts),
        others=batches.pack_lists(tokens[is_oov], oov_offsets),
    )
