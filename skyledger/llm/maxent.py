"""A maximum-entropy model for next-symbol prediction, with feature hashing and a class-factored softmax.

Symbol ``s`` is member ``s % BRANCHING_FACTOR`` of class ``s // BRANCHING_FACTOR``. Its probability is
P(class) * P(member | class), so a prediction evaluates ``2 * BRANCHING_FACTOR`` outputs instead of
``BRANCHING_FACTOR ** 2``. Beyond the first ``NUM_SYMBOLS`` symbols, each class subdivides an earlier symbol, so the
vocabulary can be any size. Each context feature is hashed to a row of ``BRANCHING_FACTOR`` weights at every level
of the path to a symbol.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, starmap, zip_longest
from typing import Self

import numpy as np

from skyledger.llm.words import mix64

BRANCHING_FACTOR = 32
NUM_SYMBOLS = BRANCHING_FACTOR**2
# Context lags for each feature template: bigram, trigram, and two skip bigrams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Each template is applied to both the token ids and their top-level symbols (the first ``NUM_SYMBOLS``).
_NUM_FEATURES = 2 * len(CONTEXT_TEMPLATES)
_MAX_CONTEXT_LENGTH = max(map(max, CONTEXT_TEMPLATES))
_BATCH_TOKENS = 2048
_BATCHES_AHEAD = 16
_LEARNING_RATE, _WARM_UP = 1.0, 100.0
_FEATURE_INDICES = np.arange(_NUM_FEATURES, dtype=np.uint32)[:, None]
_SYMBOL_HASHES = mix64(np.arange(NUM_SYMBOLS, dtype=np.uint64) + 1)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with a hierarchical softmax.

    ``priors`` holds the context-independent logits: one row for each class's members, and a last for the classes.
    ``visits`` counts the updates to each row of ``weights`` and drives learning rate decay. ``parents`` holds the
    parent symbol of each class beyond the first ``NUM_SYMBOLS`` symbols. Parent symbols never occur in the input.
    """

    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray
    parents: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, rows_per_template: int, parents: Sequence[int] = ()
    ) -> Self:
        """Create a model with zero weights that predicts symbols in proportion to their masses."""
        node_masses = masses.reshape(-1, BRANCHING_FACTOR).copy()
        for branch in reversed(range(len(parents))):
            node_masses.flat[parents[branch]] += node_masses[
                BRANCHING_FACTOR + branch
            ].sum()
        prior_masses = np.maximum(
            np.vstack([node_masses, node_masses[:BRANCHING_FACTOR].sum(axis=1)]), 1e-20
        )
        priors = np.log(prior_masses / prior_masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        n_rows = rows_per_template * _NUM_FEATURES
        return cls(
            priors,
            np.zeros((n_rows, BRANCHING_FACTOR), np.float32),
            np.zeros(n_rows),
            np.array(parents, np.int32),
        )

    def copy(self) -> Self:
        # A plain copy of an unpickled array keeps its own dtype object, which makes ``add.at`` 30 times slower.
        return type(self)(
            self.priors,
            _aligned_copy(self.weights),
            self.visits.astype(np.float64),
            self.parents,
        )

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        vars(self).update(state, weights=_aligned_copy(state["weights"]))

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray, tokens: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's log10 probability given its preceding context. ``offsets`` delimits the sequences.

        ``tokens`` are 64-bit ids that let context features distinguish tokens with the same symbol.
        """
        log_probs = np.zeros(len(symbols))
        for positions, hashes, nodes in self._levels(symbols, offsets, tokens):
            probs = np.empty(len(nodes))
            for start in range(0, len(nodes), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                prior_rows, rows, targets = self._choices(
                    hashes[:, batch], nodes[batch]
                )
                exp_logits = self._odds(prior_rows, rows)
                probs[batch] = exp_logits.take(
                    np.arange(0, exp_logits.size, BRANCHING_FACTOR) + targets
                )
                probs[batch] /= np.einsum("ij->i", exp_logits)
            log_probs[positions] += np.log10(probs, out=probs)
        return log_probs

    def learn(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        rng: np.random.Generator,
        tokens: np.ndarray | None = None,
    ) -> None:
        """Run one pass of stochastic gradient ascent on the sequence likelihood, updating the model in place.

        The gradient is the one-hot target minus the predicted probabilities. Replacing the probabilities with a
        single sample gives an unbiased estimate and updates only two weights per row.
        """
        cumsum_matrix = np.tril(
            np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32)
        )
        for _, *level in self._levels(symbols, offsets, tokens):
            pending = []
            for prior_rows, rows, targets, steps in self._visited(
                starmap(self._choices, _interleaved_batches(*level))
            ):
                cumulative = cumsum_matrix @ self._odds(prior_rows, rows, pending).T
                below_threshold = (
                    cumulative < rng.random(len(targets), np.float32) * cumulative[-1]
                )
                samples = (
                    below_threshold.view(np.uint8)
                    .sum(axis=0, dtype=np.uint8)
                    .astype(np.intp)
                )
                rows *= BRANCHING_FACTOR
                pending = list(
                    zip(rows + targets, np.add(rows, samples, out=rows), steps)
                )
            for update in pending:
                self._update(*update)

    def _visited(
        self, batches: Iterator[tuple[np.ndarray, ...]]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Increment the visit counts and yield each batch with its step sizes.

        Counts don't depend on weights, so each feature is counted over several batches at once for cache locality.
        """
        while prefetched := list(islice(batches, _BATCHES_AHEAD)):
            counts = [np.empty(rows.shape, np.float32) for _, rows, _ in prefetched]
            for feature in range(len(counts[0])):
                for (_, rows, _), count in zip(prefetched, counts):
                    np.add.at(self.visits, rows[feature], 1.0)
                    count[feature] = (
                        self.visits.take(rows[feature], mode="wrap") + _WARM_UP
                    )
            for batch, count in zip(prefetched, counts):
                yield *batch, np.divide(
                    _LEARNING_RATE, np.sqrt(count, out=count), out=count
                )

    def _update(
        self, target_indices: np.ndarray, sampled_indices: np.ndarray, steps: np.ndarray
    ) -> None:
        flat_weights = self.weights.reshape(-1)
        np.add.at(flat_weights, target_indices, steps)
        np.subtract.at(flat_weights, sampled_indices, steps)

    def _odds(
        self, prior_rows: np.ndarray, rows: np.ndarray, pending: Sequence[tuple] = ()
    ) -> np.ndarray:
        """Apply any ``pending`` updates and return unnormalized probabilities.

        Features use disjoint rows, so each feature's update can be deferred until its weights are next read.
        """
        logits = self.priors.take(prior_rows, axis=0)
        weights = np.empty_like(logits)
        for feature_rows, update in zip_longest(rows, pending):
            if update:
                self._update(*update)
            # Indices are always in range; "clip" just avoids the copy of ``out`` that the default mode makes.
            logits += self.weights.take(feature_rows, axis=0, out=weights, mode="clip")
        return np.exp(logits.clip(-80, 80, out=logits), out=logits)

    def _levels(
        self, symbols: np.ndarray, offsets: np.ndarray, tokens: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]:
        """Yield the active token positions, their feature hashes and their target nodes for each tree level.

        A node is a symbol or a class, identified by its flat index in ``priors``.
        """
        token_hashes = _hash_contexts(
            mix64((symbols if tokens is None else tokens).astype(np.uint64) + 1),
            offsets,
        )
        symbols = symbols.astype(np.uint32)
        while len(positions := np.flatnonzero(symbols >= NUM_SYMBOLS)):
            nodes = symbols.take(positions)
            yield positions, token_hashes.take(positions, axis=1), nodes
            symbols[positions] = self.parents.take(
                nodes // BRANCHING_FACTOR - BRANCHING_FACTOR
            )

        hashes = np.vstack(
            [token_hashes, _hash_contexts(_SYMBOL_HASHES.take(symbols), offsets)]
        )
        yield slice(None), hashes, symbols // BRANCHING_FACTOR + (
            self.priors.size - BRANCHING_FACTOR
        )
        yield slice(None), hashes, symbols

    def _choices(
        self, hashes: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's row indices in ``priors`` and ``weights``, and its column index within those rows."""
        rows_per_feature = len(self.weights) // _NUM_FEATURES
        prior_rows = nodes // BRANCHING_FACTOR
        rows = hashes + prior_rows
        # NumPy vectorizes division by a constant, but not modulo.
        rows += (
            _FEATURE_INDICES[: len(rows)] - rows // rows_per_feature
        ) * rows_per_feature
        return (
            prior_rows,
            rows.astype(np.intp),
            (nodes - prior_rows * BRANCHING_FACTOR).astype(np.intp),
        )


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned to the row size, so each row spans two cache lines instead of three."""
    buffer = np.empty(weights.size + BRANCHING_FACTOR, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR
    aligned = buffer[start : start + weights.size].reshape(weights.shape)
    aligned[:] = weights
    return aligned


def _interleaved_batches(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Split arrays round-robin along their last axis, so each batch has few tokens from any single text."""
    count = arrays[0].shape[-1]
    n_batches = max(1, -(-count // _BATCH_TOKENS))
    size, remainder = divmod(count, n_batches)
    buffers = [
        np.empty((*array.shape[:-1], n_batches, size + 1), array.dtype)
        for array in arrays
    ]
    for array, buf in zip(arrays, buffers):
        buf[..., :size] = (
            array[..., : count - remainder]
            .reshape(*array.shape[:-1], size, n_batches)
            .swapaxes(-1, -2)
        )
        buf[..., :remainder, size] = array[..., count - remainder :]
    return (
        tuple(buf[..., i, : size + (i < remainder)] for buf in buffers)
        for i in range(n_batches)
    )


def _hash_contexts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the preceding 64-bit values for each template and position. Sequences are left-padded with 0."""
    lagged = {}
    for lag in range(1, _MAX_CONTEXT_LENGTH + 1):
        shifted = np.empty(len(values) + lag, np.uint64)
        np.multiply(values, 2 * lag + 1, out=shifted[lag:])
        shifted[offsets[:-1, None] + np.arange(lag)] = 0
        lagged[lag] = shifted[:-lag]
    hashes = np.empty((len(CONTEXT_TEMPLATES), len(values)), np.uint32)
    for row, (first_lag, *other_lags) in zip(hashes, CONTEXT_TEMPLATES):
        np.right_shift(
            sum((lagged[lag] for lag in other_lags), lagged[first_lag]), 32, out=row
        )
    return hashes
