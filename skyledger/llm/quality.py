"""Document quality classifier that learns passage weights from document-level labels.

Each text is treated as a bag of passages with character- and word-level features. An attention model
weights the passages to produce a document score. Scoring takes a single pass with no shuffle.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.attention import AttentionModel
from skyledger.llm.batches import map_texts, sizes_to_offsets, pack_bytes, unpack_bytes
from skyledger.llm.rows import pack_documents, unpack_documents
from skyledger.llm.words import TokenizedTexts
from skyledger.scratch import materialize

PASSAGE_WORDS = 64
MIN_QUALITY_SCORE = 0.7

# Explicit byte classes. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
_BYTE_CLASSES = (
    " \t\v\f\r",
    "\n",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars),
            _NUM_BYTE_CLASSES - 2 + (b > 127),
        )
        for b in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_DISTANCES = 10
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 2 * _DISTANCES + 1


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 8_000,
    sample_bytes: int = 32 << 20,
    seed: int = 0,
) -> AttentionModel:
    """Fit the classifier on the documents that appear in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses whole texts sampled by a hash of their id, capped at ``sample_docs`` documents and
    ``sample_bytes`` in total. Null labels and ids are ignored, and conflicting labels resolve to the
    minimum. If all labels agree, the model always predicts that label; with no labels, it accepts every text.
    """
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(sample_docs)
    )
    sample = materialize(
        docs.select(
            "doc_id",
            "text",
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
        )
        .join(F.broadcast(materialize(sampled_labels)), "doc_id")
        .where(F.col("bytes") <= sample_bytes)
        .groupBy("draw", "label")
        .agg(F.max(F.struct("bytes", "text")).alias("longest"))
        .select("draw", "label", "longest.*")
    )
    sizes = sample.select("draw", "bytes").toArrow().sort_by("draw")
    hashes_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= sample_bytes
    ]
    if not len(hashes_in_budget):
        return AttentionModel.constant(NUM_FEATURES, True)

    features = map_texts(docs.sparkSession, _extract_packed_features, "binary").alias(
        "features"
    )
    bags = (
        sample.where(F.col("draw") <= int(hashes_in_budget[-1]))
        .select("draw", "label", features)
        .toArrow()
        .sort_by("draw")
    )
    targets = bags["label"].to_numpy()
    if targets.min() == targets.max():
        return AttentionModel.constant(NUM_FEATURES, bool(targets[0]))
    data, offsets = unpack_bytes(bags["features"].combine_chunks())
    return AttentionModel.fit(
        data.view(np.float16).reshape(-1, NUM_FEATURES),
        offsets // (2 * NUM_FEATURES),
        targets,
        seed,
    )


def with_quality_score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its text.

    A null, empty or blank text is scored as a single passage with no words.
    """
    return docs.withColumn(
        "score", map_texts(docs.sparkSession, partial(_score_batch, model), "double")
    )


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, with their columns unchanged."""
    scored = with_quality_score(pack_documents(docs, text=F.col("text")), model)
    return unpack_documents(scored.where(F.col("score") >= min_score))


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are histograms
    of byte-class bigrams, word lengths, hashed words, and the distance to the previous occurrence of each
    word and word bigram in the same text.
    """
    words, (data, text_offsets) = TokenizedTexts.of(texts), unpack_bytes(texts)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    offsets = sizes_to_offsets(n_passages)
    text_idx = np.repeat(np.arange(len(texts)), n_passages)
    passage_idx = np.arange(offsets[-1]) - offsets[text_idx]
    first_word = (
        words.offsets[text_idx]
        + passage_idx * n_words[text_idx] // n_passages[text_idx]
    )

    byte_classes = _BYTE_TO_CLASS[data]
    prev_classes = np.concatenate([np.zeros(1, np.uint8), byte_classes])
    prev_classes[text_offsets] = 0
    prev_classes = prev_classes[:-1]
    word_starts = np.flatnonzero((prev_classes < 2) & (byte_classes >= 2))
    first_byte = text_offsets[text_idx]
    first_byte[passage_idx > 0] = word_starts[first_word[passage_idx > 0]]

    codes = words.codes.astype(np.int64)
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _WORD_LENGTHS) - 1
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    word_keys = np.repeat(np.arange(len(texts)), n_words) * len(words.distinct) + codes
    prev_codes = np.roll(codes, 1) + 1
    prev_codes[words.offsets[:-1][n_words > 0]] = 0
    columns = [
        _histograms(
            prev_classes * _NUM_BYTE_CLASSES + byte_classes,
            _NUM_BYTE_CLASSES**2,
            first_byte,
        ),
        _histograms(lengths[codes], _WORD_LENGTHS, first_word),
        _histograms(buckets[codes], _WORD_BUCKETS, first_word),
        _histograms(_repeat_distance_buckets(word_keys), _DISTANCES, first_word),
        _histograms(
            _repeat_distance_buckets(
                word_keys * (len(words.distinct) + 1) + prev_codes
            ),
            _DISTANCES,
            first_word,
        ),
        np.diff(first_word, append=len(codes))[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(columns, dtype=np.float32)), offsets


def _histograms(values: np.ndarray, bins: int, starts: np.ndarray) -> np.ndarray:
    """Return a normalized histogram for each segment of ``values``, given the segment ``starts``."""
    sizes = np.diff(starts, append=len(values))
    flat_bins = np.repeat(np.arange(len(starts)) * bins, sizes) + values
    return (
        np.bincount(flat_bins, minlength=len(starts) * bins).reshape(-1, bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _repeat_distance_buckets(keys: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each key's previous occurrence, or 0 if there is none."""
    order = np.argsort(keys, kind="stable")
    repeats = np.flatnonzero(np.diff(keys[order]) == 0)
    buckets = np.zeros(len(keys), np.int64)
    buckets[order[repeats + 1]] = np.minimum(
        np.frexp(order[repeats + 1] - order[repeats])[1], _DISTANCES - 1
    )
    return buckets


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return pack_bytes(features.astype(np.float16).ravel(), offsets * NUM_FEATURES)


def _score_batch(model: AttentionModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.apply(*extract_passage_features(texts)).probability)
