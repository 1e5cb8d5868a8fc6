"""Test token counts and token files against the tokenizer library's full-text encoding."""

import heapq
import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from skyledger.llm import token_counts
from skyledger.llm.huffman import BLOCK_TOKENS, CanonicalCode, compute_code_lengths
from skyledger.llm.queries import token_counts as token_counts_query
from skyledger.llm.queries import token_file_digests
from skyledger.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from skyledger.llm.tokenizer import (
    PieceCache,
    DirectMappedPieceCache,
    load_tokenizer,
    one_by_one,
    read_definition,
    encode_texts,
)
from tests.compare import rows_of
from tests.exports import read_export
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'.!1é×à…漢🙂",
    "  ",
    "re",
    "ll",
    "s",
    "the",
    "<|endoftext|>",
    "<|",
    "aaa",
]


@pytest.fixture(scope="module")
def definition():
    return read_definition()


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_tokenizer(read_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(read_definition())


@pytest.fixture
def word_tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
    )
)
def test_prefix_counts_match_encoding_each_prefix(encode, counter, texts):
    expected = [
        [len(encode(text[: end + 1])) for end in range(len(text))] for text in texts
    ]
    assert counter.of_texts(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_retains_frequent_pieces(monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokenizer._REMEMBERED_PIECES", 4)
    misses = []
    cache = PieceCache(lambda pieces: misses.append(pieces.to_pylist()) or pieces)
    texts = [f"the a{i} b{i} c{i}" for i in (0, 1, 2, 3, 0)]
    assert [cache(pa.array([text]))[0].tobytes().decode() for text in texts] == texts
    assert [(len(pieces), b"the" in pieces) for pieces in misses] == [(4, True)] + [
        (3, False)
    ] * 4


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encode, definition, texts):
    packed = encode_texts(pa.array(texts), definition, np.dtype("<u2")).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == list(
        map(encode, texts)
    )


def test_encodes_added_token_with_leading_newline(definition):
    tokenizer = load_tokenizer(definition)
    text = "one\nChapter two\nVerse"
    tokenizer.add_tokens(["\nChapter"])
    (packed,) = encode_texts(
        pa.array([text]), tokenizer.to_str(), np.dtype("<u4")
    ).to_pylist()
    assert (
        np.frombuffer(packed, "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("slot_bits", [1, 20, 21])
def test_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch, slot_bits):
    def fake_encode(piece: bytes) -> bytes:
        return (zlib.crc32(piece).to_bytes(4) * 5)[: 4 + zlib.crc32(piece) % 12]

    monkeypatch.setattr("skyledger.llm.tokenizer._SLOT_BITS", slot_bits)
    cache = DirectMappedPieceCache(one_by_one(fake_encode))
    texts = [
        first * n + last for first in "a\0" for n in range(19) for last in "ab\0\x10é"
    ]
    for batch in texts, texts[::-1], texts[:3]:
        data, offsets = cache(pa.array(batch))
        assert [data[start:stop].tobytes() for start, stop in pairwise(offsets)] == [
            fake_encode(text.encode()) for text in batch
        ]


def test_short_pieces_do_not_evict_long_cache_entries(monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokenizer._REMEMBERED_PIECES", 2)
    misses = []
    pieces = [b" a", b" b", b" c", b" longer", b" longerthananyslotholds"]
    cache = DirectMappedPieceCache(
        one_by_one(lambda piece: misses.append(piece) or piece * 2)
    )
    for _ in range(3):
        assert cache(pa.array([b"".join(pieces * 2)]))[0].tobytes() == b"".join(
            piece * 2 for piece in pieces * 2
        )
    assert misses == pieces


def test_counts_and_truncates_using_stored_prefix_counts(spark, encode):
    texts = [*EDGE_CASE_TEXTS[:-1], "understanding it", "they're " + random_text(1, 9)]
    counts_df = token_counts.with_prefix_counts(
        make_documents(spark, [(None, text) for text in texts * 2])
    )
    expressions = [
        token_counts.total_tokens(),
        token_counts.prefix_token_count(9),
        token_counts.truncate_to_tokens(2),
    ]
    results = counts_df.select("text", *expressions).collect()
    assert len(results) == 2 * len(texts)
    for text, total, prefix_count, truncated in results:
        longest_prefix = text and max(
            (text[:n] for n in range(len(text) + 1) if len(encode(text[:n])) <= 2),
            key=len,
        )
        assert (total, prefix_count, truncated) == (
            len(encode(text)),
            len(encode(text and text[:9])),
            longest_prefix,
        )


def test_token_counts_query_handles_long_null_and_empty_input(spark, encode):
    texts = [None, "ab" * 100_000, random_text(1, 100_000), " a" * 1024, " a" * 1025]
    counts_df = token_counts_query(
        spark, {"documents": make_documents(spark, enumerate(texts))}
    )
    assert [row[:4] for row in rows_of(counts_df)] == [
        (i, len((text or "").encode()), len(encode(text)), len(encode(text)) > 1024)
        for i, text in enumerate(texts)
    ]
    assert token_counts_query(spark, {"documents": make_documents(spark, [])}).isEmpty()


def test_prefix_counts_require_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_prefix_counts(make_documents(spark, []), word_tokenizer)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7))
def test_code_lengths_are_optimal_within_length_limit(counts):
    feasible = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**n for n in lengths) <= 1
    )
    limited_lengths = compute_code_lengths(np.array(counts), longest=3)
    assert limited_lengths.max() <= 3 and (0.5**limited_lengths).sum() == 1
    assert limited_lengths @ counts == min(
        np.dot(lengths, counts) for lengths in feasible
    )

    heap, huffman_bits = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        huffman_bits += merged
    assert compute_code_lengths(np.array(counts)) @ counts == huffman_bits


@pytest.mark.parametrize(
    "n_symbols, n_ids", [(1, 1), (1, 700), (2, BLOCK_TOKENS), (40, 5_000)]
)
def test_blocks_decode_independently(n_symbols, n_ids):
    symbols = np.arange(n_symbols) * 3_000
    code = CanonicalCode(symbols, compute_code_lengths(2 ** np.arange(n_symbols)))
    ids = np.random.default_rng(0).choice(symbols, n_ids)
    bits, checkpoints = code.encode(ids)
    for block in range(len(checkpoints)):
        expected = ids[block * BLOCK_TOKENS :][:BLOCK_TOKENS]
        assert np.array_equal(
            code.decode(bits, checkpoints[[block]])[: len(expected)], expected
        )


def test_decodes_batch_of_variable_length_runs():
    symbols = np.arange(40) * 3_000
    rng = np.random.default_rng(0)
    code = CanonicalCode(symbols, compute_code_lengths(2 ** np.arange(40)))
    runs = [rng.choice(symbols, n_ids) for n_ids in (1, BLOCK_TOKENS, 700, 3)]
    decoded = code.decode_each(*zip(*map(code.encode, runs)))
    assert [
        ids[: len(run)].tolist() for ids, run in zip(decoded, runs, strict=True)
    ] == [run.tolist() for run in runs]


def test_token_files_round_trip_all_rows_in_order(spark, encode, tmp_path):
    rows = [
        (-5, random_text(1, 120_000)),
        *enumerate([*EDGE_CASE_TEXTS, *FRAGMENTS, "".join(FRAGMENTS)]),
        *[(70, "again")] * 40,
    ]
    rows.append((None, "no id"))
    path = str(tmp_path / "tokens")
    write_token_files(make_documents(spark, reversed(rows)), path)

    ids = [[*encode(text), 2] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    stored = read_token_files(spark, path).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored
    ] == [
        (doc_id, start, tokens) for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    stream = np.concatenate(ids)
    runs = (
        read_token_range(spark, path, 1_000, len(stream) - 9).orderBy("start").collect()
    )
    assert np.array_equal(
        np.frombuffer(b"".join(run.ids for run in runs), "<u4"), stream[1_000:-9]
    )
    assert sum(file.stat().st_size for file in Path(path).rglob("*.parquet")) < len(
        stream
    )
    assert (
        spark.read.parquet(f"{path}/frames")
        .where("array_contains(doc_ids, 70)")
        .count()
        > 1
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(make_documents(spark, []), path)


def test_builds_codebook_without_rescanning_token_ids(
    spark, encode, monkeypatch, tmp_path
):
    df_class, inputs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: inputs.append(df.columns) or map_in_arrow(df, *args),
    )
    texts = [*EDGE_CASE_TEXTS, *[random_text(seed, 300) for seed in (1, 1, 2, 3)]]
    write_token_files(
        make_documents(spark, [(None, text) for text in texts]),
        str(tmp_path / "tokens"),
    )
    assert sum("ids" in columns for columns in inputs) == 1

    ids, counts = zip(
        *sorted(
            Counter(token for text in texts for token in [*encode(text), 2]).items()
        )
    )
    codebook = (
        spark.read.parquet(str(tmp_path / "tokens" / "codebook"))
        .orderBy("token_id")
        .collect()
    )
    assert codebook == list(zip(ids, compute_code_lengths(np.array(counts))))


def test_token_files_support_word_tokenizer_and_empty_input(
    spark, word_tokenizer, tmp_path
):
    write_token_files(
        make_documents(spark, [(1, "Hello,  World")]),
        str(tmp_path / "one"),
        word_tokenizer,
        end_id=70_000,
    )
    expected = (
        load_tokenizer(read_definition(word_tokenizer))
        .encode("Hello,  World", add_special_tokens=False)
        .ids
    )
    (stored,) = read_token_files(spark, str(tmp_path / "one")).collect()
    assert np.frombuffer(stored.ids, "<u4").tolist() == [*expected, 70_000]
    write_token_files(make_documents(spark, []), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_token_file_digests_match_reference_on_sample(spark, encode, sample):
    ids = {
        doc["doc_id"]: np.array([*encode(doc["text"]), 2], "<u4")
        for doc in read_export(sample, "documents")
    }
    ids = dict(sorted(ids.items()))
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
    assert rows_of(token_file_digests(spark, sample)) == expected
