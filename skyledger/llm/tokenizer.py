"""Cached tokenization that runs a ``tokenizers`` tokenizer once per distinct piece instead of once per text.

A byte-level BPE tokenizer never merges a character with following whitespace, or a letter or digit with
following punctuation. Texts can be split at these boundaries into *pieces* whose concatenated tokens equal
those of the full text. Most pieces are repeated words, so they cache well.
"""

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import pack_bytes, unpack_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 340_000
_LONGEST_REMEMBERED = 48
# Per-batch decay applied to each cached piece's usage score.
_DECAY_FACTOR = 0.99
_SLOT_BITS = 21
# Half of a slot stores the piece and its length. The other half is an Arrow view, which inlines up to 12 bytes.
_SLOT_PIECE_BYTES, _SLOT_RESULT_BYTES = 15, 12
_PREFIX_BYTE_MASKS = np.tri(17, 16, -1, np.uint8) * 0xFF
_PIECES_AT_ONCE, _WORDS_AT_ONCE = 8192, 32
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE, _IS_ALPHANUMERIC, _IS_MARK = (
    _build_byte_mask(whitespace),
    _build_byte_mask(ascii_letters + digits),
    _build_byte_mask('!"#$%&)*,.:;?'),
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_MULTIBYTE_LETTERS = [
    int.from_bytes(chr(code).encode())
    for code in range(0xC0, 0x100)
    if chr(code).isalpha()
]
_LATIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xC3[^\x97\xB7])++")
_LATIN_WORD_ARROW_PATTERN = _LATIN_WORD_PATTERN.pattern.decode().replace("++", "+")
# Byte-level models map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def read_definition(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer's JSON definition, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors don't need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_piecewise_encoding(definition: str) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer that can encode pieces independently."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["content"].lstrip(" ").isalpha() or token["content"].isspace()
            for token in added_tokens
        )
        and len(_pre_tokenize(added_texts)[0]) == len(added_tokens)
    )


def encode_texts(texts: pa.Array, definition: str, id_type: np.dtype) -> pa.Array:
    """Encode each text as packed token ids of type ``id_type``, without adding special tokens."""
    return _get_encoder(definition, id_type)(texts)


def to_byte_level_word(piece: bytes) -> str | None:
    """Convert a piece to the byte-level alphabet, or return None if the pre-tokenizer might split it."""
    return (
        charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
        if _LATIN_WORD_PATTERN.fullmatch(piece)
        else None
    )


def one_by_one(function: Callable[[bytes], bytes]) -> Callable[[pa.Array], pa.Array]:
    """Wrap a scalar bytes function so that it applies element-wise to an Arrow binary array."""
    return lambda values: pa.array(
        list(map(function, values.to_numpy(zero_copy_only=False))), pa.binary()
    )


class PieceCache:
    """Applies a function to the UTF-8 pieces of texts and stores the results in a bounded cache.

    The function is called once per batch with all cache misses. Entries with the least recent usage are evicted first.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        self._function = function
        self._memory = pa.array([], pa.binary()), pa.array([], pa.binary()), np.zeros(0)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of all pieces and each text's byte offsets into them."""
        pieces, piece_offsets = _pre_tokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        data, offsets = unpack_bytes(
            self._of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data, offsets[piece_offsets]

    def _of_distinct(self, pieces: pa.Array) -> pa.Array:
        cached_pieces, results, usage = self._memory
        batch_indices = pc.index_in(cached_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(
            len(new_pieces)
        )

        new_results = self._function(new_pieces)
        cached_pieces = pa.concat_arrays([cached_pieces, new_pieces])
        results = pa.concat_arrays([results, new_results])
        usage = np.append(
            usage * _DECAY_FACTOR + (batch_indices >= 0),
            self._worth_remembering(new_pieces, new_results),
        )
        keep_mask = usage > 0
        if len(usage) > _REMEMBERED_PIECES:
            keep_mask[
                np.argpartition(usage, -_REMEMBERED_PIECES)[:-_REMEMBERED_PIECES]
            ] = False
        self._memory = (
            cached_pieces.filter(keep_mask),
            results.filter(keep_mask),
            usage[keep_mask],
        )
        return results.take(cache_indices).cast(pa.large_binary())

    def _worth_remembering(self, pieces: pa.Array, results: pa.Array) -> np.ndarray:
        return pc.binary_length(pieces).to_numpy() <= _LONGEST_REMEMBERED


class DirectMappedPieceCache(PieceCache):
    """A direct-mapped cache for mostly short results. Each hash table slot stores a short piece and its result.

    A collision overwrites the slot. Entries too large for a slot fall back to ``PieceCache``.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        super().__init__(function)
        self._table = np.zeros(1 << _SLOT_BITS, "V32")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_offsets = _pre_tokenize(texts)
        data, offsets = unpack_bytes(pieces)
        windows = np.ndarray(
            len(data), "V16", np.append(data, np.zeros(16, np.uint8)), strides=1
        )
        starts, stops = offsets[:-1], offsets[1:]
        views = np.empty(len(pieces), "V16")
        is_miss = np.empty(len(pieces), bool)
        for chunk_start in range(0, len(pieces), _PIECES_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _PIECES_AT_ONCE)
            keys, slots = _keys_and_slots(windows, starts[chunk], stops[chunk])
            entries = self._table.take(slots).view(np.uint64)
            is_miss[chunk] = (entries[0::4] != keys[:, 0]) | (
                entries[1::4] != keys[:, 1]
            )
            views[chunk] = entries.view("V16")[1::2]

        miss_indices = np.flatnonzero(is_miss)
        missed_pieces = pieces.take(miss_indices)
        dict_encoded = missed_pieces.dictionary_encode()
        results = self._of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        _, new_views, *data_buffers = results.cast(pa.binary_view()).buffers()
        views[miss_indices] = np.frombuffer(new_views, "V16", len(miss_indices))

        insert_indices = miss_indices[_fits_in_slot(missed_pieces, results)]
        keys, slots = _keys_and_slots(
            windows, starts[insert_indices], stops[insert_indices]
        )
        self._table[slots] = (
            np.column_stack([keys.view("V16"), views[insert_indices]])
            .view("V32")
            .ravel()
        )

        buffers = [
            None,
            pa.py_buffer(views.view(np.uint8)),
            *filter(None, data_buffers),
        ]
        data, offsets = unpack_bytes(
            pa.Array.from_buffers(pa.binary_view(), len(views), buffers)
        )
        return data, offsets[piece_offsets]

    def _worth_remembering(self, pieces: pa.Array, results: pa.Array) -> np.ndarray:
        return super()._worth_remembering(pieces, results) & ~_fits_in_slot(
            pieces, results
        )


def _fits_in_slot(pieces: pa.Array, results: pa.Array) -> np.ndarray:
    piece_bytes = pc.binary_length(pieces).to_numpy()
    result_bytes = pc.binary_length(results).to_numpy()
    return (piece_bytes <= _SLOT_PIECE_BYTES) & (result_bytes <= _SLOT_RESULT_BYTES)


def _keys_and_slots(
    windows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each piece's cache key and slot index.

    A key is two uint64 values packing the zero-padded bytes and the length (16 if too long for a slot).
    """
    lengths = np.minimum(stops - starts, 16)
    keys = windows[starts].view(np.uint8).reshape(-1, 16)
    keys &= _PREFIX_BYTE_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    keys = keys.view(np.uint64)
    hashes = keys[:, 0] * np.uint64(0xBF58476D1CE4E5B9) + keys[:, 1] * np.uint64(
        0x94D049BB133111EB
    )
    return keys, (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the flattened pieces and each text's offsets into them."""
    data, offsets = unpack_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    # All whitespace and punctuation bytes that can trigger a split are below 0x40.
    positions = np.flatnonzero(data < 0x40)
    current = data.take(positions)
    previous = data.take(positions - 1)
    after_non_space = previous > 0x20
    multibyte = np.flatnonzero(previous >= 0x80)
    suffixes = (
        data.take(positions[multibyte] - 2, mode="clip").astype(np.int32) << 8
        | previous[multibyte]
    )
    after_non_space[multibyte] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    after_alphanumeric = _IS_ALPHANUMERIC.take(previous)
    after_alphanumeric[multibyte] = np.isin(suffixes, _MULTIBYTE_LETTERS)
    is_boundary[positions] = (
        _IS_SPACE.take(current) & after_non_space
        | _IS_MARK.take(current) & after_alphanumeric
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return pack_bytes(data, starts), np.searchsorted(starts, offsets)


@lru_cache(1)
def _get_encoder(definition: str, id_type: np.dtype) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder, cached per Python worker so that later tasks reuse its piece cache."""
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab()
    separator = _BYTE_TO_UNICODE[ord(_SEPARATOR)]
    separator_never_merges = [token for token in vocabulary if separator in token] == [
        separator
    ]
    newline_is_standalone = not any(
        "\n" in token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    word_pattern = (
        ("^\n?" if newline_is_standalone else "^") + _LATIN_WORD_ARROW_PATTERN + "$"
    )

    @one_by_one
    def encode(text: bytes) -> bytes:
        return np.array(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids, id_type
        ).tobytes()

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode multiple words per model call by terminating each with a separator byte that never merges."""
        data, offsets = unpack_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR)
        )
        byte_level_text = charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]
        chunks = pairwise([*offsets[:-1:_WORDS_AT_ONCE].tolist(), len(byte_level_text)])
        ids = np.array(
            [
                token.id
                for start, stop in chunks
                for token in tokenize(byte_level_text[start:stop])
            ],
            id_type,
        )
        is_separator = ids == tokenizer.token_to_id(separator)
        return pack_bytes(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def encode_with_newlines(words: pa.Array) -> pa.Array:
        """Encode each word and its leading newline, if any, separately, since the two never merge."""
        newline_ids = pc.if_else(
            pc.starts_with(words, "\n"), encode(pa.array([b"\n"]))[0], b""
        )
        return pc.binary_join_element_wise(
            newline_ids, encode_words(pc.replace_substring(words, "\n", "")), b""
        )

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(pieces, word_pattern).to_numpy(
            zero_copy_only=False
        )
        word_ids = encode_with_newlines(pieces.filter(is_word))
        other_ids = encode(pieces.filter(~is_word))
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(indices)

    if not supports_piecewise_encoding(definition):
        return lambda texts: encode(texts.cast(pa.large_binary()))
    piece_cache = DirectMappedPieceCache(
        encode_pieces if separator_never_merges else encode
    )
    return lambda texts: pack_bytes(*piece_cache(texts))
