"""Byte-level BPE tokenization, with token ids cached per distinct word.

These tokenizers never merge a visible character with a following space, or a letter with a following
full stop or comma. Texts can therefore be split at those boundaries, and concatenating the ids of the
pieces gives exactly the ids of the full text.
"""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topupwatch.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    slices,
)

MAX_CACHE_BYTES = 16 * 2**20

_BYTES_PER_CALL = 2**10

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = np.array([0xC2, 0x80, 0x81, 0x9A], np.uint8)
_ASCII_LETTERS = np.frombuffer(string.ascii_letters.encode(), np.uint8)


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer in the JSON ``definition`` cannot encode words independently."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_by_word = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    adds_non_special_tokens = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if (
        not splits_by_word
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or adds_non_special_tokens
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text unchanged are supported."
        )


class WordwiseEncoder:
    """Encoder that adds no special tokens and treats any in the input as ordinary text.

    Encoded words are cached, and the cache is cleared when they exceed ``memory_bytes``.
    """

    def __init__(self, definition: str, memory_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token is represented with one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text's ids."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        counts = self._id_counts[cache_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._id_counts)[cache_indices], counts)
        ]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._id_counts = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > self._memory_bytes:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, id_offsets = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids, self._id_counts = np.append(self._ids, ids), np.append(
            self._id_counts, np.diff(id_offsets)
        )
        return cache_indices

    @staticmethod
    def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        prev_bytes = data[spaces - 1]
        after_visible = (prev_bytes > ord(" ")) & (
            (prev_bytes < 0x80)
            | ~np.isin(data[spaces - 2], _UNICODE_SPACE_MARKER_BYTES)
        )
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        after_letter = np.isin(data[punctuation - 1], _ASCII_LETTERS)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[spaces[after_visible]] = is_boundary[
            punctuation[after_letter]
        ] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, words = pc.binary_length(words).to_numpy(), words.cast(pa.large_string())
        batches = ([words[part].to_pylist()] for part in slices(sizes, _BYTES_PER_CALL))
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), counts_to_offsets(sizes)
        )
