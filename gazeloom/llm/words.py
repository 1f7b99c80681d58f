"""Tokenize a batch of texts into words stored as offsets into a single buffer."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from gazeloom.session import register_module_by_value

register_module_by_value(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PHRASES_PER_BATCH = 1 << 16


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower: bool = False
) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, padding with zeros past the end of the array."""
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes[:-offset] += word_hashes[offset:]
    return hashes


class Words:
    """Tokenized texts, with words indexed across the batch and space-terminated in ``data``."""

    def __init__(
        self, texts: pa.Array, table: bytes = build_translation_table()
    ) -> None:
        terminated = [text + b" " for text in texts.to_pylist()]
        chars = np.frombuffer(b"".join(terminated).translate(table), np.uint8)
        is_word_char = chars != _SPACE
        is_word_end = ~is_word_char & np.roll(is_word_char, 1)
        chars = chars[is_word_char | is_word_end]
        self.data = chars.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(chars == _SPACE) + 1])
        self.bounds = np.searchsorted(
            np.flatnonzero(is_word_end), counts_to_offsets(list(map(len, terminated)))
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def phrases(
        self, word_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the space-separated phrase of ``length`` words starting at each word index."""
        starts = self.starts[word_indices]
        ends = self.starts[word_indices + length] - 1
        for offset in range(0, len(starts), _PHRASES_PER_BATCH):
            batch = slice(offset, offset + _PHRASES_PER_BATCH)
            spans = map(slice, starts[batch].tolist(), ends[batch].tolist())
            yield from map(self.data.__getitem__, spans)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, hashing each distinct word only once."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]
