"""Encode texts as token ids using a byte-level BPE tokenizer file."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from gazeloom.llm.words import WHITE_SPACE, counts_to_offsets
from gazeloom.session import register_module_by_value

register_module_by_value(__name__)

_MAX_CACHE_BYTES = 8 << 20
_CHUNKS_PER_BATCH = 2000


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _byte_mask(WHITE_SPACE)
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_mask(b".,;:!?")
# Possible final UTF-8 bytes of Unicode whitespace characters, the highest of which is U+3000.
_MAY_END_SPACE = _byte_mask(
    bytes(chr(n).encode()[-1] for n in range(0x3001) if chr(n).isspace())
)


class ChunkTokenizer:
    """Caching tokenizer wrapper that produces identical ids but encodes each distinct word once.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a
    letter with punctuation. Texts are split into chunks at those boundaries, and each chunk's token
    ids are stored in a bounded cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_raw_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.normalizer is None
        )
        if (
            not is_raw_byte_level
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "Packing needs a byte-level tokenizer that leaves texts unchanged."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Each character in a token represents one byte: U+0120 is a space, U+010A a line feed.
        vocab = [
            tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())
        ]
        self._widths = np.array([len(token) for token in vocab])
        self._stops = np.array([token.endswith((".", "!", "?")) for token in vocab])
        self._breaks = np.array([token.endswith("Ċ") for token in vocab])
        self._spaced = np.array([token.startswith("Ġ") for token in vocab])
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids without adding special tokens. Texts must be valid UTF-8."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets(list(map(len, texts)))
        chars = np.frombuffer(data, np.uint8)
        delimiter_idx = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION).take(chars))
        prev_chars = chars[delimiter_idx - 1]
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[delimiter_idx] = np.where(
            _IS_SPACE[chars[delimiter_idx]],
            ~_MAY_END_SPACE[prev_chars],
            _IS_LETTER[prev_chars],
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        ids = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(chunk_offsets) - 1, buffers)
        )
        text_ends = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets[1:-1])
        ]
        return np.split(ids.values.to_numpy(), text_ends)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        starts = range(n_cached, len(self._chunks), _CHUNKS_PER_BATCH)
        new_ids = [
            self._tokenize(self._chunks.slice(start, _CHUNKS_PER_BATCH))
            for start in starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        chunk_bytes = chunks.to_numpy(zero_copy_only=False)
        [encoding] = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, chunk_bytes))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.uint32)
        token_offsets = counts_to_offsets(self._widths[ids])
        chunk_offsets = counts_to_offsets(list(map(len, chunk_bytes)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, chunk_offsets), ids
        )

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return token positions after a line break, or after ``.!?`` followed by a space."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_sentence_end = self._stops.take(prev_ids, mode="clip") & self._spaced.take(
            next_ids, mode="clip"
        )
        return (
            np.flatnonzero(is_sentence_end | self._breaks.take(prev_ids, mode="clip"))
            + 1
        )
