"""Vectorized tokenization and hashing of text batches on Arrow buffers, avoiding a per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Batches are processed in chunks of about this size, to bound task memory and make good use of the CPU cache.
CHUNK_BYTES = 2**19

# Byte classes for ``split_words``. A word is a run of bytes of one class, and class 0 separates words.
_WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_SPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHANUMERIC_OR_SYMBOL = bytes(
    is_non_space + is_alnum for is_non_space, is_alnum in zip(NON_SPACE, ALPHANUMERIC)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 32

# The base of the rolling hash is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class WordSpans(NamedTuple):
    """Byte spans of the words in the UTF-8 buffer ``data``; ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> RaggedArray:
    """Return one range per row: ``sizes[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(0, offsets[-1] * step, step)
        + np.repeat(starts - offsets[:-1] * step, sizes),
        offsets,
    )


def from_arrow(lists: pa.ListArray) -> RaggedArray:
    """Convert a numeric Arrow list array to a ``RaggedArray``. The input must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return RaggedArray(lists.flatten().to_numpy(), offsets - offsets[0])


def parts(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch at text boundaries into chunks of about ``CHUNK_BYTES``."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_words(texts: pa.Array, byte_classes: bytes = NON_SPACE) -> WordSpans:
    """Tokenize each text into word spans. Null texts are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data_buffer[text_offsets[0] : text_offsets[-1]].to_pybytes()
    text_offsets = text_offsets - text_offsets[0]

    classes = np.frombuffer(b"\0" + data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = classes[:-1] != classes[1:]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & (classes[1:] > 0))
    ends = np.flatnonzero(is_boundary & (classes[:-1] > 0))
    return WordSpans(
        np.frombuffer(data, np.uint8),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: WordSpans) -> RaggedArray:
    """Compute a 64-bit hash of every word in each text, reading eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts

    first_block = uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix_bits(first_block + lengths.astype(np.uint64) * np.uint64(_HASH_BASE))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_THRESHOLD, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix_bits(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[index] : words.ends[index]]
        )
    return RaggedArray(hashes, words.offsets)


def _powers(base: int, n: int) -> np.ndarray:
    return np.full(n, base, np.uint64).cumprod()


def hash_windows(
    tokens: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Compute the Rabin-Karp hash of every sliding window of ``width`` tokens in each row, in order.

    The rolling polynomial is evaluated for all windows at once, as a difference of two prefix sums. A row shorter
    than ``width`` yields no windows or, with ``keep_short``, a single window covering the whole row.
    """
    n_tokens = len(tokens.values)
    prefix = np.zeros(n_tokens + 1, np.uint64)
    np.cumsum(tokens.values * _powers(_HASH_BASE_INVERSE, n_tokens), out=prefix[1:])

    n_windows = np.maximum(tokens.sizes() - width + 1, int(keep_short))
    starts, offsets = ragged_ranges(tokens.offsets[:-1], n_windows)
    ends = (
        np.minimum(starts + width, np.repeat(tokens.offsets[1:], n_windows))
        if keep_short
        else starts + width
    )
    return RaggedArray(
        mix_bits(
            (prefix[ends] - prefix[starts]) * _powers(_HASH_BASE, n_tokens + 1)[ends]
        ),
        offsets,
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def distinct(lists: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each row."""
    values = lists.values.copy()
    for start, end in zip(lists.offsets.tolist(), lists.offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[lists.offsets[:-1][lists.sizes() > 0]] = True
    unique_indices = np.flatnonzero(is_run_start)
    return RaggedArray(
        values[unique_indices], np.searchsorted(unique_indices, lists.offsets)
    )
