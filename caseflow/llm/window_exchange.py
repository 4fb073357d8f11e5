"""Executor-side substring deduplication: hash windows, serialize them for the shuffle, and find duplicates.

A corpus has about one window per word, so storing windows as Spark rows would take several times the size of the text.
They are shuffled in compressed blocks instead, at about nine bytes per window. In memory, each window is a column of
an int64 matrix with the rows ``HASH``, ``DOC``, ``VARIANT`` and ``START``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from caseflow.llm.words import (
    RaggedArray,
    hash_windows,
    hash_words,
    parts,
    mix_bits,
    split_words,
    run_start_mask,
)

HASH, DOC, VARIANT, START = range(4)

BLOCK_SCHEMA = "bucket long, windows binary"
REPEAT_SCHEMA = "doc long, variant long, starts array<int>"

# Approximate number of windows a task buffers at once, and the bytes of prose that yield that many.
_WINDOW_BATCH_SIZE = 2**20
_BUCKET_TEXT_BYTES = 6 * _WINDOW_BATCH_SIZE

# With at least 256 buckets, the bucket id encodes a full byte of every hash in a block.
_MIN_BITS = 8

# Sentinel that replaces the hash of a window known to duplicate an earlier one.
_REPEAT_MARKER = -1


@dataclass(frozen=True)
class WindowExchange:
    """Co-locates identical windows in ``hops`` shuffles, each of which determines ``bits`` bits of the bucket id.

    One hop is enough for about 50 GB of text. Beyond that, a task would have only a few windows per bucket, so a
    second hop keeps the blocks large. Before each hop, a task marks all but its earliest copy of a window as repeats.
    Repeats are partitioned by position instead of hash, so frequent windows do not cause skew.
    """

    width: int
    bits: int
    hops: int

    @classmethod
    def sized_for(
        cls, text_bytes: int, min_buckets: int, width: int, max_bits: int
    ) -> WindowExchange:
        """Create an exchange whose buckets each fit in a task's memory."""
        total_bits = max(
            _MIN_BITS,
            math.ceil(math.log2(max(min_buckets, text_bytes / _BUCKET_TEXT_BYTES))),
        )
        hops = math.ceil(total_bits / max_bits)
        return cls(width, math.ceil(total_bits / hops), hops)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert rows of ``doc``, ``variant`` and ``text`` into blocks for the first hop."""
        for windows in _iter_hashed_windows(batches, self.width):
            initial_bucket = int(
                mix_bits(windows[:, :1].view(np.uint64)).sum()
            ) % 2 ** (self.bits * self.hops)
            yield from self._blocks(
                _mark_repeats(windows), initial_bucket, hop=0
            ).to_batches()

    def forward(self, blocks: pa.Table, hop: int) -> pa.Table:
        """Repartition one bucket's blocks for a later hop."""
        return self._blocks(
            _mark_repeats(_decode_windows(blocks)), blocks["bucket"][0].as_py(), hop
        )

    def _blocks(self, windows: np.ndarray, bucket: int, hop: int) -> pa.Table:
        """Encode one block per target bucket: ``bucket`` with this hop's digit set to the hash's lowest digit."""
        mask, shift = 2**self.bits - 1, self.bits * hop
        is_repeat = windows[HASH] == _REPEAT_MARKER
        digits = (windows[HASH] & mask).astype(np.uint16)
        _, doc, variant, start = windows[:, is_repeat].view(np.uint64)
        digits[is_repeat] = (
            mix_bits(doc + variant) + (start >> np.uint64(6))
        ) & np.uint64(mask)
        remaining_bits = (windows[HASH].view(np.uint64) >> np.uint64(self.bits)).view(
            np.int64
        )
        windows[HASH] = np.where(is_repeat, _REPEAT_MARKER, remaining_bits)

        order = np.argsort(digits, kind="stable")
        offsets = np.flatnonzero(run_start_mask(digits[order]))
        buckets = (bucket & ~(mask << shift)) | (
            digits[order[offsets]].astype(np.int64) << shift
        )
        compressor = zstandard.ZstdCompressor(level=1)
        encoded = [
            _encode_windows(windows.take(indices, axis=1), compressor)
            for indices in np.split(order, offsets[1:])
        ]
        return pa.table({"bucket": buckets, "windows": pa.array(encoded, pa.binary())})


def repeats_in(blocks: pa.Table) -> pa.Table:
    """Return the start positions of repeated windows per document, given one bucket's blocks after the last hop."""
    _, duplicates = _split_duplicate_windows(_decode_windows(blocks))
    _, doc, variant, start = duplicates[:, duplicates[HASH] == _REPEAT_MARKER]
    doc_offsets = np.flatnonzero(run_start_mask(doc, variant))
    starts = RaggedArray(start.astype(np.int32), np.append(doc_offsets, len(start)))
    return pa.table(
        {
            "doc": doc[doc_offsets],
            "variant": variant[doc_offsets],
            "starts": starts.to_arrow(),
        }
    )


def _iter_hashed_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        for chunk_slice in parts(batch["text"]):
            chunk = batch[chunk_slice]
            hashes = hash_windows(hash_words(split_words(chunk["text"])), width)
            row_indices = hashes.owners()
            starts = np.arange(len(row_indices)) - hashes.offsets[row_indices]
            keys = [chunk[name].to_numpy()[row_indices] for name in ("doc", "variant")]
            buffer.append(np.stack([hashes.values.view(np.int64), *keys, starts]))
            if sum(windows.shape[1] for windows in buffer) >= _WINDOW_BATCH_SIZE:
                window_batch, buffer = np.hstack(buffer), []
                yield window_batch
    if any(windows.size for windows in buffer):
        yield np.hstack(buffer)


def _split_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of windows with a unique hash, and the rest in corpus order with later copies marked as repeats."""
    is_duplicate = pd.Series(windows[HASH]).duplicated(keep=False).to_numpy() | (
        windows[HASH] == _REPEAT_MARKER
    )
    dups = windows.compress(is_duplicate, axis=1)
    dups = dups.take(np.lexsort(dups[[START, VARIANT, DOC]]), axis=1)
    dups = dups.compress(
        run_start_mask(dups[DOC], dups[VARIANT], dups[START], dups[HASH]), axis=1
    )
    position_ranks = np.cumsum(run_start_mask(dups[DOC], dups[VARIANT], dups[START]))
    min_ranks = (
        pd.Series(position_ranks)
        .groupby(dups[HASH], sort=False)
        .transform("min")
        .to_numpy()
    )
    dups[HASH, position_ranks > min_ranks] = _REPEAT_MARKER
    return ~is_duplicate, dups


def _mark_repeats(windows: np.ndarray) -> np.ndarray:
    is_unique, duplicates = _split_duplicate_windows(windows)
    return np.hstack([windows.compress(is_unique, axis=1), duplicates])


def _encode_windows(windows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """XOR-delta encode and compress windows. Adjacent positions differ in few bits, so most byte planes are zero."""
    deltas = windows.copy(order="C")
    deltas[:, 1:] ^= windows[:, :-1]
    return compressor.compress(
        deltas.view(np.uint8).reshape(4, -1, 8).swapaxes(1, 2).tobytes()
    )


def _decode_windows(blocks: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for block in blocks["windows"].to_pylist():
        planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            4, 8, -1
        )
        deltas = (
            np.ascontiguousarray(planes.swapaxes(1, 2)).reshape(4, -1).view(np.int64)
        )
        decoded.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.hstack(decoded)
