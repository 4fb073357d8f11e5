"""Executor-side code for the Jaccard join: MinHash sketches of word shingles and pairwise comparison within tiles.

A tile holds the members of one or two blocks of a bucket. Each member records its ``side`` of the tile and the
``earlier`` buckets it belongs to. A pair is assigned to the first bucket containing both, so it is compared only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caseflow.llm.words import (
    RaggedArray,
    distinct,
    from_arrow,
    hash_windows,
    hash_words,
    sizes_to_offsets,
    mix_bits,
    split_words,
    run_start_mask,
)

# Number of MinHash values per sketch, each truncated to 16 bits. Two sketches match at a given position with
# probability equal to the sets' Jaccard similarity.
SKETCH_TOKENS = 128

SUMMARY_TYPE = "struct<fingerprint:long,check:long,n_shingles:long,roots:array<long>,sketch:binary>"
CANDIDATE_SCHEMA = "leaf long, node long, block int, partner_block int"
LINK_SCHEMA = "node long, hub long, n_links long"

_PAIR_BATCH_SIZE = 2**12
_SHINGLE_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of hashed ``width``-word shingles and computes their MinHash values."""

    width: int
    n_roots: int
    seed: int

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle set. A text shorter than ``width`` words, even if empty, is a single shingle."""
        return distinct(
            hash_windows(hash_words(split_words(texts)), self.width, keep_short=True)
        )

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit fingerprint, size, path root tokens and sketch of each text's shingle set.

        Each token is a MinHash value: the set's minimum shingle under a random permutation shared by all sets.
        """
        shingles, offsets = self.sets(texts)
        starts = offsets[:-1]
        rng = np.random.default_rng(self.seed)

        def minhash(values: np.ndarray, n_tokens: int) -> np.ndarray:
            factors = (
                rng.integers(
                    np.iinfo(values.dtype).max, size=n_tokens, dtype=values.dtype
                )
                | 1
            )
            return np.column_stack(
                [np.minimum.reduceat(values * factor, starts) for factor in factors]
            )

        roots = minhash(shingles, self.n_roots).view(np.int64)
        sketches = mix_bits(
            minhash(shingles.astype(np.uint32), SKETCH_TOKENS).astype(np.uint64)
        ).astype(np.uint16)
        fields = {
            "fingerprint": np.add.reduceat(shingles, starts).view(np.int64),
            "check": np.add.reduceat(mix_bits(shingles), starts).view(np.int64),
            "n_shingles": np.diff(offsets),
            "roots": RaggedArray(
                roots.ravel(), np.arange(len(offsets)) * self.n_roots
            ).to_arrow(),
            "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def screen_tiles(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield each member's candidate text blocks: those with a sketch matching in ``min_agreement`` or more positions."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes, sides, text_blocks = (
            members.field(name).to_numpy() for name in ("node", "side", "text_block")
        )
        sketches = np.frombuffer(
            b"".join(members.field("sketch").to_pylist()), np.uint16
        ).reshape(-1, SKETCH_TOKENS)
        earlier_buckets = members.field("earlier")
        tile_sizes = batch["members"].value_lengths().to_numpy()

        candidates = [np.empty((2, 0), np.int64)]
        for tile in _slices(tile_sizes):
            left, right, is_candidate = _build_tile_pairs(sides[tile])
            is_candidate &= (
                _count_sketch_matches(sketches[tile][left], sketches[tile][right])
                >= min_agreement
            )
            if is_candidate.any():
                is_candidate &= (
                    intersection_sizes(from_arrow(earlier_buckets[tile]), left, right)
                    == 0
                )
                for this_side, other_side, is_partner in (
                    (left, right, is_candidate),
                    (right, left, is_candidate.T),
                ):
                    rows, blocks = _find_partner_blocks(
                        is_partner, text_blocks[tile][other_side]
                    )
                    candidates.append(np.stack([tile.start + this_side[rows], blocks]))
        member_idx, partner_blocks = np.hstack(candidates)
        leaves = np.repeat(batch["leaf"].to_numpy(), tile_sizes)
        columns = (
            leaves[member_idx],
            nodes[member_idx],
            text_blocks[member_idx],
            partner_blocks.astype(np.int32),
        )
        yield pa.record_batch(list(columns), ["leaf", "node", "block", "partner_block"])


def link_tiles(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked member's number of similar rows and ``hub``, the minimum node of its component in the tile.

    A tile of n near duplicates therefore produces n rows instead of one row per pair.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes, sides, copies = (
            members.field(name).to_numpy() for name in ("node", "side", "copies")
        )
        earlier_buckets = members.field("earlier")
        texts = members.field("text")
        component_ids = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for tile in _slices(batch["members"].value_lengths().to_numpy()):
            left, right, is_link = _build_tile_pairs(sides[tile])
            is_link &= (
                intersection_sizes(from_arrow(earlier_buckets[tile]), left, right) == 0
            )
            sets = shingler.sets(texts[tile])
            n_shared = intersection_sizes(sets, left, right)
            sizes = sets.sizes()
            is_link &= (
                n_shared / (sizes[left, None] + sizes[right] - n_shared) >= threshold
            )
            n_links[tile][left] += is_link @ copies[tile][right]
            n_links[tile][right] += copies[tile][left] @ is_link
            rows, columns = np.nonzero(is_link)
            component_ids[tile] = _min_connected_nodes(
                nodes[tile], left[rows], right[columns]
            )
        is_linked = n_links > 0
        yield pa.record_batch(
            {
                "node": nodes[is_linked],
                "hub": component_ids[is_linked],
                "n_links": n_links[is_linked],
            }
        )


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes of ``left`` and ``right`` sets as a matrix product. Not valid for self-pairs."""
    n_sets = len(sets.offsets) - 1
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0

    counts = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (n_sets, min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    offsets = sizes_to_offsets(sizes).tolist()
    return map(slice, offsets, offsets[1:])


def _build_tile_pairs(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right indices and a mask selecting each pair once. Sides are -1 and 1, or all 0."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    return left, right, (left[:, None] < right) | (sides[0] != 0)


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = np.empty((len(left), len(right)), np.uint8)
    right_transposed = np.ascontiguousarray(right.T)
    step = _PAIR_BATCH_SIZE // (len(right) + 1) + 1
    for start in range(0, len(left), step):
        is_equal = left[start : start + step, :, None] == right_transposed
        counts[start : start + step] = is_equal.view(np.uint8).sum(
            axis=1, dtype=np.uint8
        )
    return counts


def _find_partner_blocks(
    is_partner: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, partner block) pairs."""
    order = np.argsort(blocks)
    starts = np.flatnonzero(run_start_mask(blocks[order]))
    rows, runs = np.nonzero(
        np.logical_or.reduceat(is_partner[:, order], starts, axis=1)
    )
    return rows, blocks[order[starts[runs]]]


def _min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    component_ids = nodes.copy()
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, left, component_ids[right])
        np.minimum.at(component_ids, right, component_ids[left])
    return component_ids
