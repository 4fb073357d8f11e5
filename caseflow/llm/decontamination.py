"""Detect benchmark contamination: documents containing exact or approximate matches of test items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from caseflow.llm.documents import make_text_udf, text_or_empty, with_struct_fields
from caseflow.llm.words import (
    ALPHANUMERIC,
    RaggedArray,
    hash_windows,
    hash_words,
    ragged_ranges,
    split_words,
)
from caseflow.plans.lineage import drop_materialized, materialize

_MATCHES_TYPE = "array<struct<item_id:long,distance:int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_line_words: int | None = 13,
    index_bytes: int = 2**24,
    text_col: str = "text",
) -> DataFrame:
    """Add ``matches`` (the ``item_id`` and edit ``distance`` of each test item found) and a ``contaminated`` flag.

    ``items`` has ``item_id`` and ``text`` columns. Texts are split into lowercase alphanumeric tokens, so whitespace
    and ASCII punctuation are ignored. An item of m words matches if some span of the document is within
    k = floor(error_rate * m) word insertions, deletions or substitutions. Cleaning steps can fragment quoted items,
    so matching any line of at least ``min_line_words`` words also counts as matching its item; None disables this.

    If an item is split into k + 1 segments, k edits leave at least one intact. Edit distance is therefore computed
    only around exact segment matches, with no false negatives. Every task gets an index of the items, so the corpus
    is not shuffled. A benchmark larger than ``index_bytes`` is searched in shards of about that size, one pass each.

    Documents and items with null text or no words never match. Items that share an id, including a null id, are
    reported once with their minimum distance. Duplicate rows get the same result. If ``items`` is empty, no document
    is flagged.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    items = materialize(
        items.select(
            col("item_id").cast("long"), text_or_empty("text").alias("text")
        ).distinct()
    )
    n_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) / index_bytes
        ),
    )

    result_df = docs.withColumn("matches", array().cast(_MATCHES_TYPE))
    materialized_dfs = []
    for shard in range(n_shards):
        if shard:
            result_df = materialize(result_df)
            materialized_dfs.append(result_df)
        shard_items = items.filter(
            pmod(xxhash64("item_id"), lit(n_shards)) == shard
        ).toArrow()
        index = SegmentIndex.of(shard_items, error_rate, min_line_words)
        shard_matches = make_text_udf(index.search, _MATCHES_TYPE)(
            text_or_empty(text_col)
        )
        result_df = with_struct_fields(
            result_df,
            struct(sort_array(concat("matches", shard_matches)).alias("matches")),
        )
        if len(materialized_dfs) > 1:
            drop_materialized(materialized_dfs.pop(0))
    drop_materialized(items)
    return result_df.withColumn("contaminated", size("matches") > 0)


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-parallel algorithm: the current column of the edit distance matrix is encoded as two bit vectors
    marking the rows with a vertical delta of +1 and -1.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


def _tokenize(texts: pa.Array) -> RaggedArray:
    return hash_words(split_words(pc.utf8_lower(texts), ALPHANUMERIC))


@dataclass(frozen=True)
class _SegmentTable:
    """Lookup table of equal-length segments, sorted by hash, with each segment's passage and offset within it."""

    hashes: np.ndarray
    passages: np.ndarray
    offsets: np.ndarray
    is_used: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, passages: np.ndarray, offsets: np.ndarray
    ) -> _SegmentTable:
        order = np.argsort(hashes)
        is_used = np.zeros(max(2**18, 16 << len(hashes).bit_length()), bool)
        is_used[hashes.view(np.int64) & (len(is_used) - 1)] = True
        return cls(hashes[order], passages[order], offsets[order], is_used)

    def hits(self, windows: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Return (row, passage, implied passage start in the row) for each window that matches a segment."""
        candidates = np.flatnonzero(
            self.is_used[windows.values.view(np.int64) & (len(self.is_used) - 1)]
        )
        lo, hi = (
            np.searchsorted(self.hashes, windows.values[candidates], side)
            for side in ("left", "right")
        )
        segment_indices = ragged_ranges(lo, hi - lo).values
        window_indices = np.repeat(candidates, hi - lo)
        rows = np.searchsorted(windows.offsets, window_indices, "right") - 1
        starts = window_indices - windows.offsets[rows] - self.offsets[segment_indices]
        return zip(
            rows.tolist(), self.passages[segment_indices].tolist(), starts.tolist()
        )


@dataclass(frozen=True)
class SegmentIndex:
    """Search index of passages (test items and their long lines), with their maximum edit distances and segments."""

    item_ids: list[int | None]
    passages: RaggedArray
    budgets: np.ndarray
    pieces_by_length: dict[int, _SegmentTable]

    @classmethod
    def of(
        cls, items: pa.Table, error_rate: float, min_line_words: int | None
    ) -> SegmentIndex:
        """Build the index by splitting each passage that allows k edits into k + 1 segments of near-equal length."""
        ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        if min_line_words is not None:
            lines = pc.split_pattern(texts, "\n")
            parents = pc.list_parent_indices(lines).to_numpy()
            lines = lines.flatten()
            n_words = _tokenize(lines).sizes()
            long_lines = np.flatnonzero(
                (n_words >= min_line_words)
                & (n_words < _tokenize(texts).sizes()[parents])
            )
            ids = pa.concat_arrays([ids, ids.take(parents[long_lines])])
            texts = pa.concat_arrays([texts, lines.take(long_lines)])

        passages = _tokenize(texts)
        sizes = passages.sizes()
        max_edits = np.floor(sizes * error_rate + 1e-9).astype(np.int64)
        n_segments = np.minimum(max_edits + 1, sizes)
        segment_numbers = ragged_ranges(np.zeros_like(sizes), n_segments)
        passage_ids = segment_numbers.owners()
        starts, ends = (
            (segment_numbers.values + i) * sizes[passage_ids] // n_segments[passage_ids]
            for i in (0, 1)
        )

        segment_tables = {}
        for length in np.unique(ends - starts).tolist():
            windows = hash_windows(passages, length)
            length_mask = ends - starts == length
            hashes = windows.values[
                windows.offsets[passage_ids[length_mask]] + starts[length_mask]
            ]
            segment_tables[length] = _SegmentTable.of(
                hashes, passage_ids[length_mask], starts[length_mask]
            )
        return cls(ids.to_pylist(), passages, max_edits, segment_tables)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the (item id, edit distance) matches for each text."""
        tokens = _tokenize(texts)
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for length, segment_table in self.pieces_by_length.items():
            for row, passage_id, start in segment_table.hits(
                hash_windows(tokens, length)
            ):
                candidates[row, passage_id].add(start)

        matches: list[dict] = [{} for _ in range(len(texts))]
        for (row, passage_id), starts in candidates.items():
            pattern, max_edits = self.passages.row(passage_id).tolist(), int(
                self.budgets[passage_id]
            )
            spans = _merge_search_ranges(
                sorted(starts), max_edits, len(pattern) + max_edits
            )
            distance = min(
                substring_edit_distance(pattern, tokens.row(row)[span].tolist())
                for span in spans
            )
            if distance <= max_edits:
                item_id = self.item_ids[passage_id]
                matches[row][item_id] = min(
                    distance, matches[row].get(item_id, distance)
                )
        return pa.array(
            [list(row_matches.items()) for row_matches in matches], _MATCHES_ARROW_TYPE
        )


def _merge_search_ranges(starts: list[int], before: int, after: int) -> Iterator[slice]:
    """Yield ranges around the sorted start positions, merging overlaps so that no word is scanned twice."""
    first = last = starts[0]
    for start in starts:
        if start - before > last + after:
            yield slice(max(0, first - before), last + after)
            first = start
        last = start
    yield slice(max(0, first - before), last + after)
