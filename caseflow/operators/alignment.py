"""Compute the minimum number of deletions and insertions needed to align each case with a reference model.

The reference model (the care standard) is an automaton whose state is the last matched activity. Costs are
tracked as a ``balance``, the cost relative to deleting every event. Matching an event saves one deletion and
adds the insertions needed to reach its activity. Each event therefore updates one entry in a vector of minimum
balances, and this update is vectorized over a batch of traces.

Long cases are split into chunks instead of being scanned sequentially. Each chunk yields a balance matrix indexed
by its first and last matched activity. The matrices are merged by min-plus multiplication in a tree aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.operators.conformance import MOVE
from caseflow.operators.traces import (
    count_merge_levels,
    is_whole_trace,
    parent_chunk_index,
    chunk_traces,
)
from caseflow.plans.joins import collect_at_most
from caseflow.plans.lineage import materialize, repartition_if_few_files

# The reference transitions are sent to every task, so their count is capped. Activities have no separate limit.
MAX_REFERENCE_TRANSITIONS = 2**21

# The start and end state of every case. Activities missing from the reference model also map to this state.
BOUNDARY_STATE = 0

_NAME_BATCH_SIZE = 512
_MAX_CACHED_DISTANCES = 2**24

_CASE_SCHEMA = "case_id string, n_events bigint"
_SUMMARY_SCHEMA = (
    f"{_CASE_SCHEMA}, piece_no bigint, firsts binary, lasts binary, balances binary"
)


class _SegmentSummary(NamedTuple):
    """Minimum balances of a trace segment, indexed by first and last matched state. Both state arrays are sorted.

    A segment at the start of a case has ``BOUNDARY_STATE`` as its only first state.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    balances: np.ndarray

    def packed(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    @classmethod
    def unpack(cls, firsts: bytes, lasts: bytes, balances: bytes) -> _SegmentSummary:
        states = [np.frombuffer(buffer, np.int64) for buffer in (firsts, lasts)]
        return cls(*states, np.frombuffer(balances).reshape(*map(len, states)))


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.empty((len(left), right.shape[1]))
    for index, row in enumerate(left):
        is_reachable = np.isfinite(row)
        product[index] = (row[is_reachable, None] + right[is_reachable]).min(
            axis=0, initial=np.inf
        )
    return product


class _Automaton:
    """The reference model as adjacency lists. Distances are computed lazily by breadth-first search and cached."""

    def __init__(self, transitions: list[tuple[str | None, str | None]]):
        names = sorted(
            {
                name
                for transition in transitions
                for name in transition
                if name is not None
            }
        )
        state_by_name = {name: state for state, name in enumerate([None, *names])}
        self._names = pa.array(names, pa.string())
        self._onward: list[list[int]] = [[] for _ in state_by_name]
        self._searched: dict[int, np.ndarray] = {}
        for from_name, to_name in transitions:
            self._onward[state_by_name[from_name]].append(state_by_name[to_name])

    def states(self, names: pa.Array) -> np.ndarray:
        return (
            pc.index_in(names, self._names).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )

    def insertions(self, sources: np.ndarray, targets: Iterable[int]) -> np.ndarray:
        """Return the minimum number of insertions between each source and target, or infinity if unreachable."""
        targets = np.asarray(targets, np.int64)
        distances = [
            self._insertions_after(source)[targets] for source in sources.tolist()
        ]
        return np.array(distances, np.float32).reshape(len(sources), len(targets))

    def _insertions_after(self, source: int) -> np.ndarray:
        if source not in self._searched:
            if len(self._searched) * len(self._onward) > _MAX_CACHED_DISTANCES:
                self._searched.clear()
            distance = dict.fromkeys(self._onward[source], 0)
            queue = list(distance)
            for state in queue:
                for successor in self._onward[state] if state != BOUNDARY_STATE else ():
                    if successor not in distance:
                        distance[successor] = distance[state] + 1
                        queue.append(successor)
            self._searched[source] = np.full(len(self._onward), np.inf, np.float32)
            self._searched[source][queue] = list(distance.values())
        return self._searched[source]

    def walk(self, traces: pa.ListArray) -> np.ndarray:
        """Return the final balance of each complete trace. Batches with too many distinct states are split in half."""
        unique_states, state_indices = np.unique(
            np.append(self.states(traces.flatten()), BOUNDARY_STATE),
            return_inverse=True,
        )
        if len(unique_states) > _NAME_BATCH_SIZE and (midpoint := len(traces) // 2):
            return np.append(self.walk(traces[:midpoint]), self.walk(traces[midpoint:]))
        insertions = self.insertions(unique_states, unique_states)
        match_costs = np.ascontiguousarray(insertions.T) - 1
        match_costs[BOUNDARY_STATE] = np.inf
        lengths = traces.value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        balances = np.full((len(traces), len(unique_states)), np.inf, np.float32)
        balances[:, BOUNDARY_STATE] = 0
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > step)
            targets = state_indices[offsets[active] + step]
            balances[active, targets] = np.minimum(
                balances[active, targets],
                (balances[active] + match_costs[targets]).min(axis=1),
            )
        return (balances + insertions[:, BOUNDARY_STATE]).min(axis=1)

    def summarize(self, chunk: pa.Array, opens_case: bool) -> _SegmentSummary:
        states = self.states(chunk)
        states = states[states != BOUNDARY_STATE]
        first_states = np.array([BOUNDARY_STATE]) if opens_case else np.unique(states)
        last_states = np.union1d(first_states, states)
        match_costs = self.insertions(last_states, last_states).T - 1
        balances = np.full((len(last_states), len(first_states)), np.inf, np.float32)
        if opens_case:
            balances[BOUNDARY_STATE] = 0
        for index in np.searchsorted(last_states, states).tolist():
            balances[index] = np.minimum(
                balances[index], (balances + match_costs[index, :, None]).min(axis=0)
            )
            if not opens_case:
                balances[index, index] = min(balances[index, index], -1)
        return _SegmentSummary(first_states, last_states, balances.T.astype(np.float64))

    def followed_by(
        self, left: _SegmentSummary, right: _SegmentSummary
    ) -> _SegmentSummary:
        """Merge adjacent segments, taking the minimum over matching events in the left only, both, or the right only."""
        entry_balances = _min_plus_product(
            left.balances, self.insertions(left.lasts, right.firsts)
        )
        candidates = [
            left,
            _SegmentSummary(
                left.firsts,
                right.lasts,
                _min_plus_product(entry_balances, right.balances),
            ),
        ]
        if BOUNDARY_STATE not in left.firsts:
            candidates.append(right)
        first_states = np.union1d(left.firsts, candidates[-1].firsts)
        last_states = np.union1d(left.lasts, right.lasts)
        balances = np.full((len(first_states), len(last_states)), np.inf)
        for candidate in candidates:
            indices = np.ix_(
                np.searchsorted(first_states, candidate.firsts),
                np.searchsorted(last_states, candidate.lasts),
            )
            balances[indices] = np.minimum(balances[indices], candidate.balances)
        return _SegmentSummary(first_states, last_states, balances)

    def final_balance(self, case_summary: _SegmentSummary) -> float:
        return (
            case_summary.balances
            + self.insertions(case_summary.lasts, [BOUNDARY_STATE]).T
        ).min(initial=np.inf)


def _align_whole_traces(traces: DataFrame, automaton: _Automaton) -> DataFrame:
    """Compute the final ``balance`` of each trace that fits in a single chunk."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            balances = pa.array(automaton.walk(batch["names"]), pa.float64())
            yield batch.drop_columns("names").append_column("balance", balances)

    return traces.select("case_id", "n_events", "names").mapInArrow(
        align_batches, f"{_CASE_SCHEMA}, balance double"
    )


def _summarize_segments(chunks: DataFrame, automaton: _Automaton) -> DataFrame:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A matrix is much larger than its input chunk, so emit one per batch.
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            summary = automaton.summarize(
                chunk["names"].flatten(), opens_case=chunk["piece_no"][0].as_py() == 0
            )
            key = chunk.drop_columns("names")
            columns = [
                *key.columns,
                *(pa.array([buffer]) for buffer in summary.packed()),
            ]
            yield pa.record_batch(columns, [*key.column_names, *summary._fields])

    return chunks.select("case_id", "n_events", "piece_no", "names").mapInArrow(
        summarize_batches, _SUMMARY_SCHEMA
    )


def _merge_adjacent_summaries(summaries: DataFrame, automaton: _Automaton) -> DataFrame:
    """Merge summaries that share a parent chunk. ``balance`` is only valid once a summary covers the whole case."""

    def merge_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("child_no")
        merged = reduce(
            automaton.followed_by,
            map(
                _SegmentSummary.unpack,
                *(ordered[name] for name in _SegmentSummary._fields),
            ),
        )
        return pd.DataFrame([(*key, *merged.packed(), automaton.final_balance(merged))])

    children = summaries.withColumns(
        {"child_no": col("piece_no"), "piece_no": parent_chunk_index()}
    )
    return children.groupBy("case_id", "n_events", "piece_no").applyInPandas(
        merge_group, f"{_SUMMARY_SCHEMA}, balance double"
    )


def alignment_costs(events: DataFrame, reference_model: DataFrame) -> DataFrame:
    """Return ``n_events`` and the minimum alignment ``cost`` per case. The cost is null if the model accepts no trace."""
    transitions = reference_model.select(*MOVE).dropna(how="all").distinct()
    automaton = _Automaton(
        collect_at_most(
            transitions, MAX_REFERENCE_TRANSITIONS, "moves in a care standard"
        )
    )
    chunks = materialize(chunk_traces(events))
    balances = _align_whole_traces(chunks.where(is_whole_trace()), automaton)
    if merge_levels := count_merge_levels(chunks):
        summaries = _summarize_segments(
            repartition_if_few_files(chunks.where(~is_whole_trace())), automaton
        )
        for _ in range(merge_levels):
            summaries = _merge_adjacent_summaries(summaries, automaton)
        balances = balances.union(summaries.select(balances.columns))
    return balances.select(
        "case_id",
        "n_events",
        (col("n_events") + col("balance").try_cast("long")).alias("cost"),
    )
