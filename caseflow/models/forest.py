"""Train a random forest regressor on large datasets with sparse features.

Spark ML's trainer scans every feature of every case for each tree and level. Here, cases with identical feature
vectors are pooled and traverse a tree together, and only values above a feature's lowest bin are aggregated; the
lowest bin is derived from the node total. Bootstrap sampling is still per case, and each split considers all features.

Each level runs as one Spark job: build partial histograms, shuffle them by tree, and collect the best splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, scratch_tables, storing_only_result
from caseflow.plans.ordered_groups import (
    OrderedGroups,
    group_aggregate,
    position,
    running_aggregate,
)
from caseflow.plans.quantiles import build_histogram

# Statistics of a node's sampled cases: count, sum of labels, and sum of squared labels.
MOMENTS = ["n", "total", "squares"]

_CASES_PER_POOL = 2**14
_BYTES_AT_A_TIME = 2**25

# Chunk size for bootstrap sampling, small enough to keep intermediate arrays in the CPU cache.
_CASES_AT_A_TIME = 2**15

# Minimum size of a task's directly indexed histogram buffer. A tree's slots are hashed if they do not fit.
_DIRECT_SLOTS = 2**20

# Relative tolerance below which differences in means or gains are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-9

# Lookup table from 16 random bits to a bootstrap weight: the inverse CDF of Poisson(1).
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_SPLIT_SCHEMA = "node long, cut long, gain double, " + ", ".join(
    f"{side}_{moment} double" for side in ("left", "right") for moment in MOMENTS
)


@storing_only_result
def pool_cases(cases: DataFrame, partitions: int) -> DataFrame:
    """Group cases with identical ``inputs`` into pools, with per-case ``labels`` and sampling hashes (``lots``).

    Very frequent inputs are salted by the case ``key``, so row size does not grow with the table.
    """
    cases = cases.withColumn("profile", xxhash64("inputs"))
    pool_counts = cases.groupBy("profile").agg(
        ceil(count("*") / _CASES_PER_POOL).alias("n_pools")
    )
    pool_id = xxhash64("profile", pmod("key", coalesce("n_pools", lit(1))))
    return (
        join_lookup(cases, pool_counts.where(col("n_pools") > 1), ["profile"], "left")
        .select(
            pool_id.alias("pool"),
            "inputs",
            coalesce("label", lit(math.nan)).alias("label"),
        )
        .repartition(partitions, "pool")
        .groupBy("pool", "inputs")
        .agg(sort_array(collect_list("label")).alias("labels"))
        .select(
            col("inputs").cast("array<double>"),
            "labels",
            transform("labels", lambda _, index: xxhash64("pool", index)).alias("lots"),
        )
    )


@dataclass(frozen=True)
class _CandidateSplits:
    """Candidate splits, sorted by predictor and threshold. Index 0 means no split and represents the node total."""

    predictor: np.ndarray
    threshold: np.ndarray

    def __len__(self) -> int:
        return len(self.predictor)

    def last_passed(self, inputs: np.ndarray) -> np.ndarray:
        """Bin a feature matrix: map each value to the highest split of its predictor that it exceeds, or 0."""
        binned = np.zeros(inputs.shape, np.int32)
        for predictor, values in enumerate(inputs.T):
            split_ids = np.flatnonzero(self.predictor == predictor)
            binned[:, predictor] = np.append(0, split_ids)[
                np.searchsorted(self.threshold[split_ids], values)
            ]
        return binned


@scratch_tables()
def _find_candidate_splits(pools: DataFrame, max_bins: int) -> _CandidateSplits:
    """Find thresholds between each predictor's distinct values, using equal-frequency bins if there are too many.

    When a frequent value spans several bins, the spare bins are reassigned to the next higher values.
    """
    values = pools.select(
        size("labels").alias("n"), posexplode("inputs").alias("predictor", "input")
    )
    counts = materialize(
        build_histogram(values, ["predictor"], coalesce("input", lit(math.nan)), "n")
    )
    ranked = OrderedGroups.of(counts, ["predictor"], ["value"]).with_columns(
        rank=position(),
        n_values=group_aggregate(F.sum, lit(1)),
        n_through=running_aggregate(F.sum, "n"),
        n_total=group_aggregate(F.sum, "n"),
    )
    quantile_bin = floor((col("n_through") - col("n") / 2) * max_bins / col("n_total"))
    n_lower = col("rank") - 1
    n_merged = when(col("n_values") > max_bins, greatest("n_merged", lit(0))).otherwise(
        0
    )
    bins = (
        ranked.with_columns(n_merged=running_aggregate(F.max, n_lower - quantile_bin))
        .result.groupBy("predictor", (n_lower - n_merged).alias("bin"))
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    cuts = [
        (lower.predictor, (lower.highest + upper.lowest) / 2)
        for lower, upper in pairwise(sorted(bins.collect()))
        if lower.predictor == upper.predictor
    ]
    return _CandidateSplits(*map(np.array, zip((-1, math.nan), *cuts)))


def grow_trees(
    pools: DataFrame, n_trees: int, max_depth: int, max_bins: int, seed: int
) -> pd.DataFrame:
    """Train a forest on the output of ``pool_cases`` and return its nodes in level order.

    Each node has its ``tree``, ``depth`` and ``MOMENTS``. Values of its ``predictor`` at or below ``threshold`` go to
    row ``left``, and the rest to row ``left + 1``; ``gain`` is the variance reduction. ``left`` is -1 for leaves.
    Trees are independent of each other, and their upper levels do not depend on ``max_depth``.
    """
    cuts = _find_candidate_splits(pools, max_bins)
    label = col("label")
    labels = pools.select(explode("labels").alias("label"))
    # A tree with an empty bootstrap sample keeps the global moments, so it predicts the overall mean.
    global_moments = labels.agg(count("*"), F.sum(label), F.sum(label * label)).first()
    levels = [
        _make_leaf_nodes(
            np.arange(n_trees),
            0,
            np.tile(np.array(global_moments, float), (n_trees, 1)),
            first_row=0,
        )
    ]
    tree_seeds = np.random.default_rng(seed % 2**64).integers(
        2**64, size=n_trees, dtype=np.uint64
    ) | np.uint64(1)
    n_partitions = min(n_trees, len(pools.inputFiles()))

    while len(levels) <= max_depth and len(level := levels[-1]):
        histograms = _build_histograms(pools, levels, cuts, tree_seeds).repartition(
            n_partitions, "tree"
        )
        splits = (
            _find_best_splits(histograms, cuts)
            .toArrow()
            .to_pandas()
            .set_index("node")
            .sort_index()
        )
        child_moments = np.stack(
            [
                splits[[f"{side}_{moment}" for moment in MOMENTS]]
                for side in ("left", "right")
            ],
            axis=1,
        )
        level.loc[splits.index, MOMENTS] = child_moments.sum(axis=1)
        is_split = splits["cut"].to_numpy() > 0
        parents = splits.index[is_split]
        first_row = level.index.stop
        for name in ("cut", "gain"):
            level.loc[parents, name] = splits[name].to_numpy()[is_split]
        level.loc[parents, "left"] = first_row + 2 * np.arange(len(parents))
        trees = level.loc[parents, "tree"].to_numpy().repeat(2)
        levels.append(
            _make_leaf_nodes(
                trees,
                len(levels),
                child_moments[is_split].reshape(-1, len(MOMENTS)),
                first_row,
            )
        )

    nodes = pd.concat(levels)
    cut = nodes.pop("cut").to_numpy()
    return nodes.assign(predictor=cuts.predictor[cut], threshold=cuts.threshold[cut])


def truncate_forest(nodes: pd.DataFrame, n_trees: int, max_depth: int) -> pd.DataFrame:
    """Prune a larger forest to the nodes that ``grow_trees`` would return for ``n_trees`` and ``max_depth``."""
    pruned = nodes[(nodes["tree"] < n_trees) & (nodes["depth"] <= max_depth)]
    return pruned.assign(left=pruned["left"].where(pruned["depth"] < max_depth, -1))


def _make_leaf_nodes(
    trees: np.ndarray, depth: int, moments: np.ndarray, first_row: int
) -> pd.DataFrame:
    columns = {
        "tree": trees,
        "depth": depth,
        "cut": 0,
        "gain": 0.0,
        "left": -1,
        **dict(zip(MOMENTS, moments.T)),
    }
    return pd.DataFrame(columns, pd.RangeIndex(first_row, first_row + len(trees)))


def _sum_by_slot(
    slots: np.ndarray, moments: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots and their sums, with one row for each of the ``MOMENTS``."""
    codes, unique_slots = pd.factorize(slots)
    return unique_slots, np.stack([np.bincount(codes, values) for values in moments])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches up to a target size. Larger batches mean fewer partial histograms to shuffle."""
    buffer: list[pa.RecordBatch] = []
    n_bytes = 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_AT_A_TIME:
            yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def descend(
    root: int,
    values: np.ndarray,
    offsets: np.ndarray,
    thresholds: np.ndarray,
    onward: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Traverse a tree and return the node reached at ``depth`` for each column of ``values``.

    ``values`` has one row per predictor, and ``offsets`` holds the flat index of each node's predictor row. Values at
    or below a node's threshold go to node ``onward``, and the rest to ``onward + 1``. A leaf points to itself and has
    a threshold that no value exceeds.
    """
    columns = np.arange(values.shape[1])
    node = np.array([root])
    for _ in range(depth):
        indices = offsets.take(node, mode="clip") + columns
        node = onward.take(node, mode="clip") + (
            values.take(indices, mode="clip") > thresholds.take(node, mode="clip")
        )
    return np.broadcast_to(node, columns.shape)


def _bootstrap_moments(
    lots: np.ndarray, labels: np.ndarray, tree_seed: np.uint64
) -> list[np.ndarray]:
    """Return each case's bootstrap-weighted contribution to the ``MOMENTS`` of one tree."""
    weights = _TIMES_DRAWN.take(
        (lots.view(np.uint64) * tree_seed >> np.uint64(48)).view(np.int64)
    ).astype(float)
    weighted_labels = weights * labels
    return [weights, weighted_labels, weighted_labels * labels]


class _BinnedBatch:
    """A batch of pools, binned once so that each tree needs only a few passes over contiguous arrays.

    Pools are sorted by their number of nonzero bins, descending. The k-th nonzero bins of all pools then form a
    *layer* that covers a prefix of the pools, so it aligns with their nodes and moments without reindexing.
    """

    def __init__(self, pools: pa.RecordBatch, cuts: _CandidateSplits):
        inputs, labels, lots = (
            column.flatten().to_numpy(zero_copy_only=False) for column in pools.columns
        )
        if not (np.isfinite(inputs).all() and np.isfinite(labels).all()):
            raise ValueError(
                "Predictors and labels must be finite numbers, and not null"
            )
        binned = cuts.last_passed(inputs.reshape(len(pools), -1))
        order = np.argsort(-np.count_nonzero(binned, axis=1), kind="stable")
        binned = binned[order]
        self.passed = np.ascontiguousarray(binned.T)
        self._n_cuts = len(cuts)
        self._layers = [np.zeros(len(pools), np.int64)]
        self._layers += [
            bins[bins > 0].astype(np.int64) for bins in np.sort(binned).T if bins[0]
        ]
        self._sums = np.zeros(
            (len(MOMENTS), max(_DIRECT_SLOTS, sum(map(len, self._layers))))
        )

        # Many pools contain a single case, so only the cases after the first need aggregating.
        sizes = pools["labels"].value_lengths().to_numpy()
        first_indices = (np.cumsum(sizes) - sizes)[order]
        self._first_cases = lots[first_indices], labels[first_indices]
        remaining = [
            np.delete(values, first_indices)
            for values in (np.argsort(order).repeat(sizes), lots, labels)
        ]
        self._further_cases = []
        for start in range(0, len(remaining[0]), _CASES_AT_A_TIME):
            pool_ids, *cases = (
                values[start : start + _CASES_AT_A_TIME] for values in remaining
            )
            pool_starts = np.flatnonzero(np.diff(pool_ids, prepend=-1))
            self._further_cases.append((pool_ids[pool_starts], pool_starts, cases))

    def moments(self, tree_seed: np.uint64) -> list[np.ndarray]:
        """Return the per-pool ``MOMENTS`` of one tree's bootstrap sample."""
        moments = _bootstrap_moments(*self._first_cases, tree_seed)
        for pool_ids, pool_starts, cases in self._further_cases:
            for sums, values in zip(moments, _bootstrap_moments(*cases, tree_seed)):
                np.add.at(sums, pool_ids, np.add.reduceat(values, pool_starts))
        return moments

    def tally(
        self, node: np.ndarray, node_range: range, moments: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty histogram slots and their sums for the nodes in ``node_range``.

        ``node`` has one entry per column of ``passed``. Nodes before the range are aggregated together and discarded.
        """
        n_slots = (len(node_range) + 1) * self._n_cuts
        node_slots = np.maximum(node - (node_range.start - 1), 0) * self._n_cuts
        layers = (node_slots[: len(bins)] + bins for bins in self._layers)
        hashed_slots = None
        if n_slots > self._sums.shape[1]:
            codes, hashed_slots = pd.factorize(np.concatenate(list(layers)))
            layers = np.split(
                codes, np.cumsum([len(bins) for bins in self._layers[:-1]])
            )
            n_slots = len(hashed_slots)
        for indices in layers:
            for sums, values in zip(self._sums, moments):
                np.add.at(sums, indices, values[: len(indices)])
        non_empty = np.flatnonzero(self._sums[0, :n_slots] > 0)
        slots = non_empty if hashed_slots is None else hashed_slots[non_empty]
        sums = self._sums[:, non_empty]
        self._sums[:, non_empty] = 0
        in_range = slots >= self._n_cuts
        return (
            slots[in_range] + (node_range.start - 1) * self._n_cuts,
            sums[:, in_range],
        )


def _build_histograms(
    pools: DataFrame,
    levels: list[pd.DataFrame],
    cuts: _CandidateSplits,
    tree_seeds: np.ndarray,
) -> DataFrame:
    """Build a partial histogram of moments for each batch and tree.

    A histogram *slot* identifies a node of the last level and a bin. Bins are indexed by the split just below them.
    """
    cut, left = (
        np.concatenate([level[name] for level in levels]) for name in ("cut", "left")
    )
    next_node = np.where(cut > 0, left, np.arange(len(cut)))
    thresholds = np.where(cut > 0, cut - 1, len(cuts)).astype(np.int32)
    predictor = cuts.predictor[cut].clip(0)
    depth, last_level = len(levels) - 1, levels[-1]
    bounds = last_level.index.start + np.searchsorted(
        last_level["tree"], np.arange(len(tree_seeds) + 1)
    )
    active_nodes = {
        tree: range(start, stop)
        for tree, (start, stop) in enumerate(pairwise(bounds))
        if start < stop
    }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            binned = _BinnedBatch(batch, cuts)
            batch_id = batch["lots"].flatten()[:1]
            offsets = predictor * len(batch)
            for tree, node_range in active_nodes.items():
                node = descend(
                    tree, binned.passed, offsets, thresholds, next_node, depth
                )
                slots, sums = binned.tally(
                    node, node_range, binned.moments(tree_seeds[tree])
                )
                if len(slots):
                    yield pa.record_batch(
                        {
                            "tree": [tree],
                            "portion": batch_id,
                            "slots": [slots.tobytes()],
                            "sums": [sums.tobytes()],
                        }
                    )

    schema = "tree long, portion long, slots binary, sums binary"
    return pools.select("inputs", "labels", "lots").mapInArrow(
        aggregate_partition, schema
    )


def _find_best_splits(histograms: DataFrame, cuts: _CandidateSplits) -> DataFrame:
    """Return each node's best ``cut`` (0 if none) and child moments. ``histograms`` must be partitioned by tree."""

    def merge_histograms(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sum_by_slot(*map(np.hstack, zip(*partials)))

    def find_partition_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tree_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tree")
        ):
            partials, n_bytes = [], 0
            for row in tree_rows:
                sums = np.frombuffer(row["sums"]).reshape(len(MOMENTS), -1)
                partials.append((np.frombuffer(row["slots"], np.int64), sums))
                n_bytes += sums.nbytes
                if n_bytes >= _BYTES_AT_A_TIME:
                    partials = [merge_histograms(partials)]
                    n_bytes = 0
            yield _choose_splits(*merge_histograms(partials), cuts)

    return histograms.sortWithinPartitions("tree", "portion").mapInArrow(
        find_partition_splits, _SPLIT_SCHEMA
    )


def _choose_splits(
    slots: np.ndarray, sums: np.ndarray, cuts: _CandidateSplits
) -> pa.RecordBatch:
    """Select the split with the largest variance reduction for each node, breaking ties by lowest index."""
    order = np.argsort(slots)
    (node, cut), sums = np.divmod(slots[order], len(cuts)), sums.T[order]
    node_starts = np.flatnonzero(cut == 0)
    node_idx = np.cumsum(cut == 0) - 1
    predictor = cuts.predictor[cut]
    is_first_bin = (cut == 0) | (predictor != np.roll(predictor, 1))
    right = (
        pd.DataFrame(sums[::-1])
        .groupby(np.cumsum(is_first_bin)[::-1], sort=False)
        .cumsum()
        .to_numpy()[::-1]
    )
    parent = sums[node_starts][node_idx]
    left = parent - right

    mean_diff = left[:, 1] / np.maximum(left[:, 0], 1) - right[:, 1] / right[:, 0]
    exceeds_tolerance = (
        mean_diff**2 > _ROUNDING_TOLERANCE**2 * parent[:, 2] / parent[:, 0]
    )
    gain = np.where(
        exceeds_tolerance, left[:, 0] * right[:, 0] * (mean_diff / parent[:, 0]) ** 2, 0
    )
    tied_best = np.flatnonzero(
        gain
        >= np.maximum.reduceat(gain, node_starts)[node_idx] * (1 - _ROUNDING_TOLERANCE)
    )
    best = tied_best[np.searchsorted(tied_best, node_starts)]
    # Splits separated only by empty bins are equivalent for a node, so use the first.
    first_equivalent = np.where(
        is_first_bin, np.searchsorted(cuts.predictor, predictor), np.roll(cut, 1) + 1
    )
    child_moments = {
        f"{side}_{moment}": values
        for side, moments in (("left", left), ("right", right))
        for moment, values in zip(MOMENTS, moments[best].T)
    }
    return pa.record_batch(
        {
            "node": node[best],
            "cut": first_equivalent[best],
            "gain": gain[best],
            **child_moments,
        }
    )
