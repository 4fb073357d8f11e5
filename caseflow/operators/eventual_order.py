"""Compute the eventually-follows relation between activities.

A case with k events has k*(k-1)/2 ordered pairs, so pairs are counted without being materialized. Each trace
segment is a count matrix with one row per position and one column per activity. Multiplying its transposed
exclusive prefix sums by the matrix gives the pair counts. Positions are the events of a chunk at the first
level, the chunks of a long case at the next, and so on up the merge tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from caseflow.operators.traces import (
    FAN_IN,
    count_merge_levels,
    is_whole_trace,
    parent_chunk_index,
    chunk_traces,
)
from caseflow.plans.lineage import materialize, repartition_if_few_files

PAIR_COLUMNS = ("activity", "later_activity")

_MAX_PAIRS_PER_BATCH = 2**24


def _build_count_matrices(chunks: DataFrame) -> DataFrame:
    """Return one row per count matrix, in sparse coordinate format as ``slots``, ``names`` and ``counts`` arrays.

    Identical single-chunk traces share one matrix weighted by ``n_cases``. For long cases, ``owner`` is the case ID.
    """
    chunk_key = when(~is_whole_trace(), struct("case_id", "piece_no")).alias("piece")
    matrices = [
        chunks.groupBy(chunk_key, "names")
        .agg(count("*").alias("n_cases"))
        .select(
            col("piece.case_id").alias("owner"),
            "n_cases",
            sequence(lit(0).cast("long"), size("names") - 1).alias("slots"),
            "names",
            array_repeat(lit(1).cast("long"), size("names")).alias("counts"),
        )
    ]
    entries = chunks.filter(~is_whole_trace()).select(
        "case_id", "piece_no", explode("names").alias("name")
    )
    entries = entries.groupBy("case_id", "piece_no", "name").agg(count("*").alias("n"))
    for _ in range(count_merge_levels(chunks)):
        entry = struct(
            (col("piece_no") % FAN_IN).alias("slots"), col("name").alias("names"), "n"
        )
        parent_chunks = entries.groupBy("case_id", parent_chunk_index()).agg(
            collect_list(entry).alias("cells")
        )
        matrices.append(
            parent_chunks.select(
                "case_id", lit(1), "cells.slots", "cells.names", "cells.n"
            )
        )
        entries = entries.groupBy("case_id", parent_chunk_index(), "name").agg(
            F.sum("n").alias("n")
        )
    return reduce(DataFrame.union, matrices)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of count matrices to limit the number of pairs held in memory at once."""
    for batch in batches:
        max_pairs = batch["names"].value_lengths().to_numpy().astype(np.int64) ** 2
        split_points = (
            np.flatnonzero(np.diff(max_pairs.cumsum() // _MAX_PAIRS_PER_BATCH)) + 1
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *split_points.tolist(), len(batch)])
        )


def _count_matrix_pairs(matrices: DataFrame) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            names = batch["names"].flatten().dictionary_encode()
            codes = names.indices.to_numpy()
            row_indices, counts = (
                batch[column].flatten().to_numpy() for column in ("slots", "counts")
            )
            offsets = batch["names"].offsets.to_numpy()
            results = []
            for matrix_index, (start, stop) in enumerate(
                pairwise(offsets - offsets[0])
            ):
                if counts[start:stop].sum() >= 2**32:
                    raise OverflowError(
                        "A case has more ordered pairs of events than a bigint can count"
                    )
                unique_codes, column_indices = np.unique(
                    codes[start:stop], return_inverse=True
                )
                matrix = np.zeros(
                    (row_indices[start:stop].max() + 1, len(unique_codes)), np.int64
                )
                matrix[row_indices[start:stop], column_indices] = counts[start:stop]
                pair_counts = (matrix.cumsum(axis=0) - matrix).T @ matrix
                sources, targets = pair_counts.nonzero()
                results.append(
                    (
                        np.full(len(sources), matrix_index),
                        unique_codes[sources],
                        unique_codes[targets],
                        pair_counts[sources, targets],
                    )
                )
            matrix_indices, sources, targets, n_pairs = map(
                np.concatenate, zip(*results)
            )
            n_cases = batch["n_cases"].to_numpy()[matrix_indices]
            case_ids = batch["owner"].dictionary_encode()
            keys = {
                "owner": case_ids.indices.take(matrix_indices),
                "first": sources,
                "later": targets,
            }
            encoded = pa.table(
                {**keys, "n_pairs": n_pairs * n_cases, "n_cases": n_cases}
            )
            totals = encoded.group_by(list(keys), use_threads=False).aggregate(
                [("n_pairs", "sum"), ("n_cases", "sum")]
            )
            for totals_batch in totals.to_batches(max_chunksize=2**16):
                yield pa.record_batch(
                    {
                        "owner": case_ids.dictionary.take(totals_batch["owner"]),
                        "activity": names.dictionary.take(totals_batch["first"]),
                        "later_activity": names.dictionary.take(totals_batch["later"]),
                        "n_pairs": totals_batch["n_pairs_sum"],
                        "n_cases": totals_batch["n_cases_sum"],
                    }
                )

    return matrices.mapInArrow(
        count_pairs,
        "owner string, activity string, later_activity string, n_pairs bigint, n_cases bigint",
    )


def count_eventually_follows(events: DataFrame) -> DataFrame:
    """For each ordered activity pair, count within-case occurrences (``n_pairs``) and distinct cases (``n_cases``)."""
    matrices = repartition_if_few_files(
        materialize(_build_count_matrices(materialize(chunk_traces(events))))
    )
    n_pairs = F.sum("n_pairs").alias("n_pairs")
    n_cases = when(col("owner").isNull(), F.sum("n_cases")).otherwise(1)
    partial_counts = (
        _count_matrix_pairs(matrices)
        .groupBy("owner", *PAIR_COLUMNS)
        .agg(n_pairs, n_cases.alias("n_cases"))
    )
    return partial_counts.groupBy(*PAIR_COLUMNS).agg(
        n_pairs, F.sum("n_cases").alias("n_cases")
    )
