"""Parallel reading of large CSV files whose quoted values may contain line breaks.

Spark splits a text file into blocks at line feeds, but a task cannot tell whether its block starts inside a quoted
value. The first pass computes each block's final quote state for both initial states, which resolves the state across
the whole file. The second pass joins lines into records; only the few records that cross a boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    left,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from caseflow.plans.lineage import materialize

POSITION_COLUMNS = ("_path", "_block", "_row")


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS``, which sort the rows of a file in their original order."""
    exprs = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return scan_df.select(
        "*", *(expr.alias(name) for expr, name in zip(exprs, POSITION_COLUMNS))
    )


def assemble_records(lines_df: DataFrame, sep: str) -> DataFrame:
    """Assemble CSV records from a text scan split at line feeds.

    Return each non-empty ``record``, without its line terminator, along with its ``POSITION_COLUMNS``.
    """
    lines_df = with_file_position(lines_df).withColumn(
        "value", col("value").cast("binary")
    )
    blocks_starting_in_quotes = _find_blocks_starting_in_quotes(lines_df, sep)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunks in _blocks(batches):
            in_quotes = block in blocks_starting_in_quotes
            for chunk in chunks:
                ends_in_quotes = _compute_quote_states(chunk["value"], sep)[
                    int(in_quotes)
                ]
                is_start = ~np.append(in_quotes, ends_in_quotes[:-1])
                offsets = np.union1d(np.flatnonzero(is_start), [0, len(chunk)]).astype(
                    np.int32
                )
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, chunk["value"]), b"\n"
                )
                is_start = is_start[offsets[:-1]]
                is_end = ~ends_in_quotes[offsets[1:] - 1]
                columns = [
                    *chunk.select(POSITION_COLUMNS).take(offsets[:-1]).columns,
                    texts,
                    is_start,
                    is_start & is_end,
                ]
                yield pa.record_batch(
                    columns, [*POSITION_COLUMNS, "record", "opens", "is_whole"]
                )
                in_quotes = ends_in_quotes[-1]

    schema = "_path string, _block long, _row long, record binary, opens boolean, is_whole boolean"
    joined_df = materialize(
        lines_df.mapInArrow(join_lines, schema).withColumn(
            "record", col("record").cast("string")
        )
    )
    record_no = count_if("opens").over(
        Window.partitionBy("_path").orderBy("_block", "_row")
    )
    parts = sort_array(collect_list(struct("_block", "_row", "record")))
    merged = (
        joined_df.filter(~col("is_whole"))
        .withColumn("record_no", record_no)
        .groupBy("_path", "record_no")
    )
    merged = merged.agg(
        parts[0]["_block"], parts[0]["_row"], array_join(parts["record"], "\n")
    ).drop("record_no")

    record = col("record")
    stripped_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    records_df = (
        joined_df.filter("is_whole").select(*POSITION_COLUMNS, "record").union(merged)
    )
    return records_df.withColumn("record", stripped_record).filter(record != "")


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a task's lines by file path and block start offset."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends.to_numpy()
                for name in ("_path", "_block")
            ]
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *np.union1d(*run_ends).tolist()])
            )

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["_path"][0].as_py(), chunk["_block"][0].as_py()),
    )


def _compute_quote_states(lines: pa.Array, sep: str) -> np.ndarray:
    """Return whether each line ends inside a quoted value, for both initial quote states.

    Row 0 assumes the first line starts outside quotes, and row 1 assumes it starts inside. Each line either resets
    the state to a fixed value, toggles it or leaves it unchanged. A quote opens a value only at the start of a field.
    """
    delimiter = rf"\x{ord(sep):02x}"
    quoted = '(?:[^"]|"")*'
    unquoted = f'(?:[^"{delimiter}][^{delimiter}]*)?'
    unterminated = f'(?:(?:"{quoted}")?{unquoted}{delimiter})*"{quoted}'
    if_outside, if_inside = (
        pc.match_substring_regex(lines, f"^{pattern}$").to_numpy(zero_copy_only=False)
        for pattern in (
            unterminated,
            f'{quoted}(?:"{unquoted}{delimiter}{unterminated})?',
        )
    )
    is_toggled = np.cumsum(if_outside & ~if_inside) % 2 == 1
    last_reset_idx = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_idx >= 0,
            (if_outside ^ is_toggled)[last_reset_idx],
            [[False], [True]],
        )
        ^ is_toggled
    )


def _find_blocks_starting_in_quotes(
    lines_df: DataFrame, sep: str
) -> set[tuple[str, int]]:
    """Return the path and start offset of each block that starts inside a quoted value.

    This collects one row per block to the driver, no more than the list of splits it holds to plan the scan.
    """

    def compute_end_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (path, start), chunks in _blocks(batches):
            end_states = np.array([0, 1])
            for chunk in chunks:
                end_states = _compute_quote_states(chunk["value"], sep)[
                    end_states, -1
                ].astype(np.int64)
            yield pa.record_batch(
                {"path": [path], "start": [start], "ending": [end_states.tolist()]}
            )

    blocks = sorted(
        lines_df.mapInArrow(
            compute_end_states, "path string, start long, ending array<long>"
        ).collect()
    )
    blocks_starting_in_quotes = set()
    for path, file_blocks in groupby(blocks, lambda block: block.path):
        in_quotes = 0
        for block in file_blocks:
            if in_quotes:
                blocks_starting_in_quotes.add((path, block.start))
            in_quotes = block.ending[in_quotes]
    return blocks_starting_in_quotes
