"""Distributed sparse square matrices, stored as tiles for block matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from caseflow.functions.columns import int_divide

# A dense tile takes 2 MB.
TILE_SIZE = 512

_TILE_KEY = ("tile_row", "tile_column")


def to_tiles(entries: DataFrame) -> DataFrame:
    """Group (``row``, ``column``, ``value``) entries with unique coordinates into tiles, omitting empty tiles."""
    cell = (
        (col("row") % TILE_SIZE * TILE_SIZE + col("column") % TILE_SIZE)
        .cast("int")
        .alias("cell")
    )
    tiles = entries.groupBy(
        int_divide("row", TILE_SIZE).alias("tile_row"),
        int_divide("column", TILE_SIZE).alias("tile_column"),
    )
    return tiles.agg(collect_list(struct(cell, "value")).alias("cells"))


def to_entries(tiles: DataFrame) -> DataFrame:
    """Explode tiles into (``row``, ``column``, ``value``) entries; the inverse of ``to_tiles``."""
    return tiles.select(*_TILE_KEY, inline("cells")).select(
        (col("tile_row") * TILE_SIZE + int_divide("cell", TILE_SIZE)).alias("row"),
        (col("tile_column") * TILE_SIZE + col("cell") % TILE_SIZE).alias("column"),
        "value",
    )


def square_matrix(tiles: DataFrame, drop_tolerance: float) -> DataFrame:
    """Multiply a non-negative matrix by itself, dropping result entries at or below ``drop_tolerance``."""

    def to_dense(cells: pa.ListScalar) -> np.ndarray:
        indices, values = (field.to_numpy() for field in cells.values.flatten())
        return np.bincount(indices, values, TILE_SIZE * TILE_SIZE).reshape(
            TILE_SIZE, TILE_SIZE
        )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TILE_SIZE, TILE_SIZE))
        for batch in batches:
            for left, right in zip(
                map(to_dense, batch["left"]), map(to_dense, batch["right"])
            ):
                nonzero_mask = left.any(axis=0) & right.any(axis=1)
                total += left[:, nonzero_mask] @ right[nonzero_mask]
        indices = np.flatnonzero(total > drop_tolerance).astype(np.int32)
        if len(indices):
            cells = pa.StructArray.from_arrays(
                [indices, total.take(indices)], ["cell", "value"]
            )
            yield batch.select(_TILE_KEY)[:1].append_column(
                "cells", pa.ListArray.from_arrays([0, len(cells)], cells)
            )

    tile_pairs = tiles.toDF("tile_row", "via", "left").join(
        tiles.toDF("via", "tile_column", "right"), "via"
    )
    schema = (
        "tile_row long, tile_column long, cells array<struct<cell:int,value:double>>"
    )
    return tile_pairs.groupBy(*_TILE_KEY).applyInArrow(sum_products, schema)
