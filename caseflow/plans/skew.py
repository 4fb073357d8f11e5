"""Sampling-based detection of skewed keys, which have too many rows for a single task.

The sample affects only how work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from caseflow.plans.lineage import is_input_size_within

SLICE_ROWS_SETTING = "spark.caseflow.sliceRows"
DEFAULT_SLICE_ROWS = 2**16

# Number of sampled rows that represent one slice of a skewed group.
SAMPLES_PER_SLICE = 16

# Slices grow beyond the configured size to stay within both limits. More slices would not improve
# partition balance, and every task needs the full list of boundaries.
MAX_SLICES_PER_PARTITION = 16
MAX_SLICES = 2**18

# Sampling costs more than it saves if, at this estimated on-disk row size, the input files fit in one slice,
# or in a few slices when the rows are spread across grouping keys.
_BYTES_PER_ROW = 16
_FEW_SLICES = 8


def _get_max_slices(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(MAX_SLICES, MAX_SLICES_PER_PARTITION * n_partitions)


def find_skewed_groups(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed groups in a ``slice_sample`` result, with their number of full slices in ``_slices``."""
    sizes_df = sample_df.groupBy(*keys).agg(
        floor(count("*") / SAMPLES_PER_SLICE).alias("_slices")
    )
    return sizes_df.filter(col("_slices") > 0)


@contextmanager
def slice_sample(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame | None]:
    """Yield a sample of ``SAMPLES_PER_SLICE`` rows per slice, or None if the input is small or not skewed."""
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    if is_input_size_within(
        rows, rows_per_slice * _BYTES_PER_ROW * (_FEW_SLICES if keys else 1)
    ):
        yield None
        return
    sample_df = cached_df = rows.sample(
        min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0
    ).persist()
    max_slices = _get_max_slices(rows.sparkSession)
    try:
        while (
            n_slices := find_skewed_groups(sample_df, keys)
            .agg(F.sum("_slices"))
            .first()[0]
            or 0
        ) > max_slices:
            sample_df = sample_df.sample(0.9 * max_slices / n_slices, seed=n_slices)
        yield sample_df if n_slices else None
    finally:
        cached_df.unpersist()
