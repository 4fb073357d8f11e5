"""Size-checked join and collect helpers for tables that are expected to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from caseflow.functions.columns import coalesce_zero, unique_column_name
from caseflow.plans.lineage import materialize, is_input_size_within
from caseflow.plans.skew import find_skewed_groups, slice_sample

BROADCAST_BYTES_SETTING = "spark.caseflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Assumed maximum compression ratio. A table's uncompressed size is measured unless its files are
# smaller than the broadcast limit by this factor.
_MAX_COMPRESSION = 64


def _fits_broadcast(df: DataFrame) -> bool:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if is_input_size_within(df, limit // _MAX_COMPRESSION):
        return True
    return (df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0) <= limit


def materialize_with_broadcast_hint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if it fits within ``spark.caseflow.broadcastBytes``.

    A larger table is shuffled, so use a ``LookupTable`` instead if the other side of the join may have hot keys.
    """
    table = materialize(table)
    return broadcast(table) if _fits_broadcast(table) else table


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping one copy of each join key."""
    right_keys = {key: unique_column_name(f"_right_{key}", left, right) for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's numeric and timestamp columns, plus its input partition ID to spread out duplicate rows.

    Unlike a random number, the hash stays the same if a retried task reads its rows in a different order.
    """
    hash_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | TimestampNTZType)
    )
    return xxhash64(spark_partition_id(), *filter(str.isidentifier, hash_cols))


class LookupTable:
    """A lookup table, materialized and measured once, for joins on skewed or null keys.

    If it fits within ``spark.caseflow.broadcastBytes``, it is broadcast to avoid a shuffle. Otherwise both sides
    are shuffled and hot keys are salted: their rows are distributed across as many tasks as needed, and only
    the lookup rows for those keys are replicated.

    Pass ``is_small`` if the size is already known, by construction or because the table is a subset of a measured
    one. This skips both materialization and the size check.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], is_small: bool | None = None
    ):
        self.table = materialize(table) if is_small is None else table
        self.on = list(on)
        self.is_small = _fits_broadcast(self.table) if is_small is None else is_small

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. Supports inner, left, left semi and left anti joins."""
        if self.is_small:
            return join_null_safe(df, broadcast(self.table), self.on, how)
        salt_col, slices_col = (
            unique_column_name(name, df, self.table) for name in ("_salt", "_slices")
        )
        with slice_sample(df.select(self.on), self.on) as sample:
            if sample is None:
                return join_null_safe(df, self.table, self.on, how)
            hot_keys = materialize_with_broadcast_hint(
                find_skewed_groups(sample, self.on).withColumnRenamed(
                    "_slices", slices_col
                )
            )

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                join_null_safe(side, hot_keys, self.on, "left")
                .withColumn(salt_col, salt)
                .drop(slices_col)
            )

        max_salt = coalesce_zero(slices_col)
        salted_df = add_salt(df, pmod(_row_hash(df), max_salt + 1))
        replicated_lookup = add_salt(self.table, explode(sequence(lit(0), max_salt)))
        return join_null_safe(
            salted_df, replicated_lookup, [*self.on, salt_col], how
        ).drop(salt_col)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose join key exists in the lookup table."""
        return self.join(df, "left_semi")


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, on).join(df, how)


def join_small_lookup(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Broadcast join ``df`` to a table that is known to be small, such as one with a row per weekday."""
    return LookupTable(table, on, is_small=True).join(df)


def collect_at_most(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver; raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Cannot handle more than {limit} {description}")
    return rows
