"""Shared helpers for building document keys, processing text columns and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from caseflow.functions.columns import eval_once, unique_column_name
from caseflow.llm.words import parts
from caseflow.plans.joins import join_lookup

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Replaces a null id in the document key.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return size(extract_words(text)).cast("long")


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a non-null composite key: ``doc`` is the id, and the ``variant`` hash distinguishes texts sharing it."""
    return {
        "doc": coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL)),
        "variant": xxhash64(text_or_empty(text_col)),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def left_join_on_key(
    docs: DataFrame,
    lookup_df: DataFrame,
    key: Mapping[str, Column],
    hot_keys: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` to ``docs``, matching each ``key`` expression to the lookup column of the same name.

    Keys must be unique in ``lookup_df``. Its non-key columns are added, with nulls for unmatched rows. A per-document
    lookup grows with the corpus, so it is never broadcast; a shuffle hash join avoids sorting the texts. Set
    ``hot_keys`` for skewed keys such as sources: the key may then be null, and the lookup is broadcast if its
    measured size is small enough and salted otherwise.
    """
    key_aliases = {name: unique_column_name(name, docs, lookup_df) for name in key}
    keyed_df = docs.withColumns({key_aliases[name]: expr for name, expr in key.items()})
    keyed_df = keyed_df.drop(*(name for name in lookup_df.columns if name not in key))
    lookup_df, join_keys = lookup_df.withColumnsRenamed(key_aliases), list(
        key_aliases.values()
    )
    joined_df = (
        join_lookup(keyed_df, lookup_df, join_keys, "left")
        if hot_keys
        else keyed_df.join(lookup_df.hint("shuffle_hash"), join_keys, "left")
    )
    return joined_df.drop(*join_keys)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once even if a later filter uses them."""
    temp_col = unique_column_name("fields", docs)
    df = docs.withColumn(temp_col, explode(array(struct)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from the ``items`` array in linear time."""

    def select_remaining(values: Column) -> Column:
        remaining_indices = array_except(
            transform(values, lambda _, index: index), positions
        )
        return transform(remaining_indices, lambda index: values[index])

    return when(size(positions) > 0, eval_once(items, select_remaining)).otherwise(
        items
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in parts(texts)])

    return arrow_udf(apply_in_chunks, result_type)
