"""Parse export files with differing headers from raw lines (``file_name``, ``line_id``, ``line_text``).

Spark's CSV reader applies one header to all files and is lenient about unescaped quotes. This module parses
each file using its own header and flags malformed lines instead of repairing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

from caseflow.functions.text import BYTE_ORDER_MARK
from caseflow.operators.cleaning import drop_reasons, parse_raw
from caseflow.operators.event_log import EVENT_COLUMNS
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import with_pushdown_barrier
from caseflow.sources.csv_files import EXPORT_HEADERS

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers stop
# the regex engine from recursing once per character, which would overflow the stack on long free-text fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^";]*+'
_WELL_FORMED_LINE = rf"\A(?:(?:{_FIELD});)*+\z"
_NEXT_FIELD = rf"\G({_FIELD});"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(";"))
    quoted_fields = regexp_extract_all(terminated_line, lit(_NEXT_FIELD), 1)
    return when(~line.contains('"'), split(line, ";")).when(
        terminated_line.rlike(_WELL_FORMED_LINE), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line ID, field count, required field indices and missing fields (``absent``)."""
    header_text = regexp_replace(
        min_by("line_text", "line_id"), rf"\A{BYTE_ORDER_MARK}", ""
    )
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), header_text.alias("header_text")
    )
    field_names = transform(
        split_fields(col("header_text")), lambda field: trim(unquote(field))
    )
    return headers.withColumn("names", coalesce(field_names, array())).select(
        "file_name",
        "header_id",
        size("names").alias("n_fields"),
        array(
            *(array_position("names", header) - 1 for header in EXPORT_HEADERS.values())
        ).alias("places"),
        array_except(lit(list(EXPORT_HEADERS.values())), "names").alias("absent"),
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into event columns and rejection ``reasons`` (empty for valid lines).

    ``line_text`` is kept for rejected lines only.
    """
    data_lines = join_lookup(lines, headers, ["file_name"]).filter(
        col("line_id") != col("header_id")
    )
    data_lines = with_pushdown_barrier(
        data_lines, fields=split_fields(col("line_text"))
    )
    field_values = {
        name: unquote(get("fields", col("places")[i].cast("int")))
        for i, name in enumerate(EXPORT_HEADERS)
    }
    reasons = (
        when(size("absent") > 0, lit(["bad_header"]))
        .when(col("fields").isNull(), lit(["bad_quoting"]))
        .when(size("fields") != col("n_fields"), lit(["wrong_field_count"]))
        .otherwise(drop_reasons())
    )
    parsed = parse_raw(data_lines.withColumns(field_values)).withColumn(
        "reasons", reasons
    )
    rejected_text = when(size("reasons") > 0, col("line_text")).alias("line_text")
    return parsed.select(
        "line_id", "file_name", *EVENT_COLUMNS, "reasons", rejected_text
    )
