"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc variant key hash row rank fields size score predicted matches copies n_rows host n_words n_lines removed "
    "class_id secrets kept _salt _slices _right_doc _right__doc a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mü na pe qui ro su ta ve wi xo zé".split()


def prose(seed, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    """Return the text with ``n_edits`` random word substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for i in range(n_edits):
        pos = rng.randrange(len(tokens))
        new_token = f"edit{seed}x{i}"
        tokens[pos : pos + 1] = rng.choice([[new_token], [new_token, tokens[pos]], []])
    return " ".join(tokens)


def make_document_rows(texts, first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "xx", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long text, duplicate rows and duplicate IDs."""
    duplicate_row = (9006, prose("twice", 40), "xx", "s0", 1)
    return [
        (9000, None, None, None, None),
        (9001, "", "xx", "s1", 0),
        (9002, " \t\r\n\v\f ", "xx", "", 7),
        (
            9003,
            "\n".join(prose(f"long {line}", 50) for line in range(600)),
            "xx",
            "s2",
            1,
        ),
        (9004, "x" * 100_000, None, "s1", 1),
        (9005, "nul\0byte \U0001f600 no\xa0break İ ß  ", "xx", None, 1),
        duplicate_row,
        duplicate_row,
        (9007, prose("shared id", 30), "xx", "s1", 1),
        (9007, prose("other text", 30), "xx", "s1", 1),
        (None, prose("no id", 30), "xx", "s2", 1),
        (None, prose("no id either", 30), "xx", "s2", 1),
        (None, None, None, None, None),
        (-5, prose("negative", 25), "xx", "s0", 1),
    ]


def documents(spark, records) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that have conflicting names."""
    return with_conflicting_columns(
        make_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    dtypes = dict(df.dtypes)
    assert {name for name in CONFLICTING_COLUMNS if dtypes[name] != "string"} == set(
        overwritten_columns
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
