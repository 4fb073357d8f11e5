import random

import pytest

from caseflow.jobs.corrections import EventLogTable
from caseflow.queries.corrections import MERGED_LOG_SQL
from caseflow.sources import folders
from caseflow.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, at, make_df, rows


def stop(*_):
    raise RuntimeError("stopped")


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward, awkward_folder, tmp_path, monkeypatch
):
    updates = random.Random(6).sample(
        awkward["journey_updates"], len(awkward["journey_updates"])
    )
    first_batch, second_batch = (
        make_df(spark, updates[offset::2], "journey_updates") for offset in (0, 1)
    )
    table = EventLogTable(spark, str(tmp_path))
    table.create(read_table(spark, awkward_folder, "journey_log"))
    table.merge(first_batch)
    committed_rows = rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(folders, "create_marker", stop)
        table.merge(second_batch)
    assert_same_rows(table.read(), committed_rows)
    table.merge(second_batch)
    table.store.compact("log", ["seq"])
    table.merge(first_batch)
    assert_matches_sql(table.read(), MERGED_LOG_SQL, awkward_folder)


def test_late_arriving_stale_update_does_not_undo_cancellation(spark, tmp_path):
    table = EventLogTable(spark, str(tmp_path))
    table.create(make_df(spark, [(1, "c", "original", at(0), at(1))], "journey_log"))
    table.merge(
        make_df(
            spark, [(1, 1, at(20), True, None, None, None, None)], "journey_updates"
        )
    )
    table.merge(
        make_df(
            spark,
            [(2, 1, at(10), False, "c", "stale", at(0), at(1))],
            "journey_updates",
        )
    )
    assert rows(table.read()) == []
    table.merge(
        make_df(
            spark,
            [(3, 1, at(20), False, "c", "restored", None, at(1))],
            "journey_updates",
        )
    )
    assert rows(table.read()) == [(1, "c", "restored", None, at(1), "corrected")]
