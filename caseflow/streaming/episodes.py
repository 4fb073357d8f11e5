"""Incremental sessionization of events into episodes of continuous care.

Spark's session windows need a watermark, beyond which late events are dropped, and they merge a case's entire
state in one task. Here the stored episodes are the state: each event starts as a single-event episode, and each
micro-batch merges its events with the nearby stored episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from caseflow.functions.times import TARGET_MINUTES, minutes_interval
from caseflow.operators.event_log import drop_incomplete
from caseflow.plans.joins import LookupTable
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import (
    OrderedGroups,
    preceding_aggregate,
    running_aggregate,
)
from caseflow.sources.batch_store import DELETED, TableWriter
from caseflow.sources.period_table import DEFAULT_PERIOD_DAYS, TimePartitionedTable
from caseflow.streaming.live_table import LiveTable

EPISODE_KEY = ("case_id", "episode_start")


def _aggregate_episodes(episodes_df: DataFrame) -> DataFrame:
    return episodes_df.groupBy(*EPISODE_KEY).agg(
        F.max("episode_end").alias("episode_end"), F.sum("n_events").alias("n_events")
    )


def build_single_event_episodes(log_df: DataFrame) -> DataFrame:
    """Convert each complete event to its own episode, clamping the end so it is never before the start."""
    return drop_incomplete(log_df).select(
        "case_id",
        col("start_ts").alias("episode_start"),
        greatest("start_ts", "end_ts").alias("episode_end"),
        lit(1).cast("long").alias("n_events"),
        "seq",
    )


def merge_episodes(
    episodes_df: DataFrame, max_pause_min: int = TARGET_MINUTES
) -> DataFrame:
    """Merge the episodes of a case that overlap or are at most ``max_pause_min`` minutes apart.

    ``seq`` must break ties between episodes of a case that have the same start time.
    """
    start = col("episode_start")
    is_continuation = start <= col("end_so_far") + minutes_interval(max_pause_min)
    sessionized = (
        OrderedGroups.of(episodes_df, ["case_id"], ["episode_start", "seq"])
        .with_columns(end_so_far=preceding_aggregate(F.max, "episode_end"))
        .with_columns(
            opened=running_aggregate(
                F.max, when(is_continuation, None).otherwise(start)
            )
        )
    )
    return _aggregate_episodes(
        sessionized.result.withColumn("episode_start", col("opened"))
    )


class EpisodeTable(LiveTable):
    """Maintains one row per episode from log rows. A late event may merge several, deleting the superseded rows.

    Episodes are partitioned by start time into periods of ``period_days``, so the lookback is at most one period. The
    few that last longer than a period are stored in a separate small table, which every micro-batch rewrites.
    """

    growing_tables = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_pause_min: int = TARGET_MINUTES,
        period_days: int = DEFAULT_PERIOD_DAYS,
    ):
        super().__init__(spark, root)
        self.max_pause_min = max_pause_min
        self._short = TimePartitionedTable(
            self.store, "episodes", "episode_start", period_days, EPISODE_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_single_event_episodes(stream_df)

    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        batch_df = self._as_table(batch_df)
        if self.store.is_empty():
            changes_df = materialize(merge_episodes(batch_df, self.max_pause_min))
            unchanged_df = changes_df.limit(0)
        else:
            nearby_df = materialize(self._stored_near(batch_df))
            merged_df = merge_episodes(
                batch_df.unionByName(nearby_df, allowMissingColumns=True),
                self.max_pause_min,
            )
            # A stored episode whose start is missing from the merge result was superseded and gets n_events = 0.
            changes_df = materialize(
                _aggregate_episodes(
                    merged_df.unionByName(nearby_df.withColumn("n_events", lit(0)))
                )
            )
            unchanged_df = self.store.snapshot("long_episodes").join(
                changes_df, list(EPISODE_KEY), "left_anti"
            )
        is_superseded = col("n_events") == 0
        is_long = col("episode_end") > col("episode_start") + self._period()
        self._short.add(changes_df.withColumn(DELETED, is_superseded | is_long), write)
        write(
            "long_episodes",
            unchanged_df.unionByName(changes_df.filter(is_long & ~is_superseded)),
        )

    def read(self) -> DataFrame:
        return self._short.read().unionByName(self.store.snapshot("long_episodes"))

    def _period(self) -> Column:
        return minutes_interval(self._short.days * 24 * 60)

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored episodes within ``max_pause_min`` of the batch's events, and possibly some in between.

        An episode's end time never decreases, so this filter can safely run on all its versions before the shuffle.
        """
        max_pause = minutes_interval(self.max_pause_min)
        period_of = self._short.period_of
        since = col("episode_start") - max_pause
        until = col("episode_end") + max_pause
        ranges_df = batch_df.select(
            period_of(since - self._period()).alias("first"),
            period_of(until).alias("last"),
        )
        periods = (
            ranges_df.distinct()
            .select(explode(sequence("first", "last")))
            .distinct()
            .collect()
        )
        bounds_df = batch_df.groupBy("case_id").agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )
        bounds_lookup = LookupTable(bounds_df, ["case_id"])
        is_nearby = (col("episode_end") >= col("since")) & (
            col("episode_start") <= col("until")
        )

        def filter_nearby(episodes_df: DataFrame) -> DataFrame:
            return (
                bounds_lookup.join(episodes_df).filter(is_nearby).drop("since", "until")
            )

        short_episodes_df = self._short.read(
            (period for (period,) in periods), filter_nearby
        )
        return short_episodes_df.unionByName(
            filter_nearby(self.store.snapshot("long_episodes"))
        )
