"""Dashboard data, pre-aggregated in one pass over the export so that subsequent queries are cheap."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.calendar import ALL_DAY, ALL_WEEKS
from caseflow.operators import arrivals
from caseflow.plans.lineage import materialize
from caseflow.sources.csv_files import read_arrivals

logger = logging.getLogger(__name__)


class Dashboard:
    """Dashboard metrics, filtered by time of day (``all``, ``day`` or ``night``) and week label."""

    def __init__(self, raw: DataFrame, time_format: str | None = None):
        self._hours = materialize(
            arrivals.hourly_totals(arrivals.parse_arrivals(raw, time_format))
        )
        self.is_empty = self._hours.isEmpty()
        if self.is_empty:
            logger.warning(
                "No row of the export has a valid start and stop time, so every figure is empty"
            )

    @classmethod
    def from_export(
        cls,
        spark: SparkSession,
        export_path: str,
        multiline: bool = True,
        time_format: str | None = None,
    ) -> Dashboard:
        """Read the semicolon-separated export at ``export_path``; see ``ingest_export`` for the options."""
        return cls(read_arrivals(spark, export_path, multiline=multiline), time_format)

    def _selected(self, day_part: str, week: str = ALL_WEEKS) -> DataFrame:
        return arrivals.filter_week(
            arrivals.filter_time_of_day(self._hours, day_part), week
        )

    def weeks(self, day_part: str = ALL_DAY) -> DataFrame:
        """Return the sorted weeks that have events at the given time of day."""
        return arrivals.available_weeks(self._selected(day_part))

    def total(self, day_part: str = ALL_DAY, week: str = ALL_WEEKS) -> DataFrame:
        """Count the events that match the filters."""
        return arrivals.event_total(self._selected(day_part, week))

    def by_weekday(self, day_part: str = ALL_DAY) -> DataFrame:
        """Return the mean procedure duration per day of the week, across all weeks."""
        return arrivals.mean_by_weekday(self._selected(day_part))

    def by_day(self, day_part: str = ALL_DAY, week: str | None = None) -> DataFrame:
        """Return the mean procedure duration per date in ``week`` (default: the busiest week for ``day_part``)."""
        hourly_totals = self._selected(day_part)
        return arrivals.mean_by_day(
            hourly_totals, week or arrivals.busiest_week(hourly_totals) or ALL_WEEKS
        )

    def by_hour(self, day_part: str = ALL_DAY, week: str = ALL_WEEKS) -> DataFrame:
        """Return the mean procedure duration per hour of the day, compared with the target."""
        return arrivals.mean_by_hour(self._selected(day_part, week))

    def all_figures(self) -> DataFrame:
        """Precompute all metrics for every filter combination, so that a front end only needs lookups."""
        return arrivals.all_figures(self._hours)
