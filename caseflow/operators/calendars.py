"""Build holiday calendar tables and flag rows that start on a holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, make_date, sequence, year

from caseflow.functions.calendar import event_date
from caseflow.functions.columns import coalesce_zero
from caseflow.functions.holidays import is_holiday
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize


def get_log_years(log: DataFrame, time_column: str = "start_ts") -> DataFrame:
    """Return each distinct non-null ``year`` in ``time_column``."""
    return (
        log.select(year(event_date(time_column)).alias("year"))
        .filter(col("year").isNotNull())
        .distinct()
    )


def build_holiday_calendar(years: DataFrame) -> DataFrame:
    """Return every US and Massachusetts ``holiday_date`` in the given years."""
    year_start, year_end = (
        make_date("year", lit(month), lit(day)) for month, day in ((1, 1), (12, 31))
    )
    return years.select(
        explode(sequence(year_start, year_end)).alias("holiday_date")
    ).filter(is_holiday("holiday_date"))


def count_rows_by_holiday(log: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) that start on each holiday in the years covered by the log."""
    daily_counts = materialize(
        log.groupBy(event_date("start_ts").alias("holiday_date")).agg(
            count("*").alias("n_rows")
        )
    )
    holidays = build_holiday_calendar(get_log_years(daily_counts, "holiday_date"))
    return holidays.join(daily_counts, "holiday_date", "left").withColumn(
        "n_rows", coalesce_zero("n_rows")
    )


def flag_holidays(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``start_date`` and ``is_holiday``, using a ``holiday_date`` lookup table if given, or the built-in rules."""
    with_date = df.withColumn("start_date", event_date("start_ts"))
    if calendar is None:
        return with_date.withColumn("is_holiday", is_holiday("start_date"))
    holidays = calendar.select(
        col("holiday_date").alias("start_date"), lit(True).alias("is_holiday")
    ).distinct()
    return join_lookup(with_date, holidays, ["start_date"], "left").withColumn(
        "is_holiday", col("is_holiday").isNotNull()
    )
