"""Risk factors for long stays: procedures, repeated procedures and off-hours arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from caseflow.functions.calendar import event_date, is_weekend, time_of_day
from caseflow.functions.columns import int_divide
from caseflow.functions.holidays import is_holiday
from caseflow.operators.cases import get_positive_duration_cases
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import OrderedGroups, group_aggregate, position

FACTOR_COLUMNS = ["kind", "factor"]


def _build_case_factors(case_activities: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per case and factor, with the case's ``rank`` and ``duration_min``."""
    start_column = "encounter_start"
    arrival_conditions = {
        "night": time_of_day(start_column) == "night",
        "weekend": is_weekend(start_column),
        "holiday": is_holiday(event_date(start_column)),
    }
    arrival_labels = explode(
        array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in arrival_conditions.items()
                )
            )
        )
    )
    factor_kinds = explode(
        when(col("n") > 1, lit(["has", "repeats"])).otherwise(lit(["has"]))
    )
    activity_factors = case_activities.join(cases, "case_id").select(
        factor_kinds, "activity", "rank", "duration_min"
    )
    arrival_factors = cases.select(
        lit("arrival"), arrival_labels, "rank", "duration_min"
    )
    return activity_factors.union(arrival_factors).toDF(
        *FACTOR_COLUMNS, "rank", "duration_min"
    )


def _median_ranks(n: Column) -> list[Column]:
    return [int_divide(n + 1, 2), int_divide(n + 2, 2)]


def compare_long_stay_factors(events: DataFrame, percentile: int = 90) -> DataFrame:
    """Compare cases with and without each factor by median duration and risk of exceeding the duration percentile.

    Cases are ranked by duration once. The r-th shortest case without a factor has global rank r plus the number of
    preceding cases with that factor, so the unexposed group never has to be materialized.
    """
    time_bounds = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    case_activities = materialize(
        events.groupBy("case_id", "activity").agg(count("*").alias("n"), *time_bounds)
    )
    by_duration = OrderedGroups.of(
        materialize(get_positive_duration_cases(case_activities)),
        [],
        ["duration_min", "case_id"],
    )
    cases = materialize(by_duration.with_columns(rank=position()).result)
    total_cases = cases.count()
    rank = col("rank")
    n_cases = col("n_cases")
    n_long = col("n_long")

    # No interpolation is needed: no duration lies between the percentile and the largest duration at or below it.
    threshold = (
        cases.filter(rank == percentile * (total_cases - 1) // 100 + 1)
        .agg(F.max("duration_min"))
        .first()[0]
    )
    is_long_stay = col("duration_min") > lit(threshold).cast("double")
    total_long_stays = cases.filter(is_long_stay).count()

    case_factors = OrderedGroups.of(
        materialize(_build_case_factors(case_activities, cases)),
        FACTOR_COLUMNS,
        ["rank"],
    )
    case_factors = case_factors.with_columns(
        own_rank=position(), n_cases=group_aggregate(F.sum, lit(1))
    ).result
    exposed_ranks = (
        F.max(when(col("own_rank") == median_rank, rank))
        for median_rank in _median_ranks(n_cases)
    )
    unexposed_ranks = (
        median_rank + count_if(rank - col("own_rank") < median_rank)
        for median_rank in _median_ranks(total_cases - n_cases)
    )
    factors = case_factors.filter(n_cases < total_cases).groupBy(
        *FACTOR_COLUMNS, "n_cases"
    )
    factors = factors.agg(
        count_if(is_long_stay).alias("n_long"),
        array(*exposed_ranks, *unexposed_ranks).alias("middles"),
    )
    median_rank_lookup = factors.select(
        *FACTOR_COLUMNS,
        "n_cases",
        "n_long",
        posexplode("middles").alias("place", "rank"),
    )

    unexposed_risk = (total_long_stays - n_long) / (total_cases - n_cases)
    return (
        join_lookup(cases.select("rank", "duration_min"), median_rank_lookup, ["rank"])
        .groupBy(*FACTOR_COLUMNS, "n_cases", "n_long")
        .agg(
            try_divide(n_long / n_cases, unexposed_risk).alias("risk_ratio"),
            avg(when(col("place") < 2, col("duration_min"))).alias("median_min"),
            avg(when(col("place") >= 2, col("duration_min"))).alias("other_median_min"),
        )
    )
