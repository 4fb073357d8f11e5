"""Forecasts for in-progress encounters, using models that are trained once and saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.models.forecasts import Forecaster, build_context_features
from caseflow.models.registry import has_model
from caseflow.operators.conformance import closing_activities
from caseflow.plans.joins import LookupTable, join_lookup
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.tables import write_output


@scratch_tables()
def forecast_running_cases(
    events: DataFrame, standard: DataFrame, models: str, forecasts_path: str
) -> DataFrame:
    """Overwrite the forecasts with one row for the last event of each running case, and return the written table.

    A case is complete if its last event is a valid end activity in the care standard. The latest models in ``models``
    are used, regardless of which log they were trained on. If none exist, they are trained on this log's completed
    cases. They are saved only if one of those cases has at least two events; otherwise a later run retrains them.
    """
    spark = events.sparkSession
    features = materialize(build_context_features(events))
    end_activities = LookupTable(closing_activities(standard), ["activity"])
    last_events = features.filter(col("next_activity").isNull())
    if has_model(spark, models):
        forecaster = Forecaster.load(spark, models)
    else:
        completed_cases = end_activities.matching(last_events).select("case_id")
        training_data = join_lookup(features, completed_cases, ["case_id"], "left_semi")
        forecaster = Forecaster.learn(training_data)
        if not training_data.filter(col("step_no") > 1).isEmpty():
            forecaster = forecaster.save(models)
    forecasts = forecaster.predict(
        materialize(end_activities.join(last_events, "left_anti"))
    )
    case_columns = "case_id", col("step_no").alias("n_events"), "seq", "activity"
    prediction_columns = (
        "predicted_activity",
        "predicted_wait_min",
        "predicted_remaining_min",
    )
    return write_output(
        forecasts.select(*case_columns, *prediction_columns), forecasts_path
    )
