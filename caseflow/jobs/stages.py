"""Pipeline entry points that run several jobs in order under one project directory.

Stages exchange data only through stored files, so each can be run on its own or resumed after an interruption.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from caseflow import __version__
from caseflow.functions.grouping import CLINICAL_RULES, ActivityRule
from caseflow.jobs import discovery, training
from caseflow.jobs.ingest import ingest_export
from caseflow.jobs.layout import ProjectLayout
from caseflow.models.duration import ForestSettings
from caseflow.operators.splits import DEFAULT_VALIDATION_FRACTION
from caseflow.sources.folders import create_marker, exists, is_write_complete, reading

logger = logging.getLogger(__name__)

MODEL_STAGES = ("ingest", "features", "train", "evaluate")
ALL_STAGES = "all"
MODEL_METRICS_REPORT = "model_metrics"


def run_model_stages(
    spark: SparkSession,
    root: str,
    mode: str = ALL_STAGES,
    first_cases: int | None = None,
    multiline: bool = True,
    time_format: str | None = None,
    holdout: str = "random",
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    settings: ForestSettings = ForestSettings(),
) -> training.ModelEvaluation | None:
    """Run one of the ``MODEL_STAGES``, or all in order. Return the evaluation if that stage ran.

    Options are passed through to ``ingest_export`` and ``training.train``.
    """
    if mode not in (*MODEL_STAGES, ALL_STAGES):
        raise ValueError(
            f"The mode must be one of {', '.join(MODEL_STAGES)} or {ALL_STAGES}, not {mode!r}"
        )
    layout = ProjectLayout(root)
    if mode in ("ingest", ALL_STAGES):
        ingest_export(
            spark,
            layout.raw_export,
            layout.event_log,
            first_cases,
            multiline,
            time_format,
        )
    if mode in ("features", ALL_STAGES):
        training.build_features_from_csv(spark, layout.event_log, layout.features)
    if mode in ("train", ALL_STAGES):
        training.train(
            spark, layout.features, layout.models, holdout, settings, val_fraction
        )
    if mode in ("evaluate", ALL_STAGES):
        return training.evaluate(
            spark, layout.features, layout.models, layout.report(MODEL_METRICS_REPORT)
        )
    return None


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Fingerprint the files at ``paths`` by name, size and modification time, without reading their contents."""
    files = spark.read.format("binaryFile").load(list(paths))
    return tuple(
        files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


@dataclass(frozen=True)
class _Stage:
    name: str
    source: str
    outputs: Sequence[str]
    settings: object
    work: Callable[[], None]


def _run_if_stale(spark: SparkSession, root: str, stage: _Stage, force: bool) -> bool:
    """Run a stage if forced or if no completion marker matches its current state. Return whether it ran.

    The marker is written only after the stage succeeds. Its name includes a hash of the package version, the stage
    settings, and the source and output fingerprints.
    """
    with reading(spark, f"input of the {stage.name} stage", stage.source):
        input_state = (
            __version__,
            stage.settings,
            _fingerprint_files(spark, [stage.source]),
        )

    def get_marker_path() -> str:
        digest = hashlib.sha256(
            repr((input_state, _fingerprint_files(spark, stage.outputs))).encode()
        ).hexdigest()
        return f"{root}/_receipts/{stage.name}-{digest}"

    if (
        not force
        and all(is_write_complete(spark, output) for output in stage.outputs)
        and exists(spark, get_marker_path())
    ):
        logger.info("The %s stage is up to date", stage.name)
        return False
    stage.work()
    create_marker(spark, get_marker_path())
    logger.info("The %s stage has run", stage.name)
    return True


def reproduce_discovery(
    spark: SparkSession,
    root: str,
    force: bool = False,
    first_cases: int | None = None,
    rules: Sequence[ActivityRule] = CLINICAL_RULES,
    multiline: bool = True,
    time_format: str | None = None,
) -> list[str]:
    """Bring the event log and discovery reports up to date with the raw export; return the stages that ran."""
    layout = ProjectLayout(root)
    ingest_stage = _Stage(
        "ingest",
        source=layout.raw_export,
        outputs=[layout.event_log],
        settings=(first_cases, multiline, time_format),
        work=lambda: ingest_export(
            spark,
            layout.raw_export,
            layout.event_log,
            first_cases,
            multiline,
            time_format,
        ),
    )
    discovery_stage = _Stage(
        "discovery",
        source=layout.event_log,
        outputs=[layout.report(name) for name in discovery.REPORTS],
        settings=tuple(rules),
        work=lambda: discovery.write_all_reports(
            spark, layout.event_log, layout.reports, rules
        ),
    )
    return [
        stage.name
        for stage in (ingest_stage, discovery_stage)
        if _run_if_stale(spark, root, stage, force)
    ]
