"""CLI entry point: run ``python -m caseflow <command>`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow import queries
from caseflow.jobs import stages, training
from caseflow.jobs.dashboard import Dashboard
from caseflow.jobs.layout import ProjectLayout
from caseflow.models.duration import ForestSettings
from caseflow.operators.splits import DEFAULT_VALIDATION_FRACTION, HOLDOUT_STRATEGIES
from caseflow.plans.lineage import scratch_tables, set_local_checkpoint_dir
from caseflow.session import build_session
from caseflow.sources.tables import read_output, write_output


def _export_options(args: argparse.Namespace) -> dict:
    return {"multiline": args.multiline, "time_format": args.time_format}


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    stages.run_model_stages(
        spark,
        args.root,
        args.mode,
        args.first_cases,
        holdout=args.holdout,
        val_fraction=args.val_fraction,
        settings=ForestSettings(args.trees, args.max_depth),
        **_export_options(args),
    )


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    stages.reproduce_discovery(
        spark, args.root, args.force, args.first_cases, **_export_options(args)
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = ProjectLayout(args.root)
    dashboard = Dashboard.from_export(spark, layout.raw_export, **_export_options(args))
    if dashboard.is_empty:
        raise ValueError(f"No row in {layout.raw_export} has a valid START and STOP")
    write_output(dashboard.all_figures(), layout.report("dashboard"))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = read_output(spark, args.requests, "table of requests")
    training.score_requests(requests, ProjectLayout(args.root).models, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.state and "root" not in inspect.signature(args.name).parameters:
        raise ValueError(f"The report {args.name.__name__} keeps no state")
    result = (
        args.name(spark, args.tables, root=args.state)
        if args.state
        else args.name(spark, args.tables)
    )
    if args.output:
        write_output(result, args.output)
    else:
        result.show(truncate=60)


def _find_report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    if module_name in {
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    }:
        report = getattr(
            importlib.import_module(f"{queries.__name__}.{module_name}"),
            function_name,
            None,
        )
        if (
            inspect.isfunction(report)
            and "sf_dir" in inspect.signature(report).parameters
        ):
            return report
    raise argparse.ArgumentTypeError(f"{queries.__name__} has no report {name!r}")


def _fraction(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "caseflow", description="Process mining on hospital event logs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    project = argparse.ArgumentParser(add_help=False)
    project.add_argument(
        "root", help="the project folder; the raw export is in its data/raw"
    )
    cohort = argparse.ArgumentParser(add_help=False)
    cohort.add_argument(
        "--first-cases",
        type=int,
        metavar="N",
        help="ingest only the export's first N encounters",
    )
    export = argparse.ArgumentParser(add_help=False, parents=[project])
    export.add_argument(
        "--time-format",
        metavar="PATTERN",
        help="how times are written, like 'MM/dd/yyyy HH:mm'",
    )
    export.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether values may hold line breaks; large files are read faster if not",
    )

    train = commands.add_parser(
        "model",
        parents=[export, cohort],
        help="ingest, build features, train, evaluate",
    )
    train.add_argument(
        "--mode",
        choices=[*stages.MODEL_STAGES, stages.ALL_STAGES],
        default=stages.ALL_STAGES,
    )
    train.add_argument(
        "--holdout",
        choices=list(HOLDOUT_STRATEGIES),
        default="random",
        help="which encounters validate",
    )
    train.add_argument(
        "--val-fraction",
        type=_fraction,
        default=DEFAULT_VALIDATION_FRACTION,
        help="their share",
    )
    train.add_argument(
        "--trees",
        type=int,
        default=ForestSettings.n_trees,
        help="the size of the forest",
    )
    train.add_argument(
        "--max-depth",
        type=int,
        default=ForestSettings.max_depth,
        choices=range(1, 31),
        metavar="1..30",
    )
    train.set_defaults(run=_train)

    discover = commands.add_parser(
        "discover", parents=[export, cohort], help="update the process map and waits"
    )
    discover.add_argument(
        "--force", action="store_true", help="also redo stages that are up to date"
    )
    discover.set_defaults(run=_discover)

    dashboard = commands.add_parser(
        "dashboard", parents=[export], help="store every dashboard figure"
    )
    dashboard.set_defaults(run=_dashboard)

    score = commands.add_parser(
        "score", parents=[project], help="predict durations with the newest model"
    )
    score.add_argument(
        "requests", help="a Parquet table with request_id and procedure_names"
    )
    score.add_argument("output", help="where to store the predictions")
    score.set_defaults(run=_score)

    report = commands.add_parser(
        "report", help="run one report over a folder of Parquet tables"
    )
    report.add_argument(
        "name",
        type=_find_report,
        help="a function of caseflow.queries, like waiting.waiting_summary",
    )
    report.add_argument(
        "tables", help="the folder that holds journey_log.parquet and the other tables"
    )
    report.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    report.add_argument(
        "--state",
        help="where an incremental report keeps its tables, to carry on next time",
    )
    report.set_defaults(run=_report)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    try:
        with tempfile.TemporaryDirectory(
            prefix="caseflow-"
        ) as checkpoint_dir, scratch_tables():
            if spark is None:
                set_local_checkpoint_dir(checkpoint_dir)
            args.run(spark or build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"caseflow: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
