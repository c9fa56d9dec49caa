"""The command line: ``python -m staylift --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from staylift.errors import InputError, TrainingDataError
from staylift.functions.fields import MISSING_WORDS
from staylift.functions.times import OBSERVATION_END
from staylift.models.boosting import (
    DEFAULT_GRID,
    ROUTINE_GRID,
    TreeSettings,
    build_tree_grid,
)
from staylift.models.policy import apply_saved_policy
from staylift.models.shelf import PolicyRegistry
from staylift.outreach import RunSettings, list_members, run_outreach
from staylift.plans.catalog import jobs
from staylift.session import build_session, create_local_df
from staylift.sources.csv_tables import CsvFormat, load_csv_folder, read_csv_table
from staylift.sources.deliveries import load_deliveries
from staylift.sources.tables import read_holdout_logs, table_path, write_table
from staylift.streaming.file_loader import FileLoader

GRIDS = {"full": DEFAULT_GRID, "routine": ROUTINE_GRID}

# How Spark reports a missing table, and an unreadable value that is met inside a job.
INPUT_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Faults in the user's data are reported in one line, with exit status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staylift").setLevel(logging.INFO)
    try:
        result = options.command(options)
    except (InputError, TrainingDataError, PySparkException) as error:
        if (
            isinstance(error, PySparkException)
            and error.getCondition() not in INPUT_ERROR_CONDITIONS
        ):
            raise
        print(f"staylift: {error}", file=sys.stderr)
        return 1
    if result is not None:
        preview = result.orderBy("rank") if "rank" in result.columns else result
        preview.show(truncate=40)
    return 0


def _run(options: argparse.Namespace) -> DataFrame:
    """Train on one folder of CSV files, then evaluate and rank the members of another."""
    spark = build_session()
    baseline = (
        read_csv_table(spark, options.baseline, "baseline_metrics")
        if options.baseline
        else None
    )
    settings = RunSettings(
        as_of=options.as_of,
        csv=_build_csv_format(options),
        **_get_model_overrides(options),
    )
    return run_outreach(
        spark, options.training, options.holdout, options.output, baseline, settings
    )


def _list(options: argparse.Namespace) -> DataFrame:
    """Rank the members in a folder of CSV files with a saved policy. The roster needs no labels."""
    settings = RunSettings(as_of=options.as_of, csv=_build_csv_format(options))
    return list_members(
        build_session(),
        _resolve_policy_dir(options),
        options.members,
        options.output,
        settings,
    )


def _score(options: argparse.Namespace) -> DataFrame:
    """Score every member in a folder of Parquet tables with a saved policy. The roster needs no labels."""
    spark = build_session()
    roster = spark.read.parquet(table_path(options.tables, options.roster))
    logs = read_holdout_logs(spark, options.tables)
    return apply_saved_policy(
        _resolve_policy_dir(options), roster, logs, options.output, options.as_of
    )


def _load(options: argparse.Namespace) -> DataFrame:
    """Load a tree of delivered CSV files into typed tables, setting faulty lines aside."""
    accepted = load_deliveries(
        build_session(), options.delivery, options.output, options.strict
    )
    return accepted.groupBy("table_name", "is_test").count()


def _convert(options: argparse.Namespace) -> DataFrame:
    """Load a folder of four loosely written CSV files into typed tables, stopping at the first fault."""
    spark = build_session()
    tables = load_csv_folder(
        spark, options.exports, options.output, _build_csv_format(options)
    )
    counts = [(name, rows.count()) for name, rows in tables.items()]
    return create_local_df(spark, counts, "table_name string, count bigint")


def _follow(options: argparse.Namespace) -> DataFrame:
    """Append the CSV files that have landed since the last run to typed tables."""
    loader = FileLoader(build_session(), options.output)
    loader.start(options.landing, options.interval).awaitTermination()
    return loader.read()


def _job(options: argparse.Namespace) -> DataFrame:
    """Run one ready-made job over a folder of Parquet tables, and store its result."""
    job = jobs()[options.name]
    accepted = inspect.signature(job).parameters
    choices = _get_model_overrides(options)
    if refused := choices.keys() - accepted.keys():
        raise InputError(f"{options.name} takes no {' or '.join(sorted(refused))}")
    if "output" in accepted:
        choices["output"] = options.output
    result = job(build_session(), options.tables, **choices)
    return write_table(result, table_path(options.output, options.name))


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _get_model_overrides(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in ("grid", "seed", "top_k")
        if (value := getattr(options, name)) is not None
    }


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        () if options.literal_text else MISSING_WORDS,
        tuple(options.time_format),
        options.single_line,
    )


def _resolve_policy_dir(options: argparse.Namespace) -> str:
    """The policy that was named, or the live one if a folder of versions was."""
    shelf = PolicyRegistry(build_session(), options.policy)
    return (
        options.policy
        if (live := shelf.live_version()) is None
        else shelf.folder_of(live)
    )


def _grid(text: str) -> tuple[TreeSettings, ...]:
    try:
        return GRIDS.get(text) or build_tree_grid(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"give {' or '.join(GRIDS)}, or lists of values as JSON ({error})"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staylift", description="Decide which members to contact so that they stay."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[argparse.Namespace], DataFrame | None],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    run, listing, score, load, convert, follow, job = map(
        add, (_run, _list, _score, _load, _convert, _follow, _job)
    )
    add(_jobs)

    run.add_argument(
        "training",
        help="folder with churn_labels.csv, app_usage.csv, web_visits.csv and claims.csv",
    )
    run.add_argument(
        "holdout", help="folder with the same files, each name starting with test_"
    )
    run.add_argument(
        "--baseline",
        help="CSV file of metric and metric_value to compare the models with",
    )

    for subparser in (listing, score):
        subparser.add_argument(
            "policy",
            help="folder of a saved policy, or of versions of which one is live",
        )
    listing.add_argument(
        "members", help="folder with the four CSV files, each name starting with test_"
    )
    score.add_argument(
        "--roster",
        default="test_churn_labels",
        help="table of member_id and signup_date",
    )

    load.add_argument("delivery", help="folder under which the CSV files lie")
    load.add_argument("--strict", action="store_true", help="stop at a faulty line")

    convert.add_argument(
        "exports",
        help="folder with churn_labels.csv, app_usage.csv, web_visits.csv and claims.csv",
    )

    follow.add_argument("landing", help="folder into which whole CSV files are moved")
    follow.add_argument(
        "--interval",
        help="keep running and look again this often, for example '1 minute'",
    )

    job.add_argument(
        "name",
        choices=jobs(),
        metavar="name",
        help="one of those that 'staylift jobs' lists",
    )

    for subparser in (score, job):
        subparser.add_argument("tables", help="folder of Parquet input tables")
    for subparser in (run, job):
        example = json.dumps(
            {"max_depth": [2, 4], "learning_rate": [0.2], "n_trees": [30]}
        )
        subparser.add_argument(
            "--grid",
            type=_grid,
            help=f"tree settings: full (27), routine (2), or like '{example}'",
        )
        subparser.add_argument(
            "--seed", type=int, help="seed of the folds and the trees"
        )
        subparser.add_argument(
            "--top-k", type=int, help="members to report at either end of the ranking"
        )
    for subparser in (run, listing, convert):
        subparser.add_argument(
            "--literal-text",
            action="store_true",
            help="keep NA, null and the like as text",
        )
        subparser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="such as MM/dd/yyyy; may be repeated",
        )
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="no field spans lines; split large files",
        )
    for subparser in (run, listing, score):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=OBSERVATION_END,
            help="end of observation",
        )
    for subparser in (run, listing, score, load, convert, follow, job):
        subparser.add_argument("output", help="folder to write to")
    return parser
