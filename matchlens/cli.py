"""The command line: ``python -m matchlens <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from matchlens.errors import ModelError, OutputExistsError, TrainingDataError
from matchlens.operators import tuning
from matchlens.plans import (
    collection,
    datasets,
    evaluation,
    exploration,
    ingest,
    players,
    service,
    streams,
    training,
)
from matchlens.session import build_session
from matchlens.sources.reports import ReportStore
from matchlens.sources.tables import SCHEMAS
from matchlens.sources.training_files import read_training_documents
from matchlens.workspace import require_unused_path

_PLAN_MODULES = (
    ingest,
    collection,
    players,
    service,
    datasets,
    training,
    evaluation,
    exploration,
    streams,
)
_UNSUPPORTED_OPTION_MESSAGES = {
    "output": "writes nothing of its own; use --result to keep its rows",
    "scope": "takes no names or stored inputs",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the plans that need only a session and the folder of the tables."""

    def needs_only_tables(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [each.name for each in parameters if each.default is each.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for plan in _PLAN_MODULES
        for name, function in inspect.getmembers(plan, inspect.isfunction)
        if function.__module__ == plan.__name__
        and not name.startswith("_")
        and needs_only_tables(function)
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_jobs()[args.job](spark, args.data, **_job_options(args))


def _job_options(args: argparse.Namespace) -> dict[str, object]:
    """The options that were given, under the names of the jobs' parameters."""
    scope = players.Scope(args.name, args.players, args.participants, args.baseline)
    return ({"output": args.output} if args.output else {}) | (
        {"scope": scope} if scope != players.Scope() else {}
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return collection.import_match_folder(
        spark, args.data, args.archive, args.folder, args.platform
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ReportStore(spark, args.output).locations()


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {
        field.name: getattr(args, field.name)
        for field in fields(collection.CollectorOptions)
    }
    return collection.collect_matches(
        spark, args.data, args.archive, collection.CollectorOptions(**options)
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def read(path: str) -> DataFrame:
        if args.format == "parquet":
            return spark.read.schema(SCHEMAS["normal_documents"]).parquet(path)
        return read_training_documents(
            spark,
            path,
            multi_line={"jsonl": False, "json-value": True}.get(args.format),
        )

    candidates = tuning.draw_candidates(args.candidates)
    return training.train_from_documents(
        read(args.normal), read(args.banned), args.output, candidates
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return players.player_risk_summary(spark, args.data, args.models)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_jobs()[args.job](
        spark, args.data, output=args.output, landing=args.landing
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlens", description="Find abusive players in match logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def command(
        name: str, action: Callable, purpose: str, reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(action=action)
        added.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        if reads_tables:
            added.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return added

    run = command("run", _run, "run one job with its default settings")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--output", help="where a job that writes files, tables or models puts them"
    )
    run.add_argument(
        "--name",
        nargs=2,
        action="append",
        metavar=("PLATFORM", "NAME"),
        help="analyse this player",
    )
    run.add_argument(
        "--players", help="output of current_players, to read instead of the responses"
    )
    run.add_argument(
        "--participants",
        help="output of match_participants, to read instead of the responses",
    )
    run.add_argument("--baseline", help="folder of CSV files to rank against")

    take_over = command(
        "import", _import, "take over a folder of match files as an archive"
    )
    take_over.add_argument(
        "--folder", required=True, help="one file per match, named by its id and .json"
    )
    take_over.add_argument(
        "--platform", required=True, choices=collection.CHOICES["platform"]
    )
    take_over.add_argument(
        "--archive", required=True, help="folder in which the archive grows"
    )

    reports = command(
        "reports",
        _reports,
        "list the current report of each player and model",
        reads_tables=False,
    )
    reports.add_argument(
        "--output", required=True, help="the output folder of export_requested_reports"
    )

    collect = command(
        "collect", _collect, "store new matches of a leaderboard's players"
    )
    collect.add_argument(
        "--archive", required=True, help="folder in which the archive grows"
    )
    for field in fields(collection.CollectorOptions):
        flag = "--" + field.name.replace("_", "-")
        collect.add_argument(
            flag,
            type=field.type,
            default=field.default,
            choices=collection.CHOICES.get(field.name),
        )

    train = command(
        "train", _train, "tune, evaluate and save a detector", reads_tables=False
    )
    train.add_argument("--normal", required=True, help="documents of normal players")
    train.add_argument("--banned", required=True, help="documents of banned players")
    train.add_argument(
        "--format", choices=("json", "json-value", "jsonl", "parquet"), default="json"
    )
    train.add_argument(
        "--candidates", type=int, default=tuning.CANDIDATES, help="grid points to try"
    )
    train.add_argument(
        "--output", required=True, help="new folder for the model and its evaluation"
    )

    summarize = command("summarize", _summarize, "give the verdict on every player")
    summarize.add_argument(
        "--models",
        help="folder of two saved detectors, boosted and forest, to use for scoring",
    )

    follow = command(
        "follow",
        _follow,
        "process the files that reached a landing folder since the last call",
    )
    follow.add_argument(
        "job",
        choices=[
            name
            for name, job in discover_jobs().items()
            if job.__module__ == streams.__name__
        ],
    )
    follow.add_argument(
        "--landing", required=True, help="folder into which Parquet files are delivered"
    )
    follow.add_argument(
        "--output", required=True, help="folder for the job's tables and its progress"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = (
            f"{name:28} {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in discover_jobs().items()
        )
        print("".join(lines), end="")
        return
    if args.command == "run":
        for option in (
            _job_options(args).keys()
            - inspect.signature(discover_jobs()[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} {_UNSUPPORTED_OPTION_MESSAGES[option]}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchlens").setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.result:
            require_unused_path(spark, args.result)
        result = args.action(spark, args)
    except (
        FileNotFoundError,
        ModelError,
        OutputExistsError,
        TrainingDataError,
    ) as error:
        parser.exit(1, f"matchlens: {error}\n")
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)
