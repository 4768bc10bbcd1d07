"""Command-line interface, run with ``python -m panelrisk <command>`` or ``spark-submit``."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession

from panelrisk.plans import stages
from panelrisk.queries import (
    cohort,
    correlation,
    errors,
    evaluation,
    ingestion,
    preparation,
    profiling,
    scoring,
    short_runs,
    streams,
    training,
)
from panelrisk.session import build_session
from panelrisk.settings import SECTIONS, Settings, load_settings
from panelrisk.sources.models import SERVING_MODEL, load_model
from panelrisk.sources.tables import set_column_mapping
from panelrisk.streaming.files import watch_folders

_QUERY_MODULES = (
    ingestion,
    cohort,
    profiling,
    correlation,
    preparation,
    training,
    short_runs,
    evaluation,
    errors,
    scoring,
    streams,
)

# Maps the type of a query's ``settings`` argument to its section in the parameter file.
_SECTION_NAMES = {section: name for name, section in SECTIONS.items()}

_OPTION_HELP = {
    "output": "the folder for written files; by default a new one under spark.checkpoint.dir",
    "settings": "a parameter file with the settings, the seed and the output folder",
    "model_location": "a serving folder, a saved model or a registry; by default the tables' own",
    "every": "keep running with this interval, such as '1 minute'",
}


def all_queries() -> Iterator[Callable]:
    """Yield every public function defined in the query modules."""
    for module in _QUERY_MODULES:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def _get_query_options(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _load_settings(spark: SparkSession, path: str) -> Settings:
    settings = load_settings(path)
    set_column_mapping(spark, settings.columns)
    logging.getLogger("panelrisk").setLevel(settings.log_level)
    return settings


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    executed = stages.run_stages(spark, _load_settings(spark, args.params), args.stage)
    print(f"Ran {', '.join(executed)}" if executed else "Everything is up to date")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _load_settings(spark, args.params)
    if not settings.input.folders:
        raise ValueError(f"{args.params} names no hospital folders to watch")
    output_path = f"{settings.output}/live_panel"
    watch_folders(
        spark, settings.input.folders, output_path, args.every
    ).awaitTermination()


def _show_model(spark: SparkSession, args: argparse.Namespace) -> None:
    model = load_model(spark, args.location, args.name)
    summary = {"name": model.name, "kind": model.kind, "threshold": model.threshold}
    print(
        json.dumps({**summary, "features": model.features, **model.metadata}, indent=2)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {option.name: option for option in _get_query_options(args.query)}
    kwargs = {
        name: getattr(args, name) for name in options if getattr(args, name) is not None
    }
    if "settings" in kwargs:
        settings = _load_settings(spark, kwargs["settings"])
        kwargs["settings"] = getattr(
            settings, _SECTION_NAMES[options["settings"].annotation]
        )
        kwargs = {
            "seed": settings.seed,
            "output": f"{settings.output}/{args.query.__name__}",
        } | kwargs
    result_df = args.query(spark, args.data_dir, **kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.set_defaults(action=_query, query=query)
    parser.add_argument("data_dir", help="the folder of tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=50, help="rows to print"
    )
    for option in _get_query_options(query):
        flag = "--" + option.name.replace("_", "-")
        option_type, *_ = typing.get_args(option.annotation) or (option.annotation,)
        if option_type in _SECTION_NAMES:
            flag, kwargs = "--params", {"metavar": "FILE"}
        elif option_type in (str, int, float):
            kwargs = {"type": option_type}
        else:
            kwargs = {
                "nargs": "+",
                "metavar": "A,B",
                "type": lambda pair: tuple(pair.split(",")),
            }
        parser.add_argument(
            flag, dest=option.name, help=_OPTION_HELP.get(option.name), **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with ``run``, ``watch`` and ``model`` subcommands, plus one per query."""
    parser = argparse.ArgumentParser(
        prog="panelrisk", description="Sepsis early warning on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    run_parser = subparsers.add_parser(
        "run", help="Brings the stages from files to a model up to date."
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("params", help="the parameter file")
    run_parser.add_argument(
        "--stage", choices=list(stages.STAGES), help="stop after this stage"
    )

    watch_parser = subparsers.add_parser(
        "watch", help="Loads files from hospital folders as they land."
    )
    watch_parser.set_defaults(action=_watch)
    watch_parser.add_argument("params", help="the parameter file")
    watch_parser.add_argument("--every", help=_OPTION_HELP["every"])

    model_parser = subparsers.add_parser(
        "model", help="Checks that a model loads, and describes it."
    )
    model_parser.set_defaults(action=_show_model)
    model_parser.add_argument(
        "location", help="a serving folder, a saved model or a registry"
    )
    model_parser.add_argument(
        "--name", default=SERVING_MODEL, help="the model to take from a registry"
    )

    for query in all_queries():
        docstring = inspect.getdoc(query)
        help_kwargs = {"help": docstring.splitlines()[0], "description": docstring}
        _add_query_arguments(
            subparsers.add_parser(query.__name__, **help_kwargs), query
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelrisk").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
