"""Command-line interface: ``python -m creditloom <job> ...``, with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import InputError
from creditloom.operators.training import Boosting
from creditloom.plans.modelling import (
    evaluation,
    production,
    scorecard,
    scoring,
    training,
)
from creditloom.plans.preparation import features, segments, signals
from creditloom.plans.reporting import lending, policy, portfolio
from creditloom.plans.warehousing import loading, runs, updates
from creditloom.runtime import build_session
from creditloom.sources.outputs import OutputFolder
from creditloom.streaming import applications, readings, signal_files, tiers

JOB_MODULES = (
    *(signals, features, segments),
    *(scorecard, training, scoring, evaluation, production),
    *(loading, runs, updates),
    *(lending, policy, portfolio),
    *(signal_files, readings, applications, tiers),
)


class _NamedValues(argparse.Action):
    """Parse NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{self.dest} must be given as NAME=LOCATION")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# argparse options by job parameter type. Parameters of any other type keep their defaults.
ARGUMENT_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[Any]: {"nargs": "*"},
    Mapping[str, str]: {"nargs": "+", "action": _NamedValues},
}

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` first, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands generated from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "creditloom", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-in", metavar="DIR", help="save the result as DIR/<job>"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    if hint is Boosting:
        for field in fields(Boosting):
            _add_option(parser, field.name, field.default, **ARGUMENT_TYPES[field.type])
        return
    kwargs = (
        {"choices": get_args(hint)}
        if get_origin(hint) is Literal
        else ARGUMENT_TYPES.get(hint)
    )
    if kwargs is None:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        _add_option(parser, parameter.name, parameter.default, **kwargs)


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: Any, **how: Any
) -> None:
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(
        f"--{_to_kebab_case(name)}", default=default, help=help_text, **how
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the first rows of its result. Return exit status 1 on invalid input."""
    args = vars(build_parser().parse_args(argv))
    job = args["job"]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: args[name] for name in parameters if name in args}
    if "boosting" in parameters:
        job_kwargs["boosting"] = Boosting(
            **{f.name: args[f.name] for f in fields(Boosting)}
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = job(spark, **job_kwargs)
    except InputError as error:
        print(f"creditloom: {error}", file=sys.stderr)
        return 1
    if args["save_in"]:
        result_df = OutputFolder(spark, args["save_in"]).publish(
            job.__name__, result_df
        )
    result_df.show(args["show"], truncate=40)
    return 0
