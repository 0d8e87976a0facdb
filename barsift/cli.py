"""Run any job from the command line. Each job's keyword arguments are exposed as CLI options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import DataFrame

from barsift.plans import (
    bars,
    breeding,
    continuous_models,
    deliveries,
    discovery,
    journals,
    logs,
    numeric_rules,
    price_files,
    saved_models,
    scoring,
    search,
    signals,
    training,
    user_models,
    validation,
)
from barsift.runtime import build_session
from barsift.streaming import bars as bar_streams
from barsift.streaming import results as result_streams

_JOB_MODULES = (
    discovery,
    deliveries,
    price_files,
    bars,
    signals,
    search,
    training,
    continuous_models,
    numeric_rules,
    validation,
    saved_models,
    scoring,
    user_models,
    journals,
    logs,
    breeding,
    bar_streams,
    result_streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    job = get_jobs()[args.job]
    result_df = job(
        build_session(args.master), args.data_dir, **_build_job_kwargs(job, args)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsift", description="Find and judge trading rules on intraday bars."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        for parameter in _get_optional_parameters(job):
            if is_dataclass(parameter.default):
                _add_dataclass_options(subparser, parameter.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_dataclass_options(
    parser: argparse.ArgumentParser, config: object, prefix: str = ""
) -> None:
    """Add an option for each dataclass field. Options of a nested dataclass are prefixed with its field name."""
    for field in fields(config):
        default = getattr(config, field.name)
        if is_dataclass(default):
            _add_dataclass_options(parser, default, f"{prefix}{field.name}_")
        else:
            _add_option(parser, prefix + field.name, field.type, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is tuple:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": option_type if option_type in (int, float) else str}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    def apply_overrides(config: object, prefix: str) -> object:
        values = {}
        for field in fields(config):
            name = prefix + field.name
            default = getattr(config, field.name)
            values[field.name] = (
                apply_overrides(default, f"{name}_")
                if is_dataclass(default)
                else getattr(args, name)
            )
        return replace(config, **values)

    def resolve_value(param: inspect.Parameter) -> object:
        return (
            apply_overrides(param.default, "")
            if is_dataclass(param.default)
            else getattr(args, param.name)
        )

    return {param.name: resolve_value(param) for param in _get_optional_parameters(job)}
