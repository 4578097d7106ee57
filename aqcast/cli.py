"""Command-line interface: ``python -m aqcast JOB --input FOLDER [--output FOLDER] [settings]``.

Settings are written as TOML and passed to the job as keyword arguments.
"""

import argparse
import importlib
import inspect
import pkgutil
import tomllib
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, time, timedelta
from pathlib import Path
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from aqcast import plans, streaming
from aqcast.plans.learning import load_fitted_model
from aqcast.session import build_session
from aqcast.sources.store import Store

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _is_job(function)
    }


def find_jobs() -> dict[str, Job]:
    """Discover the batch and streaming jobs of the air-quality service."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _typed(value: object, hint: object, default: object = None) -> object:
    """Coerce a TOML value to the type ``hint``. For a dataclass, override only the given fields."""
    if isinstance(hint, UnionType):
        if value == "none":
            return None
        hint = next(
            option for option in typing.get_args(hint) if option is not NoneType
        )
    if is_dataclass(hint):
        fields = _coerce_arguments(
            hint, value, lambda name: getattr(default, name, None)
        )
        return replace(default, **fields) if is_dataclass(default) else hint(**fields)
    if typing.get_origin(hint) is Mapping:
        return {
            key: _typed(item, typing.get_args(hint)[1]) for key, item in value.items()
        }
    if typing.get_origin(hint) is tuple:
        type_args = typing.get_args(hint)
        return tuple(
            map(
                _typed,
                value,
                [type_args[0]] * len(value) if type_args[-1] is ... else type_args,
            )
        )
    if hint is timedelta:
        return timedelta(**value)
    if hint is datetime and type(value) is date:
        return datetime.combine(value, time())
    return float(value) if hint is float else value


def _coerce_arguments(
    target: Callable, settings: Mapping, get_default: Callable[[str], object]
) -> dict:
    hints = typing.get_type_hints(target)
    if unknown := settings.keys() - hints.keys():
        raise ValueError(
            f"{target.__name__} has no setting {', '.join(sorted(unknown))}"
        )
    return {
        name: _typed(value, hints[name], get_default(name))
        for name, value in settings.items()
    }


def _deep_merge(base: dict, overrides: dict) -> dict:
    nested = {
        name: _deep_merge(base[name], value)
        for name, value in overrides.items()
        if isinstance(value, dict) and isinstance(base.get(name), dict)
    }
    return {**base, **overrides, **nested}


def build_job_arguments(job: Job, toml_documents: Sequence[str]) -> dict:
    """Build a job's keyword arguments from TOML documents. Later documents take precedence."""
    settings = {}
    for document in toml_documents:
        settings = _deep_merge(settings, tomllib.loads(document))
    parameters = inspect.signature(job).parameters
    return _coerce_arguments(job, settings, lambda name: parameters[name].default)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aqcast", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        settings = list(inspect.signature(job).parameters)[2:]
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=f"settings: {', '.join(settings) or 'none'}",
        )
        subparser.add_argument("--input", required=True, help="folder of the input")
        subparser.add_argument(
            "--output", help="folder for the job's tables and its result"
        )
        subparser.add_argument("--settings", type=Path, help="TOML file of settings")
        subparser.add_argument(
            "--set", action="append", default=[], help="one setting, as TOML"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "model" in settings:
            subparser.add_argument(
                "--fitted", help="use the coefficients saved in this folder"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and save its result to ``results/JOB`` under ``--output``, or show it if unset."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    parameters = inspect.signature(job).parameters
    try:
        file_settings = [options.settings.read_text()] if options.settings else []
        arguments = build_job_arguments(job, [*file_settings, *options.set])
        inspect.signature(job).bind(None, options.input, **arguments)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    if options.output and "output_dir" in parameters:
        arguments["output_dir"] = options.output

    spark = build_session(options.master)
    if fitted_dir := getattr(options, "fitted", None):
        base_model = arguments.get("model", parameters["model"].default)
        arguments["model"] = load_fitted_model(spark, fitted_dir, base_model)
    result_df = job(spark, options.input, **arguments)
    if options.output:
        store = Store(spark, options.output)
        store.save(f"results/{options.job}", result_df)
        print(store.latest(f"results/{options.job}"))
    else:
        result_df.show()
