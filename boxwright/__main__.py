"""Run a built-in job from the command line: ``python -m boxwright JOB DATA_DIR``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from boxwright.jobs import (
    evaluation,
    exported,
    inference,
    ingestion,
    learning,
    pictures,
    preparation,
    streams,
    workflow,
)
from boxwright.session import build_session

JOB_MODULES = (
    ingestion,
    preparation,
    pictures,
    exported,
    inference,
    evaluation,
    learning,
    streams,
    workflow,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs into the job's keyword arguments. A dotted name sets a nested config field."""
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    options = {}
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        name, *fields = path.split(".")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes {', '.join(defaults) or 'none'}"
            )
        options[name] = _replace_nested_field(
            options.get(name, defaults[name]), fields, _parse_value(raw_value)
        )
    return options


def _parse_value(raw_value: str) -> object:
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
    return tuple(value) if isinstance(value, list) else value


def _replace_nested_field(
    config: object, fields: Sequence[str], value: object
) -> object:
    if not fields:
        return value
    if not (dataclasses.is_dataclass(config) and fields[0] in vars(config)):
        raise ValueError(f"{type(config).__name__} has no setting {fields[0]!r}")
    return dataclasses.replace(
        config,
        **{
            fields[0]: _replace_nested_field(
                getattr(config, fields[0]), fields[1:], value
            )
        },
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    summaries = "\n".join(
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "boxwright",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the standard tables"
    )
    parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output=DIR or batches.size=16",
    )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to a new Parquet table instead of showing it",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_intermixed_args(argv)
    try:
        options = parse_job_options(jobs[args.job], args.options)
    except ValueError as exc:
        parser.error(str(exc))

    # Enable INFO logging to report output paths.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("boxwright").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    main()
