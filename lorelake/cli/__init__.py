"""Command-line interface, invoked with ``python -m lorelake <job> ...`` or through spark-submit.

The exit code is 1 if a data quality check fails and 2 for invalid arguments.
"""

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lorelake.cli.jobs import JOBS
from lorelake.errors import GateError
from lorelake.session import build_session
from lorelake.sources.tables import Tables
from lorelake.storage.formats import FORMATS
from lorelake.storage.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    job_fn = JOBS[args.job]

    def resolve_argument(parameter: inspect.Parameter):
        param_type = _unwrap_parameter_type(parameter)
        value = getattr(args, parameter.name, spark)
        return (
            param_type(spark, value)
            if param_type in (Tables, TableStore) and value is not None
            else value
        )

    try:
        result = job_fn(
            *map(resolve_argument, inspect.signature(job_fn).parameters.values())
        )
    except argparse.ArgumentTypeError as exc:
        parser.error(str(exc))
    except GateError as exc:
        print(f"FAILED: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and args.save:
        FORMATS[args.format].writer(result).save(args.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lorelake", description="Knowledge-mart jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_fn in JOBS.items():
        signature = inspect.signature(job_fn)
        docstring = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                help="write the whole result to this new folder instead of previewing it",
            )
            subparser.add_argument("--format", choices=FORMATS, default="parquet")
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = _unwrap_parameter_type(parameter)
    if param_type is bool:
        return {"action": "store_true"}
    return {
        "type": {date: date.fromisoformat, int: int, float: float}.get(
            param_type, _text
        ),
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
    }


def _text(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _unwrap_parameter_type(parameter: inspect.Parameter) -> type:
    """Return ``T`` for a parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    return next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
