"""What all ready-made jobs have in common."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from provender.functions.amounts import decimals_to_doubles
from provender.toolkit.workspace import new_staging_path

Arguments = ParamSpec("Arguments")

# Every job by its name, for the command line.
JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """List a function in ``JOBS`` and hand out its exact decimal amounts as doubles."""

    @wraps(function)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return decimals_to_doubles(function(*args, **kwargs))

    JOBS[function.__name__] = run
    return run


def typed_job(
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """List a function in ``JOBS`` whose result keeps its declared decimal types."""
    JOBS[function.__name__] = function
    return function


def forwards_settings_to(*targets: Callable) -> Callable[[Callable], Callable]:
    """Declare that a job's ``**settings`` are the optional arguments of what it calls."""

    def declare(function: Callable) -> Callable:
        own = inspect.signature(function)
        fixed = [
            each
            for each in own.parameters.values()
            if each.kind is not each.VAR_KEYWORD
        ]
        passed = {
            name: each for target in targets for name, each in _optional(target).items()
        }
        keywords = [each.replace(kind=each.KEYWORD_ONLY) for each in passed.values()]
        function.__signature__ = own.replace(parameters=[*fixed, *keywords])
        return function

    return declare


def get_default_settings(function: Callable) -> dict[str, object]:
    """What can be set for a run of a job, with the values that hold otherwise."""
    defaults = {name: each.default for name, each in _optional(function).items()}
    defaults.pop("output_dir", None)
    return defaults


def _optional(function: Callable) -> dict[str, inspect.Parameter]:
    """The arguments with a default that take a plain value."""
    return {
        name: each
        for name, each in inspect.signature(function).parameters.items()
        if isinstance(each.default, int | float | str | tuple | range | None)
        and "DataFrame" not in str(each.annotation)
    }


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """The folder that was asked for, or else a new one on shared storage."""
    return output_dir or new_staging_path(spark, "output")
