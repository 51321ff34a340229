"""Registry of the jobs that run on a directory of raw tables, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.audits import queries as audits
from ordermill.incremental import queries as incremental
from ordermill.models import queries as models
from ordermill.plans import queries as batch
from ordermill.reports import queries as reports
from ordermill.streaming import queries as streaming

# Every public function in these modules takes a SparkSession and a tables directory first.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (batch, audits, reports, incremental, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_PARAMETER_PARSERS = {date: date.fromisoformat, int: int}


def get_description(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def get_default_parameters(name: str) -> dict[str, date | int]:
    """Return a query's configurable parameters, such as a reporting date, and their defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARAMETER_PARSERS
    }


def parse_parameters(
    name: str, raw_parameters: Mapping[str, str]
) -> dict[str, date | int]:
    """Parse query parameters from strings. Raise ``ValueError`` for unknown names or bad values."""
    defaults = get_default_parameters(name)
    if unknown := raw_parameters.keys() - defaults.keys():
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown))}")
    return {
        key: _PARAMETER_PARSERS[type(defaults[key])](value)
        for key, value in raw_parameters.items()
    }


def run_query(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    output_dir: str,
    **parameters: date | int,
) -> str:
    """Run a job, write its result as Parquet, and return the output path.

    Jobs that maintain their own tables or quarantine outputs also write those to ``output_dir``.
    """
    query = QUERIES[name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    output_kwargs = {"output_dir": output_dir} if accepts_output_dir else {}
    path = f"{output_dir}/results/{name}"
    query(spark, tables_dir, **output_kwargs, **parameters).write.parquet(
        path, mode="overwrite"
    )
    return path
