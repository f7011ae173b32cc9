"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from carrel.plans import (
    catalog_loads,
    catalog_lookups,
    lending_charges,
    lending_desk,
    lending_loads,
    lending_reports,
    monitoring,
    predictions,
    readership,
    review_reports,
    review_store,
    table_files,
    web_service,
)
from carrel.streaming import calls, desk, ingest, reviews

Job = Callable[..., DataFrame]

_MODULES = (
    lending_reports,
    lending_desk,
    lending_charges,
    lending_loads,
    table_files,
    catalog_loads,
    catalog_lookups,
    review_store,
    review_reports,
    web_service,
    monitoring,
    readership,
    predictions,
    ingest,
    reviews,
    desk,
    calls,
)


def _is_job(name: str, function: Callable[..., object]) -> bool:
    """Return whether the function is a job: it is public, takes ``spark, data_dir`` first and returns a DataFrame."""
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        not name.startswith("_")
        and has_job_params
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs found in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and _is_job(name, function)
    }


JOBS = discover_jobs(*_MODULES)
