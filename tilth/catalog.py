"""Job registry. Each job takes a SparkSession and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tilth.plans.analysis import jobs as analysis
from tilth.plans.audits import jobs as audits
from tilth.plans.corrections import jobs as corrections
from tilth.plans.intake import jobs as intake
from tilth.plans.models import jobs as models
from tilth.plans.reports import jobs as reports
from tilth.plans.upkeep import jobs as upkeep
from tilth.plans.views import jobs as views
from tilth.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    intake,
    audits,
    corrections,
    upkeep,
    streams,
    analysis,
    models,
    views,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
