"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweek.plans import (
    adhoc,
    audits,
    feeds,
    insights,
    landing,
    maintenance,
    models,
    streams,
)

MODULES = [landing, feeds, insights, audits, maintenance, adhoc, streams, models]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
