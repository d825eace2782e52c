"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reportdock.plans import (
    archive,
    backfill,
    backlog,
    batches,
    capture_audits,
    companies,
    coverage,
    daily,
    downloads,
    estimates,
    listings,
    maintenance,
    models,
    recovery,
    repair,
    runs,
)
from reportdock.streaming import loads, monitors

_MODULES = (
    daily,
    recovery,
    backfill,
    backlog,
    listings,
    capture_audits,
    batches,
    downloads,
    archive,
    repair,
    companies,
    runs,
    maintenance,
    coverage,
    estimates,
    models,
    loads,
    monitors,
)

# Register every function whose first three parameters are `spark`, `source` and `settings`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:3]
    == ["spark", "source", "settings"]
}
