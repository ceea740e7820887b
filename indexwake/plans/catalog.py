"""Registry of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from indexwake.plans import (
    backfills,
    event_time,
    history,
    loading,
    modelling,
    pricing,
    quality,
    statistics,
    storage,
    studies,
    updates,
)

JOB_MODULES = (
    studies,
    loading,
    storage,
    pricing,
    statistics,
    event_time,
    history,
    quality,
    modelling,
    updates,
    backfills,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
