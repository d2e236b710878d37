"""Registry of jobs by name, used by the command line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from townmark.plans import (
    audits,
    cascade,
    fixes,
    history,
    housekeeping,
    loads,
    queues,
    releases,
    reloads,
    reports,
    serving,
    upkeep,
)
from townmark.streaming import updates

MODULES = (
    loads,
    cascade,
    upkeep,
    fixes,
    releases,
    reloads,
    audits,
    history,
    housekeeping,
    serving,
    reports,
    queues,
    updates,
)


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and "input_dir" in inspect.signature(member).parameters
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}
