"""Job registry. Every public function defined in a job module is registered under its name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hourloom.plans import (
    audits,
    entries,
    ingest,
    links,
    loads,
    models,
    reports,
    runs,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        runs,
        loads,
        ingest,
        entries,
        audits,
        links,
        reports,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
