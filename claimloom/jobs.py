"""Registry of jobs by name, for callers such as the CLI that select a job at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimloom import streaming
from claimloom.plans import (
    audits,
    beneficiaries,
    board,
    changes,
    dashboard,
    estimates,
    features,
    models,
    networks,
    peers,
    refresh,
    reports,
)

JOB_MODULES = (
    refresh,
    beneficiaries,
    board,
    changes,
    audits,
    reports,
    dashboard,
    estimates,
    features,
    models,
    peers,
    networks,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
