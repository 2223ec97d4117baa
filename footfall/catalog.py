"""Registry of jobs that can be run by name against a directory of tables."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("footfall.plans", "footfall.streaming")
_INCLUDE = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir, ...)` as a job and expose it in the CLI."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return the DuckDB reference query for a job, or None if it has none.

    The query is read from `<job name>.sql` next to the job's module. Each `-- include: PATH` line
    is replaced with a shared SQL fragment, where PATH is relative to the package root.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    root = Path(__file__).parent
    return _INCLUDE.sub(
        lambda match: _expand_includes(root / match[1]), path.read_text("utf-8")
    )
