"""Discovery and lookup of the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staylift.plans import (
    analysis,
    features,
    ingest,
    scoring,
    steps,
    streams,
    targeting,
    training,
)

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the job modules' functions that take ``(spark, data_dir)``, keyed by name in definition order."""
    return {
        name: obj
        for module in (
            ingest,
            features,
            training,
            targeting,
            scoring,
            analysis,
            streams,
            steps,
        )
        for name, obj in vars(module).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module.__name__
        and list(inspect.signature(obj).parameters)[:2] == ["spark", "data_dir"]
    }


def sql_of(job: Job) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
