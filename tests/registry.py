"""Find a job of the library by its query name."""

from __future__ import annotations

import importlib

MODULES = [
    "oos_jobs",
    "analytics_jobs",
    "inventory_jobs",
    "osa_jobs",
    "dimension_jobs",
    "gap_jobs",
    "sales_jobs",
    "extract_jobs",
    "stream_jobs",
]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"shelfspark.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
