"""Jobs: one function per query, each taking (spark, root) and returning a DataFrame."""

from __future__ import annotations

from florin.jobs import classification, dashboards, feeds, mail


def job_catalog() -> dict:
    """Name -> job function, for tooling that runs every job."""
    out = {}
    for module in (classification, dashboards, feeds, mail):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out
