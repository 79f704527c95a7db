"""Every named job by name, for the command-line runner."""

from __future__ import annotations

from reelscore.plans import distributions, genres, hotness, ingest, investment, merges, models, profiling, scoring, similarity
from reelscore.streaming import jobs as streaming

_MODULES = (ingest, scoring, investment, genres, profiling, distributions, hotness, similarity, models, merges, streaming)

JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "folder")
}
