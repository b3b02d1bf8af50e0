"""Query name -> library job taking (spark, folder)."""

from feedsync import jobs
from feedsync.plans import jobs as effect_jobs
from feedsync.streaming import jobs as stream_jobs


def job(name: str):
    for module in (effect_jobs, stream_jobs, jobs):
        f = getattr(module, name, None)
        if callable(f) and getattr(f, "__module__", None) == module.__name__:
            return f
    raise KeyError(name)
