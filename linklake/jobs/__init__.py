"""Built-in jobs that run on a dataset. Each takes `(spark, data_dir)` and returns a DataFrame.

A dataset is a directory of Parquet tables (see `schemas`) containing a collector's state, its
pending input and recorded HTTP responses. Jobs treat it as read-only. Jobs that write output take a
`root`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from linklake.jobs import (
    fetches,
    hosts,
    lake,
    ledger,
    listings,
    models,
    names,
    pages,
    runs,
    steps,
    streams,
)

_INGESTION_MODULES = (runs, steps, fetches, streams)
_REPORTING_MODULES = (pages, names, listings, ledger, lake, hosts, models)


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (*_INGESTION_MODULES, *_REPORTING_MODULES)
        for name, job in getmembers(module, isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
