"""Ingest files linked from web pages into a data lake with PySpark."""

import sys

from pyspark import cloudpickle

from linklake.plans.ingest import RunOptions, ingest_pages, ingest_watch_list
from linklake.plans.workspace import Workspace
from linklake.session import get_session
from linklake.sources.live import LiveWeb
from linklake.sources.web import RecordedWeb

__all__ = [
    "LiveWeb",
    "RecordedWeb",
    "RunOptions",
    "Workspace",
    "get_session",
    "ingest_pages",
    "ingest_watch_list",
]
__version__ = "0.2.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
