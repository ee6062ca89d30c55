"""Lakehouse jobs for Apache Spark: ingestion, streaming, incremental tables, governance, search."""

import sys

from pyspark import cloudpickle

from lakewright.lake import Lake
from lakewright.session import build_session, configure
from lakewright.sources.tables import Table

__all__ = ["Lake", "Table", "build_session", "configure"]

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
