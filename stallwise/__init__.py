"""Spark reports, data-quality checks, batch jobs and streaming jobs for a multi-vendor shop."""

import sys

from pyspark import cloudpickle

from stallwise.session import build_session
from stallwise.sources.store import Store

__all__ = ["Store", "build_session"]

# Pickle task functions by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
