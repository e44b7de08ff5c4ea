"""Trader analytics for exchange fills, built on PySpark."""

import sys

from pyspark import cloudpickle

from fillscope.market import Market
from fillscope.session import build_session
from fillscope.storage.store import Store

__all__ = ["Market", "Store", "build_session"]

# Pickle the few executor-side functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
