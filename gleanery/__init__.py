"""Gleanery turns the landed pages of a restaurant directory into tables, work queues and reports."""

import sys

from pyspark import cloudpickle

__version__ = "2.0.0"

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
