"""Spark jobs that turn a paged game-catalogue API's recorded responses into clean tables.

The package harvests listing pages, enriches each listed game with its detail record,
flattens and cleans the records, loads each game id once into a stored catalogue, and
exports numbered, filtered views of it. Everything is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (Arrow UDFs, per-partition summaries) is shipped with the
# task by value, so executors need no copy of this package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
