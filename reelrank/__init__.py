"""Movie recommendations and rating analytics as Spark jobs.

``plans`` and ``streaming`` contain the jobs, which take a session and an input directory. Jobs are composed
from ``operators`` (DataFrame transformations), ``functions`` (column expressions) and ``sources``
(readers and writers).
"""

import sys

from pyspark import cloudpickle
from reelrank.session import build_session
from reelrank.settings import Settings

__all__ = ["Settings", "build_session"]

# Pickle executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
