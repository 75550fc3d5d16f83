"""tenderflow: procurement-notice feeds to keyed contact and opportunity tables on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column functions (``functions``), scans and sinks (``sources``), the daily and
backfill jobs composed from them (``plans``) and their streaming form
(``streaming``).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Code that runs in Python workers is shipped with the task by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
